"""Saved round state of iterative jobs.

Iterative jobs (PageRank, label propagation, k-means, gradient descent) write
their state after every round to a shared folder.  This does two things:

* the query plan of round ``t`` starts from a written table, so plans and
  lineage do not grow with the number of rounds, and a lost executor only
  costs the current round;
* a job that was stopped between rounds starts again from the last finished
  round and reaches the same result.

A finished round is recorded by adding a file with one JSON row to a small
``progress`` table *after* its state is written, so a half-written round is never used.
A round that is computed again after a restart goes to a new folder.  Of the
rounds that a run wrote itself, the last ``KEPT`` stay; older ones are removed,
so the space in use doesn't grow with the rounds.

State can be written in buckets of one column.  Joined with edges that are dealt
out by the same column, it then stays where it is: no round shuffles it.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KEPT = 2
_PROGRESS_SCHEMA = "round int, path string, info string, run_id string"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for saved state: ``spark.checkpoint.dir`` of the session.

    Only a local session without that setting gets a fresh folder on its own
    machine; a cluster session without it is an error, because executors on
    other machines could not read a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tessera-state-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")


def fresh_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_root(spark), "tessera", f"{name}-{uuid.uuid4().hex[:12]}")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and the file system that it is on."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


@dataclass
class Progress:
    round: int
    path: str | None
    info: dict


class RoundStore:
    """State folder of one iterative run; pass the same folder to resume.

    ``name`` and ``start`` (the values that the run starts from, and a digest of
    its input) are kept with every round.  A folder that holds another run's
    rounds is refused.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, name: str = "run", start: object = None):
        self.spark = spark
        self.folder = folder or fresh_folder(spark, name)
        self.run_id = uuid.uuid4().hex[:12]
        self._made: list[str] = []
        self._progress = os.path.join(self.folder, "progress")
        self._about = json.dumps([name, start])
        if folder and any(p.info.get("about", self._about) != self._about for p in self.history()):
            raise ValueError(f"{folder} holds the rounds of another run")

    def last(self, most: int | None = None) -> Progress | None:
        """The last finished round whose state is still there, up to round ``most`` if given, or None."""
        for p in reversed(self.history()):
            if most is not None and p.round > most:
                continue
            if p.path is not None:
                place, files = _file_system(self.spark, p.path)
                if not files.exists(place):
                    continue
            return p
        return None

    def history(self) -> list[Progress]:
        """Every finished round in order (one entry per round number)."""
        try:
            rows = self.spark.read.schema(_PROGRESS_SCHEMA).json(self._progress).collect()
        except AnalysisException:
            return []
        latest: dict[int, Progress] = {}
        for r in rows:
            latest[r["round"]] = Progress(r["round"], r["path"], json.loads(r["info"] or "{}"))
        return [latest[k] for k in sorted(latest)]

    def write_frame(self, round_no: int, df: DataFrame, buckets: int | None = None) -> str:
        """Write the state table of a round, if wanted in buckets of ``id``; returns its path (not yet committed)."""
        path = os.path.join(self.folder, f"round-{round_no:05d}-{self.run_id}")
        if buckets is None:
            df.write.mode("errorifexists").parquet(path)
        else:
            # Spark writes buckets only for a named table.  The name is dropped at once; the files stay.
            name = f"tessera_state_{uuid.uuid4().hex}"
            df.write.mode("errorifexists").format("parquet").bucketBy(buckets, "id").option("path", path).saveAsTable(name)
            self.spark.sql(f"DROP TABLE {name}")
        self._made.append(path)
        return path

    def read_frame(self, path: str, schema: StructType | str | None = None, buckets: int | None = None) -> DataFrame:
        """Read a written state table; a known schema (object or JSON) skips reading file footers."""
        if isinstance(schema, str):
            schema = StructType.fromJson(json.loads(schema))
        if buckets is None:
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.parquet(path)
        name = f"tessera_state_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (id) INTO {buckets} BUCKETS LOCATION '{place}'")
        table = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return table

    def keep(self, round_no: int, df: DataFrame) -> DataFrame:
        """``df``, written once and read from there: for a table that is dear to compute and needed more than once."""
        return self.read_frame(self.write_frame(round_no, df), df.schema)

    def discard(self, keep: int = 0) -> None:
        """Remove the state that this run wrote, but for its last ``keep`` rounds."""
        while len(self._made) > keep:
            place, files = _file_system(self.spark, self._made.pop(0))
            files.delete(place, True)

    def commit(self, round_no: int, path: str | None = None, **info) -> None:
        """Record a finished round and remove old ones.  Only small driver-side values go in ``info``."""
        row = {"round": round_no, "path": path, "info": json.dumps(info | {"about": self._about}), "run_id": self.run_id}
        # Written under a hidden name first, so that a reader never sees half a row.
        name = f"{round_no:05d}-{uuid.uuid4().hex[:12]}.json"
        place, files = _file_system(self.spark, os.path.join(self._progress, f".{name}"))
        out = files.create(place)
        out.write(bytearray(json.dumps(row).encode()))
        out.close()
        files.rename(place, _file_system(self.spark, os.path.join(self._progress, name))[0])
        self.discard(KEPT)
