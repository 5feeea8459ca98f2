import random

import pytest

WORDS = "the of and river stone winter lantern harbour copper meadow signal orchard violin granite ember canyon thistle marble beacon willow".split()


def prose(n, seed):
    """``n`` made-up words."""
    own = random.Random(seed)
    return " ".join(own.choice(WORDS) + own.choice(["", "a", "er", "ing", "ly", str(own.randrange(50))]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with missing, empty, repeated, very long and non-Latin texts, ties and extra columns."""
    texts = [None, "", " \n\t ", "word", "Two words", "a" * 5_000, "ab " * 3_000, "É ß 漢字かな 😀 \x00 end", prose(30_000, 1), *[prose(80, 2)] * 3]
    texts += [prose(80, 2) + " more", prose(300, 3), prose(150, 4) + " " + prose(60, 5), prose(60, 5) + " " + prose(90, 6), "x\r\n\r\ny  z \n ", "1 2 3"]
    rows = [(i, t, "key", 0.5, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, score double, n_chars bigint").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, key string, score double, n_chars bigint")


def rows_of(df, *columns):
    """Collected rows by ``doc_id``."""
    return {r["doc_id"]: r for r in df.select("doc_id", *columns).collect()}
