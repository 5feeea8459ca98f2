from conftest import lines_frame

from tessera.operators import parse, text


def tokens_of(spark, lines):
    rows = text.text_tokens(lines_frame(spark, lines)).collect()
    out = {i: [] for i in range(len(lines))}
    for r in sorted(rows, key=lambda r: (r.line_no, r.pos)):
        out[r.line_no].append(r.token)
    return [out[i] for i in range(len(lines))]


def test_white_space_rule_counts(spark):
    lines = ["", "  ", " a", "a ", "a b", "a  b", "1,2,3", "1,", "x y"]
    assert [len(t) for t in tokens_of(spark, lines)] == [1, 0, 2, 1, 2, 2, 1, 1, 2]


def test_white_space_rule_characters(spark):
    # No-break space and ideographic space belong to tokens; VT, FF, CR split.
    lines = ["a\u00a0b", "a\x0bb\x0cc\rd", "\ta\t", "a\u00a0 ", "a\u3000b"]
    assert tokens_of(spark, lines) == [["a\u00a0b"], ["a", "b", "c", "d"], ["", "a"], ["a\u00a0"], ["a\u3000b"]]


def test_edge_parse_rules(spark):
    lines = [
        "1 2",
        "1\t2 99 100",
        " 3 4",
        "5",
        "",
        "   ",
        "# a comment",
        "n/a 7",
        "+8 09",
        "9223372036854775808 1",
        "-3 4",
        "1  2  ",
    ]
    p = parse.parse_edges(lines_frame(spark, lines))
    valid = sorted((r.line_no, r.src, r.dst) for r in p.valid.collect())
    assert valid == [(0, 1, 2), (1, 1, 2), (8, 8, 9), (10, -3, 4), (11, 1, 2)]
    rejected = {r.line_no: r.reason for r in p.rejected.collect()}
    assert set(rejected) == {2, 3, 4, 5, 6, 7, 9}
    assert rejected[9] == "id out of range"
    assert p.counts().first().asDict() == {"valid": 5, "invalid": 7, "empty": 2}


def test_measure_parse_rules(spark):
    lines = [
        "acct-0,12.5",
        "key,",
        "key",
        "",
        ",3",
        "a,,5",
        "k,n/a",
        "k,NaN",
        "k, 2592.3 ",
        '"s, ltd",13',
        "K,1e3,EUR,2019",
        "k,-Infinity",
        "k,5.",
        "k,1.5d",
    ]
    got = {r.line_no: (r.key, r.measure) for r in parse.parse_measures(lines_frame(spark, lines)).valid.collect()}
    assert got[0] == ("acct-0", 12.5)
    assert got[4] == ("", 3.0)
    assert got[7][1] != got[7][1]
    assert got[8] == ("k", 2592.3)
    assert got[10] == ("K", 1000.0)
    assert got[11] == ("k", float("-inf"))
    assert got[12] == ("k", 5.0)
    assert set(got) == {0, 4, 7, 8, 10, 11, 12}


def test_labeled_parse_rules(spark):
    good = "1 " + " ".join(["0.5"] * 10)
    lines = [good, good + " ", "-1.0 " + " ".join(["1"] * 10), "0 " + " ".join(["2"] * 10),
             "1  " + " ".join(["0.5"] * 10), "1\t" + "\t".join(["0.5"] * 10), "1 " + " ".join(["0.5"] * 9),
             "1 " + " ".join(["0.5"] * 11)]
    got = {r.line_no: (r.y, r.x) for r in parse.parse_labeled(lines_frame(spark, lines), 10).valid.collect()}
    assert set(got) == {0, 1, 2, 3}
    assert got[2] == (-1.0, [1.0] * 10)
    assert got[3][0] == 0.0


def test_point_and_rect_parse(spark):
    pts = parse.parse_points(lines_frame(spark, ["1 2 3", " 1 2 3", "1 2", "1 2 3 4", "1\t2\t3 ", "a 2 3", "NaN 1 2"]), 3)
    assert sorted(r.line_no for r in pts.valid.collect()) == [0, 4, 6]
    rects = parse.parse_rects(
        lines_frame(spark, ["0 10 5 2", "5 1 1 0", "1 2 3", "0 0 0 2147483648", "-4 3 -1 -2"])
    )
    got = {r.id: (r.x, r.y, r.w, r.h) for r in rects.valid.collect()}
    assert got == {0: (0, 2, 5, 8), 1: (5, 0, -4, 1), 4: (-4, -2, 3, 5)}


def test_arity_filter_and_projection(spark):
    lines = ["", "   ", " a", "a", "0 1 2", "0 1", "0 1 2 3 4"]
    kept = sorted(r.line_no for r in parse.arity_filter(lines_frame(spark, lines)).collect())
    assert kept == [1, 2, 4, 5, 6]
    proj = parse.dump_project(lines_frame(spark, lines))
    assert sorted((r.line_no, r.value) for r in proj.valid.collect()) == [(4, "1 2"), (6, "1 2")]


def test_null_lines_are_quarantined(spark):
    df = spark.createDataFrame([(0, None), (1, "1 2")], "line_no bigint, line string")
    p = parse.parse_edges(df)
    assert [r.line_no for r in p.valid.collect()] == [1]
    assert [r.reason for r in p.rejected.collect()] == ["null line"]


def test_int_tokens_by_value(spark):
    lines = ["+7 07 7 x", "# 7", "-0 0", "99999999999999999999"]
    counts = {r.token: r.n for r in text.int_token_count(lines_frame(spark, lines)).collect()}
    assert counts == {7: 4, 0: 2}
    assert text.skipped_int_tokens(lines_frame(spark, lines)).first()["skipped"] == 3


def test_text_filters(spark):
    # Made-up prose for the test.
    lines = ["nation, nation ion", "Nation café", "日本 quas", "", "a, b"]
    df = lines_frame(spark, lines)
    kept = sorted((r.line_no, r.token) for r in text.suffix_token_filter(df, "ion").collect())
    assert kept == [(0, "ion"), (0, "nation"), (1, "Nation")]
    hits = sorted(r.line_no for r in text.contains_any_filter(df, ["quas", "日本", "café", ", "]).collect())
    assert hits == [0, 1, 2, 4]
    assert text.contains_any_filter(df, []).count() == 0
    assert text.contains_any_filter(df, [""]).count() == 5


def test_edge_parse_and_quarantine_cover_every_line_once(spark, data_root):
    import os

    from tessera.jobs import links

    root = os.path.join(data_root, "sf0.001")
    valid = [r.line_no for r in links.edge_parse(spark, root).select("line_no").collect()]
    rejected = links.edge_quarantine(spark, root).collect()
    every = [r.line_no for r in links.link_lines(spark, root).select("line_no").collect()]
    assert sorted(valid + [r.line_no for r in rejected]) == sorted(every)
    assert all(r.reason for r in rejected)
