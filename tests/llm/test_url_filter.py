from tessera.llm import url_filter
from tessera.llm.url_filter import Rule

RULES = [Rule("com", "/", True), Rule("example.com", "/en/", False), Rule("www.example.com", "/en/", True), Rule("net", "/es/", False)]


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    return {urls[r["page_id"]]: r for r in url_filter.judged(pages, rules).collect()}


def test_address_and_longest_rule(spark):
    expected = {
        "http://A.Example.com/en/1?x=/y#z": ("a.example.com", "/en/1", "example.com/en/"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/"),
        "https://b.www.example.com/en/": ("b.www.example.com", "/en/", "www.example.com/en/"),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "x://example.com": ("example.com", "", None),
        "x://com/?": ("com", "/", "com/"),
        "x://a.net/es/#": ("a.net", "/es/", "net/es/"),
        "x://a.net/ES/": ("a.net", "/ES/", None),
        "x://É.COM?u=://b.net/es/": ("É.com", "", None),
        "no address": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
        "x://a\nb.com/\nc": ("a\nb.com", "/\nc", "com/"),
    }
    found = judged(spark, list(expected))
    assert {u: (r["host"], r["path"], r["rule"]) for u, r in found.items()} == expected
    for u, r in found.items():
        if r["rule"]:
            assert r["verdict"] == ("block" if r["rule"] in ("example.com/en/", "net/es/") else "allow") and r["block_score"] is None
        else:
            assert r["verdict"] in ("allow", "block") and 0 <= r["block_score"] <= 1


def test_trees_learn_from_the_rules(spark):
    # made-up addresses: blocked ones have long paths full of digits
    urls = [f"http://site{i % 7}.com/{'bad/' + str(i * 987_654_321) * 3 if i % 2 else 'page'}" for i in range(400)]
    urls += [f"http://other.org/{'x/' + str(i * 123_456_789) * 3 if i % 2 else 'text'}" for i in range(1, 60)]
    found = judged(spark, urls, [Rule("com", "/bad/", False), Rule("com", "/page", True)])
    right = [r["verdict"] == ("allow" if u.endswith("text") else "block") for u, r in found.items() if ".org" in u]
    assert sum(right) / len(right) > 0.95


def test_no_pages_and_no_rules(spark):
    assert judged(spark, []) == {}
    assert judged(spark, ["http://a.b/"], [])["http://a.b/"]["verdict"] == "allow"


def test_rare_suffixes_count_beyond_the_sample(spark):
    rows = [(f"http://h{i}.com/{i}", f"h{i}.com", f"/{i}", float(i % 2)) for i in range(400)]
    rows += [(f"http://a.s{i}/", f"a.s{i}", "/", 1.0) for i in range(40)]
    model = url_filter.train(spark.createDataFrame(rows, "url string, host string, path string, blocked double"), rows=40)
    shares = {r["suffix"]: r["suffix_blocked"] for r in model.suffixes.collect()}
    assert shares.keys() == {"com", *(f"s{i}" for i in range(40))}
    assert abs(shares["s7"] - (1 + 10 * 240 / 440) / 11) < 1e-9
