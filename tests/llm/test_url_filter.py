import pytest

from basketlake.llm import jobs
from basketlake.llm.url_filter import COMMON_RULES, Rule, index, judge

RULES = [Rule("||a.com/", "allow", 1), Rule("||a.com/x/1", "block", 1), Rule("||com/", "block", 1), Rule("/x/*.zip", "block"), Rule("x", "block", -1)]


def test_rules_are_indexed_by_a_whole_rare_token():
    assert Rule("||a.com/x/1", "block").tokens() == ["a", "com", "x"]
    assert Rule("/x/*.zip", "block").tokens() == ["x"] and Rule("ad*", "block").tokens() == []
    assert set(index(RULES, {"com": 9, "a": 2, "x": 5})) == {"a", "com", "x", ""}


@pytest.mark.parametrize(
    "url, host, path, pattern, verdict",
    [
        ("http://A.com/x/12?q#f", "a.com", "/x/12", "||a.com/x/1", "block"),
        ("http://b.a.com/X/12", "b.a.com", "/X/12", "||a.com/", "allow"),
        ("http://ba.com/", "ba.com", "/", "||com/", "block"),
        ("http://n.net/a/x/y.zip", "n.net", "/a/x/y.zip", "/x/*.zip", "block"),
        ("http://n.net/ax", "n.net", "/ax", "x", "block"),
        ("http://com", "com", "", None, "allow"),
        ("http://h?a://b/c", "h", "", None, "allow"),
        ("no scheme/x", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
    ],
)
def test_judgement(spark, url, host, path, pattern, verdict):
    row = judge(spark.createDataFrame([(1, url)], "page_id long, url string"), RULES).first()
    assert tuple(row)[1:] == (host, path, pattern, verdict)


def test_index_never_misses_a_rule(spark, data_dir):
    """Every rule is tried on every page of the tables and gives the same verdicts."""
    for scale in ("sf0.001", "odd"):
        found = jobs.url_verdicts(spark, f"{data_dir}/{scale}").collect()
        assert len(found) == spark.read.parquet(f"{data_dir}/{scale}/pages.parquet").count()
        for row in found:
            fitting = [r for r in [*jobs.SITE_RULES, *COMMON_RULES] if r.regex().match(row.host + row.path)]
            best = min(fitting, key=Rule.rank, default=None)
            assert row.verdict == (best.verdict if best else "allow")
            assert row.rule == (best.pattern[2:] if best and best.priority else None)


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "page_id long, url string"), []).count() == 0


def test_every_common_rule_blocks_a_page(spark):
    urls = {
        "/cgi-bin/": "http://a.net/cgi-bin/x",
        "/wp-admin/": "http://a.net/wp-admin/",
        "/wp-login.php": "http://a.net/blog/wp-login.php?redirect_to=x",
        "||doubleclick.net/": "http://ad.doubleclick.net/x",
        "||googlesyndication.com/": "http://googlesyndication.com/x",
    }
    pages = spark.createDataFrame(list(urls.items()), "page_id string, url string")
    found = judge(pages, COMMON_RULES).collect()
    assert {(r.page_id, r.pattern, r.verdict) for r in found} == {(r.pattern, r.pattern, "block") for r in COMMON_RULES}
