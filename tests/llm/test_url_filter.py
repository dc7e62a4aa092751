from pyspark.sql import functions as F

from reelhouse.llm.url_filter import CRAWL_RULES, BloomCascade, judge_urls


def plain_verdict(url, rules):
    """The rules applied one by one."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = rest.split("/")[0].split("?")[0].split("#")[0]
        path = rest[len(host):].split("?")[0].split("#")[0]
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_rules_match_plain_evaluation(spark):
    hosts = ["example.com", "WWW.Example.com", "a.b.example.com", "badexample.com", "x.net", "net", "com", "x.org", "", "com.", ".com", "exÄmple.com"]
    tails = ["", "/", "/en", "/en/", "/en/1?x=/en/", "/es/2#t", "/fr/", "?q=/en/", "#/en/", "//en/", "/en/\n/b"]
    urls = [f"http://{h}{t}" for h in hosts for t in tails] + [None, "", "example.com/en/", "a://b://example.com/en/x"]
    pages = spark.createDataFrame([(u, "clash") for u in urls + urls], "url string, rule string")
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    rows = judge_urls(pages, rules).select("url", "judged.*").collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        assert tuple(r[1:]) == plain_verdict(r.url, CRAWL_RULES), r.url


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r.judged) for r in judge_urls(pages, none).collect()] == [("a.com", "/", None, "allow")]
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = spark.range(0, 20000, 7).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = BloomCascade(listed, universe)
    assert len(cascade.levels) > 1
    found = universe.where(cascade.contains(F.col("key")))
    assert found.exceptAll(listed).count() == 0 and found.count() == listed.count()
