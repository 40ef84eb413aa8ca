import random
import re

from recordflow.llm import url_rules

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def expected(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    host = host.translate({c: c + 32 for c in range(65, 91)})
    fits = [rule for rule in RULES if path.startswith(rule[rule.index("/"):])
            and (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0]))]
    best = max(fits, key=len, default=None)
    return host, path, best, RULES.get(best, "allow")


def test_every_address_gets_its_longest_rule(spark):
    rng = random.Random(6)
    pieces = ("example", "net", "com", "org", "EN", "en", "de", "fr", ".", ".", "/", "/", "?", "#", "://", ":", "\n", "é")
    urls = ["http://" * rng.randrange(2) + "".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(3000)]
    urls += [None, "", "://", "https://a.example.net/en/x?y=1#z", "https://example.net/en", "http://NET/",
             "http://example.com/de/", "http://x.org/fr/a/b/", "http://notorg/fr/", "no scheme", "http://net"]
    pages = spark.createDataFrame([(i, url, "z") for i, url in enumerate(urls)], "page_id bigint, url string, prefix string")
    found = url_rules.judge_urls(pages, url_rules.rule_table(spark, RULES.items())).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in found} == {i: expected(url) for i, url in enumerate(urls)}
    assert len(found) == len(urls)


def test_no_rules_no_pages_and_repeated_rows(spark):
    pages = spark.createDataFrame([(None, "http://a.net/"), (None, "http://a.net/")], "page_id bigint, url string")
    none = url_rules.rule_table(spark, [])
    assert [tuple(r) for r in url_rules.judge_urls(pages, none, "block").collect()] == [
        (None, "a.net", "/", None, "block")] * 2
    assert url_rules.judge_urls(pages.limit(0), none).isEmpty()
