from collections import Counter

from solarmeld.llm.store import hot_join
from solarmeld.llm.url_templates import judge_urls

RULES = [("org/", "allow"), ("news.org/tag/", "block"), ("shop.com/item/", "block"), ("shop.com/help/", "allow")]


def verdicts(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.id: r for r in judge_urls(pages, RULES).collect()}


def test_longest_fitting_rule_decides(spark):
    found = verdicts(spark, ["http://a.NEWS.org/tag/1?x", "http://news.org/Tag/1", "http://xnews.org/tag/", "ftp://org/a#b",
                             "http://org", "no address", None, "", "http://u://v/w", "http://shop.com"])
    assert [found[i].rule for i in range(10)] == [
        "news.org/tag/", "org/", "org/", "org/", None, None, None, None, None, None]
    assert (found[0].host, found[0].path) == ("a.news.org", "/tag/1")
    assert (found[4].host, found[4].path) == ("org", "")
    assert (found[6].host, found[6].path) == ("", "")
    assert (found[8].host, found[8].path) == ("u:", "//v/w")
    assert {found[i].verdict for i in (5, 6, 7)} == {"allow"}


def test_templates_like_blocked_ones_are_rejected(spark):
    blocked = [f"http://shop.com/item/{i}" for i in range(200)]
    allowed = [f"http://{host}.org/item/{i}" for i in range(100) for host in "abc"]
    found = verdicts(spark, blocked + allowed + ["http://shop.com/x/y/z/1/2/3", "http://d.net/item/7"])
    assert found[500].verdict == "block"
    assert found[501].verdict == "allow"


def test_places_with_many_values_become_wildcards(spark):
    words = [f"{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    found = verdicts(spark, [f"http://d.net/story/{w}/view" for w in words] + ["http://d.net/about/us"])
    assert {found[i].template for i in range(64)} == {"/story/*/view"}
    assert found[64].template == "/about/us"


def test_empty_table(spark):
    assert verdicts(spark, []) == {}


def test_keys_of_any_weight_keep_all_rows(spark):
    keys = ["hot"] * 3000 + ["warm"] * 40 + [f"cold{i}" for i in range(1500)]
    left = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    right = spark.createDataFrame([(k, n, len(k)) for k, n in Counter(keys).items()], "key string, n long, length int")
    found = hot_join(left, right, ["key"], "n", "id").collect()
    assert sorted((r.id, r.key, r.length) for r in found) == [(i, k, len(k)) for i, k in enumerate(keys)]
