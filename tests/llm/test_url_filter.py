"""Test URL filter rules and templates on synthetic URLs."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from stridewind.llm import queries
from stridewind.llm.url_filter import classify_urls, is_likely_spam
from tests.comparing import assert_rows, collect_rows

PAGE_SCHEMA = "page_id long, url string, bad boolean"


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/a" * 20_000
    cases = [
        (
            "https://Example.COM/en/x?q=/1#top",
            "example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://É.net:80/es/\n", "É.net:80", "/es/\n", None, "allow"),
        ("a/b://net/fr/://com/", "net", "/fr/://com/", "net/fr/", "block"),
        (f"http://long.example{deep_path}", "long.example", deep_path, None, "allow"),
        *((url, "", "", None, "allow") for url in (None, None, "", "example.com/en/")),
    ]
    pages_df = spark.createDataFrame(
        [(None, case[0], None) for case in cases], PAGE_SCHEMA
    )
    pages_df = pages_df.withColumns(
        {name: lit("clash") for name in ("host", "path", "shape", "template")}
    )
    result_df = classify_urls(pages_df, col("bad"), queries.URL_RULES)
    assert_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_merges_similar_branches_and_blocks_unseen_urls_in_spam_branches(spark):
    labelled = [
        (f"https://a.example/{user}/post-{n}", False)
        for user in ("ann", "bo", "cy", "di")
        for n in range(30)
    ]
    labelled += [
        (f"https://a.example/tag/{word}", word != "j") for word in "abcdefghij"
    ]
    labelled += [(f"https://spam.example/{n}", True) for n in range(8)] + [
        ("https://once.example/x", True)
    ]
    unseen = {
        "https://a.example/tag/new": ("/tag/*", "block"),
        "https://a.example/eve/post-7": ("/*/*", "allow"),
        "https://a.example/ann/post-99": ("/*/*", "allow"),
        "https://b.example/tag/new": ("/*/*", "allow"),
        "https://spam.example/other/path": ("/*/*", "block"),
        "https://once.example/x": ("/*", "allow"),
    }
    rows = [(-1, *page) for page in labelled] + [
        (page_id, url, None) for page_id, url in enumerate(unseen)
    ]
    result_df = classify_urls(
        spark.createDataFrame(rows, PAGE_SCHEMA), col("bad")
    ).filter("page_id >= 0")
    expected = [(page_id, *outcome) for page_id, outcome in enumerate(unseen.values())]
    assert_rows(result_df.select("page_id", "template", "verdict"), expected)


@pytest.mark.parametrize("depth", [5, 500])
def test_blocks_spam_branch_at_any_depth(spark, depth):
    base_url = "https://a.example" + "/x" * depth
    branches = ("news", "blog", "help", "tag")
    rows = [
        (0, f"{base_url}/{branch}/{word}", branch == "tag")
        for branch in branches
        for word in "abcdefghij"
    ]
    df = (
        classify_urls(spark.createDataFrame(rows, PAGE_SCHEMA), col("bad"))
        .groupBy("template", "verdict")
        .count()
    )
    assert_rows(
        df,
        [("/*" * depth + "/tag/*", "block", 10), ("/*" * depth + "/*/*", "allow", 30)],
    )


def test_spam_label_uses_visible_text_only(spark):
    cases = {
        "<p>Free bets!</p>": True,
        "<p>a | b | c</p>": True,
        "<script>casino</script>fine": False,
        None: None,
    }
    pages_df = spark.createDataFrame([(html,) for html in cases], "html string")
    assert (
        dict(collect_rows(pages_df.select("html", is_likely_spam(col("html")))))
        == cases
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.url_verdicts(spark, str(tmp_path)).collect() == []
