from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql.functions import lit

from hemline.llm.url_filter import apply_url_rules
from tests.frames import collect_by_key, create_dataframe
from tests.llm import plain
from tests.llm.texts import CONFLICTING_COLUMN_NAMES

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_verdicts_match_brute_force_rule_evaluation(session):
    rng = Random(3)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-b", "é", ""], k=rng.randint(1, 3)))

    def random_path() -> str:
        return "/" + "".join(rng.choices("x/!\U0010ffff", k=rng.randrange(5)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    rules += [("ab", "", "block"), *rules[:20]]
    urls = [
        f"http://{random_host().replace('b', 'B')}{random_path()}?q=/x"
        for _ in range(900)
    ]
    urls += ["https://a.ab/x"] * 400 + [
        "x://ab",
        "x://ab#/x",
        "ab/x",
        "",
        None,
        "://",
        "a://b://a",
    ]
    pages = [(n % 700 or None, url) for n, url in enumerate(urls)]
    verdicts_df = apply_url_rules(
        create_dataframe(session, PAGES_SCHEMA, pages),
        create_dataframe(session, RULES_SCHEMA, rules),
    )
    expected = [(*page, *plain.evaluate_url_rules(page[1], rules)) for page in pages]
    assert Counter(verdicts_df.collect()) == Counter(expected)


def test_matches_whole_domain_labels_and_prefers_longest_rule(spark):
    rules = [
        ("ORG", "/", "allow"),
        ("shop.org", "/a", "block"),
        ("org", "/a/long/path", "allow"),
    ]
    urls = [
        "m.shop.org/a",
        "myshop.org/a",
        "shop.org/a/long/path",
        "shop.org",
        "shop.org.uk/a",
    ]
    pages_df = create_dataframe(
        spark, PAGES_SCHEMA, [(n, f"http://{url}") for n, url in enumerate(urls)]
    )
    verdicts_df = apply_url_rules(
        pages_df, create_dataframe(spark, RULES_SCHEMA, rules), default="block"
    )
    assert collect_by_key(verdicts_df, "page_id", "rule", "verdict") == {
        0: ("shop.org/a", "block"),
        1: ("org/", "allow"),
        2: ("org/a/long/path", "allow"),
        3: (None, "block"),
        4: (None, "block"),
    }


def test_null_rules_and_conflicting_column_names(spark):
    rules_df = create_dataframe(
        spark,
        RULES_SCHEMA,
        [(None, "/", "block"), ("a", "/x", None), ("a", None, "block")],
    )
    pages_df = create_dataframe(spark, PAGES_SCHEMA, [(1, "http://a/x")])
    (row,) = apply_url_rules(
        pages_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(0))), rules_df
    ).collect()
    assert (row.host, row.rule, row.verdict, row.address, row["a.b"]) == (
        "a",
        "a",
        "block",
        0,
        0,
    )


def test_empty_pages_or_rules(spark):
    pages_df = create_dataframe(spark, PAGES_SCHEMA, [(1, "http://a/")])
    rules_df = create_dataframe(spark, RULES_SCHEMA, [("a", "", "block")])
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert collect_by_key(
        apply_url_rules(pages_df, rules_df.limit(0)), "rule", "verdict"
    ) == {None: "allow"}
