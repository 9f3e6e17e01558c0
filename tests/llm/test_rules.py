"""Tests for URL rules and quality rules against reference implementations."""

import itertools
import random
from collections import Counter

import duckdb
import pytest

from starsift.llm import quality_rules, queries, url_rules
from starsift.llm.quality_rules import BASE, STANDARD, STRICT, Rule
from tests.helpers import assert_same_rows, sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_words,
    split_words,
)

RULES_SCHEMA = "host string, path string, verdict string"


def judged(spark, urls, rules, **options):
    pages_df = create_docs_df(spark, urls).toDF("page_id", "url")
    return collect_rows(
        url_rules.apply_url_rules(
            pages_df, spark.createDataFrame(rules, RULES_SCHEMA), **options
        ).drop("url")
    )


def test_parses_and_classifies_example_urls(spark, either_join):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://M.EXAMPLE.org/es/x?q=/": (
            "m.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15#a": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "a://com/de/b://org/\n": ("com", "/de/b://org/\n", "com/de/", "block"),
        "://É.com/fr/": ("É.com", "/fr/", "com/fr/", "allow"),
        f"x://{'a.' * 9999}com/de/": (f"{'a.' * 9999}com", "/de/", "com/de/", "block"),
    }
    assert [row[1:] for row in judged(spark, cases, queries.URL_RULES)] == list(
        cases.values()
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_url_verdicts_match_brute_force_despite_hash_prefix_collisions(
    spark, prefix_bytes
):
    rng = random.Random(1)
    hosts = [
        ".".join(p) for n in (1, 2, 3, 4) for p in itertools.product("abc", repeat=n)
    ]
    paths = [
        "/" + "".join(p) for n in range(4) for p in itertools.product("x/y", repeat=n)
    ] + [""]
    verdicts = ("allow", "block")
    rules = [tuple(map(rng.choice, (hosts[:39], paths, verdicts))) for _ in range(150)]
    urls = [(rng.choice(hosts), rng.choice(paths)) for _ in range(500)]

    def resolve_verdict(host, path):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), r[2], len(r[0])),
            default=None,
        )
        return (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "block")
        )

    url_strings = [f"https://{host}{path}" for host, path in urls]
    actual = judged(
        spark, url_strings, rules, default="block", prefix_bytes=prefix_bytes
    )
    assert [row[3:] for row in actual] == [resolve_verdict(*url) for url in urls]


def test_handles_edge_case_pages_and_rules(spark):
    pages_df = spark.createDataFrame(
        [("x://a/", 1, 2)] * 2, "url string, rule int, _stem_0 int"
    )
    edge_case_rules = [
        ("A", None, "block"),
        ("A", "", "block"),
        (None, "/", "allow"),
        ("a", "/", None),
    ]
    rules_df = spark.createDataFrame(edge_case_rules, RULES_SCHEMA)
    assert (
        collect_rows(url_rules.apply_url_rules(pages_df, rules_df))
        == [("x://a/", "a", 2, "a", "/", "block")] * 2
    )
    assert (
        collect_rows(
            url_rules.apply_url_rules(pages_df, rules_df.limit(0)).select("verdict")
        )
        == [("allow",)] * 2
    )
    assert url_rules.apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    with pytest.raises(ValueError, match="deny"):
        url_rules.apply_url_rules(
            pages_df, spark.createDataFrame([("a", "/", "deny")], RULES_SCHEMA)
        )


def test_url_verdicts_match_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_root}/sf0.1/pages.parquet").create_view("pages")
        expected = connection.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert_same_rows(
        collect_rows(queries.url_verdicts(spark, f"{data_root}/sf0.1")), expected
    )


def reference_text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + shift
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for shift in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_bullet_lines": sum(
            split_words(line)[0] in ("-", "*", "•") for line in lines
        ),
        "n_ellipsis_lines": sum(
            split_words(line)[-1].endswith(("...", "…")) for line in lines
        ),
    }


def test_text_metrics_match_reference(spark):
    rng = random.Random(2)
    fragments = [*"aaaAé#*-•…\0😀", "...", "long-enough-word", *"     \n\n\n\r\t\xa0"]
    texts = [
        "".join(rng.choices(fragments, k=n % 90)) for n in range(900)
    ] + EDGE_CASE_TEXTS * 2
    texts.append("many words again\n" * 60_000)
    for corpus in (texts, [None], [" "]):
        expected = [
            (n, *reference_text_metrics(text).values()) for n, text in enumerate(corpus)
        ]
        ledger_df = quality_rules.build_ledger(create_docs_df(spark, corpus))
        assert (
            collect_rows(ledger_df.select("doc_id", *reference_text_metrics("")))
            == expected
        )


def test_policies_and_ablations_work_from_persisted_ledger(spark, tmp_path):
    words = generate_words(random.Random(3), 50)
    expected_failures = {
        " ".join(words): [],
        " ".join(words[:49]): ["too_short"],
        None: ["too_short"],
        " ".join(words[:25] + ["again"] * 25): ["some_repetition"],
        " ".join(words[:24] + ["again"] * 26): ["repeated_phrases", "some_repetition"],
        "# ".join(words): ["symbols"],
        " | ".join(words): ["symbols", "few_letters"],
        " ".join(words).upper(): ["shouting"],
        "...\n".join(words): ["teasers"],
    }
    docs_df = create_docs_df(spark, expected_failures).selectExpr(
        "*", "'x' AS n_words", "'y' AS failures"
    )
    quality_rules.build_ledger(docs_df).drop("text").write.parquet(
        str(tmp_path / "ledger")
    )
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    masks = [mask for _, mask in collect_rows(ledger_df.select("doc_id", "failures"))]
    actual_failures = [
        [rule.name for rule in STRICT.rules if mask & rule.mask] for mask in masks
    ]
    assert actual_failures == list(expected_failures.values())
    for policy, expected_count in ((BASE, 6), (STANDARD, 2), (STRICT, 1)):
        assert (
            quality_rules.apply_policy(ledger_df, policy).filter("kept").count()
            == expected_count
        )

    report = {
        row[0]: row[1:]
        for row in collect_rows(quality_rules.compute_ablations(ledger_df))
    }
    assert report["too_short"] == (2, 2, 49, 4)
    assert report["symbols"] == (2, 1, 50, 3)
    assert report["few_letters"] == (1, 0, 0, 2)
    assert {
        row[1:]
        for row in collect_rows(quality_rules.compute_ablations(ledger_df.limit(0)))
    } == {(0, 0, 0, 0)}
    changes = [
        row[:3]
        for row in collect_rows(
            quality_rules.compare_policies(ledger_df, STANDARD, STRICT)
        )
    ]
    assert changes == sort_rows([(True, True, 1), (True, False, 1), (False, False, 7)])
    lenient_df = quality_rules.reevaluate(
        ledger_df, [Rule(0, "too_short", "n_words < 10")]
    )
    assert lenient_df.filter(BASE.keeps()).count() == 8
    assert quality_rules.build_ledger(docs_df.limit(0)).isEmpty()
