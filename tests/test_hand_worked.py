"""Test each report against hand-computed results on small datasets, including ties and boundaries.

Times are seconds after midnight on Monday, 3 March 2025.
"""

import math
import random

import pytest

from starsift.functions import text
from starsift.queries.catalog import all_queries
from starsift.sources.tables import ALL_TABLES
from tests.helpers import (
    STOP_WORDS,
    make_review_html,
    assert_same_rows,
    timestamp_at,
    make_review_json,
    make_page_html,
    make_notification_payload,
    make_review_rows,
    collect_timed_rows,
    write_table,
)

HOUR, DAY, WEEK = 3600, 86_400, 604_800
SOAP = "raw-reviews/soap.json"
TEA = "raw-reviews/tea.json"
ERROR_LINE = "Could not generate summary due to an API error: 503"
TWELVE_WORDS = "b c d e f g h i j k l m"


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on the given tables (all others empty) and assert it returns the expected rows."""

    def assert_query_result(query_name, expected, **rows_by_table):
        for table in ALL_TABLES:
            write_table(
                table, rows_by_table.get(table.name, []), table.location(str(tmp_path))
            )
        assert_same_rows(
            collect_timed_rows(all_queries()[query_name](spark, str(tmp_path))),
            expected,
        )

    return assert_query_result


def uploads(*files):
    """Build upload table rows from (key, time, body) tuples."""
    return [
        (n, "lake", key, timestamp_at(time), body)
        for n, (key, time, body) in enumerate(files, 1)
    ]


def make_notification_rows(*events):
    """Build notification table rows from (time, payload) tuples, duplicating each row."""
    return [
        (n, timestamp_at(time), payload) for n, (time, payload) in enumerate(events, 1)
    ] * 2


def make_run_rows(*runs):
    """Build scrape run table rows from (shop/product slug, time) tuples."""
    return [
        (n, f"https://h/{slug}/review", timestamp_at(time))
        for n, (slug, time) in enumerate(runs, 1)
    ]


def get_summary_uri(name):
    return f"s3://lake/summaries/{name}.json"


def make_summary_row(name, updated_at=None, keywords=None, lines=None):
    return (get_summary_uri(name), name, updated_at, keywords, lines)


def test_stop_words_match_reference_list():
    assert len(set(STOP_WORDS)) == 33
    assert list(text.STOP_WORDS) == STOP_WORDS


def test_summary_prompts_renders_full_prompt(check):
    prompt = (
        "\n    You are a helpful assistant who summarizes customer feedback.\n    Based on the"
        " following highly relevant keywords extracted from many customer reviews, generate a"
        " bulleted list of the main Cons.\n    The summary should be concise, easy to read, and"
        " written in a natural tone.\n\n    KEYWORDS:\n    ---\n    bocor, telat\n    ---\n    \n"
        "    SUMMARY OF CONS:\n    "
    )
    reviews = make_review_rows([("p", "1", "Telat dan bocor"), ("p", "3", "biasa")])
    check("summary_prompts", [("p", "Cons", 2, prompt)], raw_reviews=reviews)


def test_slug_collisions(check):
    runs = make_run_rows(
        ("b/soap", 5), ("a/soap", 5), ("b/soap", 1), ("/soap", 9), *[("a/tea", 1)] * 2
    )
    check("slug_collisions", [("soap", 3, 2, "a/b", 1, "a")], scrape_runs=runs)


def test_page_stats(check):
    no_rating_html = make_review_html("bintang 5", "c").replace(
        "icnStarRating", "other"
    )
    pages = [
        (1, 4, timestamp_at(0), make_page_html((5, "a"), (5, ""), (5, "c"))),
        *[
            (
                1,
                1,
                timestamp_at(9),
                make_page_html((5, "a"), (1, " a "), (5, "b")) + no_rating_html,
            )
        ]
        * 2,
        (1, 2, timestamp_at(1), None),
        (2, 1, timestamp_at(1), make_page_html((5, "a"))),
    ]
    expected = [
        (1, 1, 4, 3, 2, 2),
        (1, 2, 0, 0, 0, 2),
        (1, 4, 3, 3, 2, 4),
        (2, 1, 1, 1, 1, 1),
    ]
    check("page_stats", expected, review_pages=pages)


def test_scrape_run_outcomes(check):
    last_page = make_page_html((5, "a"))
    page_with_next = make_page_html((5, "a"), (5, "b"), next_button="")
    pages = [
        (1, 1, page_with_next),
        (1, 2, last_page),
        (2, 1, page_with_next),
        (3, 2, last_page),
        (4, 1, None),
        (9, 1, last_page),
    ]
    check(
        "scrape_run_outcomes",
        [
            (1, 2, 2, "complete"),
            (2, 1, 2, "broke_off"),
            (3, 1, 1, "gaps"),
            (4, 1, 0, "broke_off"),
            (5, 0, 0, "no_pages"),
        ],
        scrape_runs=make_run_rows(*[("s/soap", 0)] * 5),
        review_pages=[
            (run_id, page_no, timestamp_at(0), html) for run_id, page_no, html in pages
        ]
        * 2,
    )


def test_markup_health(check):
    html = (
        make_page_html((None, ""), (5, "a")) + '<article class="css-15m2bcr"></article>'
    )
    pages = [(1, 1, timestamp_at(DAY - 1), html)] * 2 + [
        (1, 2, timestamp_at(DAY), None),
        (1, 3, timestamp_at(DAY), make_page_html()),
    ]
    expected = [
        ("2025-03-03", 1, 0, 3, 1, 1, 2, 1),
        ("2025-03-04", 2, 2, 0, 0, 0, 0, 0),
    ]
    check("markup_health", expected, review_pages=pages)


# The second upload is intentionally malformed, and the last one arrives out of order.
UPLOAD_VERSIONS = uploads(
    (SOAP, 5, make_review_json((None, "a"), (2, "b"), (5, "d"))),
    (SOAP, 5, "[{"),
    (SOAP, 5, make_review_json((None, "a"), (5, "c"))),
    (
        SOAP,
        1,
        make_review_json((None, "a"), (5, "a"), (None, "b"), (5, "c"), (5, None)),
    ),
)


def test_upload_changes(check):
    expected = [(4, None, 3, 0, 0, 0), (1, 4, 1, 1, 1, 1), (3, 1, 1, 2, 0, 1)]
    check("upload_changes", expected, raw_files=UPLOAD_VERSIONS)


def test_review_history(check):
    periods = [(4, "a", None, 1, None), (4, "b", None, 1, 5), (4, "c", 5, 1, 5)]
    periods += [(1, "b", 2, 5, 5), (1, "d", 5, 5, 5), (3, "c", 5, 5, None)]
    check(
        "review_history",
        [(*p[:2], "lake", SOAP, *p[2:]) for p in periods],
        raw_files=UPLOAD_VERSIONS,
    )


def test_file_intake_audit(check):
    body = make_review_json((5, "a"), (5, "a"), ("lima", ""), (None, " "), (4.5, None))
    files = [
        (SOAP, body),
        (SOAP, " \n"),
        (SOAP, None),
        ("raw-reviews/", body),
        ("Raw/x", body),
    ]
    non_ok_statuses = enumerate(["empty", "corrupt", "unnamed", "skipped"], 2)
    check(
        "file_intake_audit",
        [(1, "ok", 5, 2, 2), *((n, status, 0, 0, 0) for n, status in non_ok_statuses)],
        raw_files=uploads(*((key, 0, content) for key, content in files)),
    )


def test_upload_reconciliation(check):
    oil_key = "raw-reviews/oil.json"
    missing_key = "raw-reviews/gone.json"
    check(
        "upload_reconciliation",
        [
            ("lake", SOAP, 2, 1, 5, 5, "current"),
            ("lake", TEA, 1, 1, 5, 4, "behind"),
            ("lake", oil_key, 1, 0, 1, None, "never_started"),
            ("lake", missing_key, 0, 1, None, 2, "no_object"),
        ],
        raw_files=uploads(
            (SOAP, 5, ""), (SOAP, 1, ""), (TEA, 5, ""), (oil_key, 1, ""), ("x", 1, "")
        ),
        notifications=make_notification_rows(
            (5, make_notification_payload(SOAP, oil_key)),
            (4, make_notification_payload(TEA)),
            (2, make_notification_payload(missing_key)),
        ),
    )


def test_summary_freshness(check):
    body = make_review_json((5, "a"))
    updated_at = "2025-03-03T00:00:05"
    upload_times = [("soap", 5), ("tea", 5), ("tea", 6), ("oil", 1), ("new", 1)]
    check(
        "summary_freshness",
        [
            (get_summary_uri("soap"), 5, 5, 0, "fresh"),
            (get_summary_uri("tea"), 6, 5, 1, "stale"),
            (get_summary_uri("oil"), 1, None, 1, "stale"),
            (get_summary_uri("new"), 1, None, 1, "missing"),
            (get_summary_uri("old"), None, 5, 0, "orphan"),
        ],
        raw_files=uploads(
            *((f"raw-reviews/{n}.json", t, body) for n, t in upload_times),
            (SOAP, 9, "[]"),
        ),
        stored_summaries=[
            *(make_summary_row(n, updated_at) for n in ("soap", "tea", "old")),
            make_summary_row("oil", "May"),
        ],
    )


def test_summary_keyword_drift(check):
    expected_drift = [
        ("positive", 1, 2, 1, 0.25),
        ("negative", 0, 1, 0, 0.0),
        ("neutral", 0, 0, 0, 1.0),
    ]
    latest_body = make_review_json((5, "b d e"), (1, "b"))
    stored_keywords = (["c", "b", "b", None], None, [])
    check(
        "summary_keyword_drift",
        [(get_summary_uri("soap"), *row) for row in expected_drift],
        raw_files=uploads(
            (SOAP, 2, latest_body), (SOAP, 1, make_review_json((5, "c")))
        ),
        stored_summaries=[
            make_summary_row("soap", keywords=stored_keywords),
            make_summary_row("tea"),
        ],
    )


def test_summary_grounding(check):
    keywords = (["wangi", "wangi", "box"], ["bocor", "box"], ["ish"])
    lines = (["", "Wangi box, BOX; bocor-ish"], [ERROR_LINE, "wangi"])
    check(
        "summary_grounding",
        [
            (get_summary_uri("soap"), "Pros", 2, 4, 2, 1),
            (get_summary_uri("soap"), "Cons", 2, 1, 0, 1),
        ],
        stored_summaries=[make_summary_row("soap", None, keywords, lines)],
    )


def test_repeated_prompts(check):
    versions = [[(5, "b c")], [(5, "c b b"), (1, "x")], [(5, "d")], [(3, "e")]]
    versions.append([(5, "b c"), (1, "x")])
    check(
        "repeated_prompts",
        [
            (get_summary_uri("soap"), "Pros", 4, 2, 1),
            (get_summary_uri("soap"), "Cons", 2, 1, 1),
        ],
        raw_files=uploads(
            *((SOAP, 0, make_review_json(*reviews)) for reviews in versions)
        ),
    )


def test_model_call_health(check):
    outcomes = [(40, "", None), (10, None, "b"), (30, None, "a"), (20, None, None)]
    outcomes.append((None, "x", None))
    calls = [
        (n, "p", "Pros", timestamp_at(0), *outcome)
        for n, outcome in enumerate(outcomes)
    ]
    check(
        "model_call_health",
        [
            ("2025-03-03", "Pros", 5, 3, "a", 20, 40),
            ("2025-03-02", "Pros", 1, 0, None, None, None),
        ],
        model_replies=[
            *calls,
            calls[1],
            (9, "p", "Pros", timestamp_at(-1), None, "x", None),
        ],
    )


def test_keywords_strict(check):
    reviews = [
        ("p", "5", f"{TWELVE_WORDS}\n{TWELVE_WORDS}\tb z"),
        ("p", None, "unrated"),
    ]
    expected = [("p", "positive", word, 2, 2) for word in TWELVE_WORDS.split()[1:]]
    expected.append(("p", "positive", "b", 3, 1))
    check("keywords_strict", expected, raw_reviews=make_review_rows(reviews))


def test_keyword_rule_comparison(check):
    reviews = [("p", "5", "x " * 11 + "y " * 10 + TWELVE_WORDS), ("p", "1", "x " * 11)]
    expected = [("p", "positive", 14, 13, 10, 9, 22 / 33, 29 / 33)]
    expected.append(("p", "negative", 1, 0, 1, 0, 0.0, 1.0))
    check("keyword_rule_comparison", expected, raw_reviews=make_review_rows(reviews))


def test_distinctive_keywords(check):
    reviews = [("p", "5", "all c b"), ("q", "5", "all d d"), ("p", "1", "alone")]
    ranked_keywords = [("p", 1, "b", 1), ("p", 2, "c", 1), ("q", 1, "d", 2)]
    expected = [
        (p, "positive", rank, word, n, 1, n * math.log(2))
        for p, rank, word, n in ranked_keywords
    ]
    check("distinctive_keywords", expected, raw_reviews=make_review_rows(reviews))


def test_polar_words(check):
    reviews = [
        ("p", "5", "good good box"),
        ("q", "1", "box"),
        ("p", None, "x"),
        ("p", "3", "y"),
    ]
    expected = [("good", 2, 0, 1.8), ("box", 1, 1, 0.6)]
    check("polar_words", expected, raw_reviews=make_review_rows(reviews))


def test_rating_text_mismatches(check):
    # Each word occurs 59 times in its own sentiment and twice in the other: a smoothed ratio of 20.
    rated_texts = [
        ("5", "good " * 59),
        ("1", "bad " * 59),
        ("1", "good good"),
        *[("5", "bad")] * 2,
    ]
    reviews = make_review_rows(
        [("p", *review) for review in [*rated_texts, (None, "good good")]]
    )
    check(
        "rating_text_mismatches",
        [(3, "p", "negative", 2 * math.log(20))],
        raw_reviews=reviews,
    )


def test_top_phrases(check):
    texts = ["x x x", "b c", "b c", "b dan d", "b  d", "b d"]
    expected = [("p", "positive", 1, "b c", 2), ("p", "positive", 2, "x x", 2)]
    check(
        "top_phrases",
        expected,
        raw_reviews=make_review_rows([("p", "5", t) for t in texts]),
    )


def test_negated_words(check):
    texts = [
        "TIDAK  bagus",
        "tidak sangat bagus",
        "bagus tidak",
        "awet",
        "belum ga awet",
    ]
    expected = [("p", "negative", "bagus", 1, 3), ("p", "negative", "awet", 1, 2)]
    check(
        "negated_words",
        expected,
        raw_reviews=make_review_rows([("p", "1", t) for t in texts]),
    )


def test_contested_keywords(check):
    rated_texts = [
        ("5", "b " * 10 + "c " * 11 + "d"),
        ("1", "b c"),
        (None, "b"),
        ("3", "d"),
    ]
    reviews = make_review_rows(
        [*(("p", *review) for review in rated_texts), ("q", "1", "d")]
    )
    check("contested_keywords", [("p", "b", 10, 2, 1)], raw_reviews=reviews)


def test_keyword_evidence(check):
    timed_texts = [(9, "Box box"), (1, "box"), (5, "box!"), (5, "box?"), (99, "boxes")]
    reviews = [
        (n, "p", timestamp_at(time), "5", review_text)
        for n, (time, review_text) in enumerate(timed_texts, 1)
    ]
    expected = [("box", 1, 1, "Box box"), ("box", 2, 4, "box?"), ("box", 3, 3, "box!")]
    expected.append(("boxes", 1, 5, "boxes"))
    check(
        "keyword_evidence",
        [("p", "positive", *row) for row in expected],
        raw_reviews=reviews * 2,
    )


def test_stopword_candidates(check):
    # Each sentiment has seven tokens, and the threshold of 10% of the 20 products is two.
    reviews = [("p", "5", "b b c d d d e"), ("q", "1", "b c d f f f"), ("p", "1", "e")]
    reviews += [(f"quiet{n}", "5", None) for n in range(18)]
    check(
        "stopword_candidates",
        [("b", 3, 2, True), ("c", 2, 2, False)],
        raw_reviews=make_review_rows(reviews),
        stop_words=[("chat", "b"), ("wide", "b"), ("wide", "C"), ("wide", None)],
    )


def test_keyword_centrality(check):
    hub = left = right = 1.0
    for _ in range(20):
        hub, left, right = (
            0.15 + 0.85 * x for x in (left + right, hub * 2 / 3, hub / 3)
        )
    reviews = make_review_rows(
        [("p", "5", t) for t in ("left dan hub hub right", "hub left", "lone")]
    )
    expected = [("hub", 2, hub), ("left", 1, left), ("right", 1, right)]
    check(
        "keyword_centrality",
        [("p", "positive", *row) for row in expected],
        raw_reviews=reviews,
    )


def test_stream_dispatch_once(check):
    event = make_notification_payload(SOAP)
    next_event = make_notification_payload(SOAP, sequence=2)
    check(
        "stream_dispatch_once",
        [(2, 1, f"s3://lake/{SOAP}", 3), (4, 2, f"s3://lake/{SOAP}", 1)],
        notifications=make_notification_rows(
            (WEEK, event), (1, event), (1, event), (2, next_event), (0, "{}")
        ),
    )


def test_stream_trigger_counters(check):
    events = make_notification_rows(
        (0, make_notification_payload(SOAP)),
        (HOUR - 1, make_notification_payload("logs/x")),
        (HOUR, None),
    )
    check(
        "stream_trigger_counters", [(0, 1, 1, 0), (HOUR, 0, 0, 1)], notifications=events
    )


def test_stream_upload_bursts(check):
    events = make_notification_rows(
        *((time, make_notification_payload(SOAP)) for time in (0, 1200, 1801, 600))
    )
    expected = [(f"s3://lake/{SOAP}", 0, 1200, 3), (f"s3://lake/{SOAP}", 1801, 1801, 1)]
    check("stream_upload_bursts", expected, notifications=events)


def test_stream_trigger_lag(check):
    check(
        "stream_trigger_lag",
        [(1, None, None), (2, 1, 3_600_000), (3, 1, 0), (4, 3, 1)],
        raw_files=uploads(
            *((SOAP, time, None) for time in (-1, 0, HOUR, HOUR + 1)), ("x", 0, "")
        ),
        notifications=make_notification_rows(
            *((t, make_notification_payload(SOAP)) for t in (HOUR, HOUR, HOUR + 1.0019))
        ),
    )


def test_stream_current_reviews(check):
    expected = [(1, 3, "soap", "a", "negative"), (2, 3, "soap", "c", "positive")]
    check(
        "stream_current_reviews",
        [("lake", SOAP, *row) for row in expected],
        raw_files=UPLOAD_VERSIONS,
    )


def test_stream_collect_pages(check):
    pages = [
        (1, 2, timestamp_at(0), make_page_html((5, "a"), (4, ""))),
        (1, 1, timestamp_at(9), make_page_html((3, "b"), (None, "a"), (1, "a"))),
        (2, 1, timestamp_at(0), make_page_html((2, "a"))),
    ]
    expected = [
        (1, 1, 1, 3, "b"),
        (1, 1, 2, None, "a"),
        (1, 2, 2, 4, ""),
        (2, 1, 1, 2, "a"),
    ]
    check("stream_collect_pages", expected, review_pages=pages * 2)
