"""Test what the batch jobs write, quarantine and leave unchanged, and how they behave on reruns."""

import json
import os
import uuid
from functools import partial

import pytest

from starsift.functions.prompts import ERROR_PREFIX
from starsift.operators.generation import LiveModel, Model
from starsift.operators.keywords import KeywordRules
from starsift.operators.words import WordRules
from starsift.plans import collect, consolidate, dispatch, maintain, summarize
from starsift.plans.summarize import Summarizer
from starsift.sources import summary_files, tables
from starsift.sources.result_tables import quarantine_location
from tests.helpers import (
    timestamp_at,
    make_review_json,
    create_df,
    make_page_html,
    make_notification_payload,
    create_reviews_df,
    collect_rows,
    collect_timed_rows,
)

NOW = timestamp_at(9000.25)


def echo(prompt, log):
    """Fake a model call: log it and echo the keywords, raising if they contain "outage"."""
    keywords = prompt.split("---")[1].strip()
    (log / uuid.uuid4().hex).write_text(keywords)
    if "outage" in keywords:
        raise RuntimeError("503 busy")
    return f"* {keywords}\n"


class CallRecorder:
    def __init__(self, log):
        self.log = log
        self.model = LiveModel(partial(echo, log=log), tasks=2, threads_per_task=2)
        self.summarizer = Summarizer(self.model, now=NOW)

    def made(self):
        return sorted(path.read_text() for path in self.log.iterdir())


@pytest.fixture
def calls(tmp_path_factory):
    return CallRecorder(tmp_path_factory.mktemp("calls"))


def read_json_documents(directory):
    return {
        str(p.relative_to(directory)): json.loads(p.read_bytes())
        for p in directory.rglob("*.json")
    }


def get_inodes(directory):
    """Return each JSON file's (inode, mtime) to detect rewrites, which create a new file."""
    return {
        p.name: (p.stat().st_ino, p.stat().st_mtime_ns)
        for p in directory.rglob("*.json")
    }


def read_quarantined_rows(spark, output_dir, name, *columns):
    return collect_rows(
        spark.read.parquet(quarantine_location(str(output_dir), name)).select(*columns)
    )


def create_uploads_df(spark, *files):
    rows = [
        (n, "lake", f"raw-reviews/{key}", timestamp_at(n), body)
        for n, (key, body) in enumerate(files, 1)
    ]
    return create_df(spark, tables.RAW_FILES, rows)


def create_scrape_dfs(spark, *runs):
    """Create the scrape run and page DataFrames, with one run per (product, pages) tuple."""
    run_rows = [
        (n, f"https://h/shop/{name}/review", timestamp_at(n))
        for n, (name, _) in enumerate(runs, 1)
    ]
    page_rows = [
        (n, page_no, timestamp_at(n), html)
        for n, (_, pages) in enumerate(runs, 1)
        for page_no, html in enumerate(pages, 1)
    ]
    return create_df(spark, tables.SCRAPE_RUNS, run_rows), create_df(
        spark, tables.REVIEW_PAGES, page_rows
    )


def test_collect_writes_latest_non_empty_run_and_reports_empty_runs(spark, tmp_path):
    input_dfs = create_scrape_dfs(
        spark,
        ("soap", [make_page_html((1, "old"))]),
        (
            "soap",
            [
                make_page_html((None, "b"), (5, "a")),
                make_page_html((5, "b"), (2, "c")),
                None,
            ],
        ),
        ("soap", [make_page_html()]),
        ("tea", []),
    )
    for _ in range(2):
        collect.collect_reviews(*input_dfs, str(tmp_path))
    expected = json.loads(make_review_json((None, "b"), (5, "a"), (2, "c")))
    assert read_json_documents(tmp_path) == {"raw-reviews/soap.json": expected}
    empty_runs_df = spark.read.parquet(collect.empty_runs_location(str(tmp_path)))
    assert collect_rows(empty_runs_df.select("run_id", "product_name")) == [
        (3, "soap"),
        (4, "tea"),
    ]


def test_dispatch_deduplicates_deliveries_across_runs(spark, tmp_path):
    deliveries = [
        (1, timestamp_at(0), make_notification_payload("raw-reviews/a+b.json")),
        (2, timestamp_at(0), make_notification_payload("summaries/a.json")),
        (3, timestamp_at(0), "not json"),
        (4, timestamp_at(1), make_notification_payload("raw-reviews/a+b.json")),
    ]
    for batch in (deliveries[:3] * 2, deliveries):
        dispatch.dispatch_uploads(
            create_df(spark, tables.NOTIFICATIONS, batch), str(tmp_path)
        )
    requests_df = spark.read.parquet(dispatch.requests_location(str(tmp_path)))
    path = "s3://lake/raw-reviews/a b.json"
    assert collect_rows(requests_df.select("delivery_id", "input_path")) == [
        (1, path),
        (4, path),
    ]
    dead_letters = read_quarantined_rows(
        spark, tmp_path, "deliveries", "reason", "payload"
    )
    assert dead_letters == [("not_json", "not json")]


def test_summarize_files_writes_documents_and_quarantines_invalid_uploads(
    spark, tmp_path, calls
):
    uploads_df = create_uploads_df(
        spark,
        (
            "soap.json",
            make_review_json((5, "Wangi dan awet"), (3, "biasa"), (None, "outage")),
        ),
        ("soap.json", "[{"),
        ("quiet.json", make_review_json((5, "123"))),
        ("empty.json", "[]"),
        ("", make_review_json((5, "unnamed"))),
    )
    summarize.summarize_files(uploads_df, calls.summarizer, str(tmp_path))
    documents = read_json_documents(tmp_path)
    assert documents.pop("lake/summaries/soap.json") == {
        "product_name": "soap",
        "last_updated_utc": "2025-03-03T02:30:00.250000",
        "generation_inputs": {
            "positive_keywords": ["awet", "wangi"],
            "negative_keywords": ["outage"],
            "neutral_keywords": ["biasa"],
        },
        "summary": {"pros": ["awet, wangi"], "cons": [ERROR_PREFIX + "503 busy"]},
    }
    assert documents.pop("lake/summaries/quiet.json")["summary"] == {
        "pros": [],
        "cons": [],
    }
    assert documents == {}
    assert calls.made() == ["awet, wangi", "outage"]
    quarantined_rows = read_quarantined_rows(
        spark, tmp_path, "uploads", "upload_id", "status", "body"
    )
    assert quarantined_rows == [
        (2, "corrupt", "[{"),
        (5, "unnamed", make_review_json((5, "unnamed"))),
    ]


def test_summarizing_one_path_leaves_other_products_unchanged(spark, tmp_path, calls):
    old_df = create_uploads_df(
        spark, *((f"{name}.json", make_review_json((5, "old"))) for name in "ab")
    )
    new_df = create_uploads_df(
        spark, *((f"{name}.json", make_review_json((5, "new"))) for name in "ab")
    )
    summarize.summarize_files(old_df, calls.summarizer, str(tmp_path))
    summarize.summarize_files(
        new_df, calls.summarizer, str(tmp_path), "s3://lake/raw-reviews/b.json"
    )
    pros = {
        d["product_name"]: d["summary"]["pros"]
        for d in read_json_documents(tmp_path).values()
    }
    assert pros == {"a": ["old"], "b": ["new"]}


def test_backfill_quarantines_unnamed_rows_and_applies_keyword_rules(
    spark, tmp_path, calls
):
    text = "yang " * 12 + "b\nb c skip skip skip"
    reviews_df = create_reviews_df(
        spark, [("a", "5", text), ("a", None, "x"), ("", "5", "y")]
    )
    stop_words_df = spark.createDataFrame([("skip",)], "word string")
    rules = KeywordRules(
        WordRules(stop_words_df, True, True), max_count=None, max_keywords=2
    )
    summarize.summarize_archive(
        reviews_df, Summarizer(calls.model, rules), str(tmp_path)
    )
    assert list(read_json_documents(tmp_path)) == ["summaries/a.json"]
    assert calls.made() == ["b, yang"]
    assert read_quarantined_rows(spark, tmp_path, "reviews", "review_id") == [(3,)]


def test_backfill_writes_nothing_for_empty_input_and_validates_columns(
    spark, tmp_path, calls
):
    empty_df = create_reviews_df(spark, [])
    assert summarize.summarize_archive(
        empty_df, calls.summarizer, str(tmp_path)
    ).isEmpty()
    assert list(tmp_path.iterdir()) == []
    with pytest.raises(ValueError, match="star_rating"):
        summarize.summarize_archive(
            empty_df.drop("star_rating"), calls.summarizer, str(tmp_path)
        )


def test_summarize_pages_resumes_from_written_files_after_failure(
    spark, tmp_path, calls
):
    class SimulatedError(Exception):
        pass

    class FailingModel(Model):
        def answer(self, requests):
            raise SimulatedError

    runs = [
        ("soap", [make_page_html((5, "first"))]),
        ("oil", [make_page_html((5, "older"))]),
    ]
    with pytest.raises(SimulatedError):
        failing_summarizer = Summarizer(FailingModel())
        summarize.summarize_pages(
            *create_scrape_dfs(spark, *runs), failing_summarizer, str(tmp_path)
        )
    assert sorted(read_json_documents(tmp_path)) == [
        "raw-reviews/oil.json",
        "raw-reviews/soap.json",
    ]
    soap_inode = get_inodes(tmp_path / "raw-reviews")["soap.json"]
    runs += [
        ("tea", [make_page_html((5, "second"))]),
        ("oil", [make_page_html((5, "newer"))]),
    ]
    summarize.summarize_pages(
        *create_scrape_dfs(spark, *runs), calls.summarizer, str(tmp_path)
    )
    pros = {
        name: d["summary"]["pros"]
        for name, d in read_json_documents(tmp_path / "summaries").items()
    }
    assert pros == {
        "soap.json": ["first"],
        "tea.json": ["second"],
        "oil.json": ["newer"],
    }
    assert calls.made() == ["first", "newer", "second"]
    assert get_inodes(tmp_path / "raw-reviews")["soap.json"] == soap_inode


def test_summarize_pages_reads_only_files_in_manifest(spark, tmp_path, calls):
    collect.collect_reviews(
        *create_scrape_dfs(spark, ("other", [make_page_html((5, "a"))])), str(tmp_path)
    )
    unlisted_path = tmp_path / "raw-reviews/other.json"
    os.utime(unlisted_path, (0, unlisted_path.stat().st_mtime))
    input_dfs = create_scrape_dfs(spark, ("soap", [make_page_html((5, "wangi"))]))
    summarize.summarize_pages(*input_dfs, calls.summarizer, str(tmp_path))
    assert (unlisted_path.stat().st_atime, calls.made()) == (0, ["wangi"])


def test_consolidation_deduplicates_reviews_and_quarantines_invalid_rows(
    spark, tmp_path
):
    archive_df = create_reviews_df(
        spark, [("soap", None, " a\xa0"), ("soap", "5", None), ("", "5", "x")]
    )
    uploads_df = create_uploads_df(
        spark,
        ("soap.json", make_review_json((4, "a"), (2, "b"), (3, "b"))),
        ("soap.json", make_review_json((1, "B"))),
        ("soap.json", "[{"),
    )
    runs_df, pages_df = create_scrape_dfs(
        spark,
        ("soap", [make_page_html((5, "b"), (1, "c"))]),
        ("gone", [make_page_html((5, "d"))]),
    )
    expected = [
        ("soap", "B", 1, 2, 2, 0, 1, 0),
        ("soap", "a", None, 1, 1, 1, 1, 0),
        ("soap", "b", 2, 1, 1, 0, 2, 1),
        ("soap", "c", 1, 1, 1, 0, 0, 1),
    ]
    for files_df in (uploads_df, uploads_df.filter("upload_id <> 2")):
        source_dfs = (
            archive_df.union(archive_df),
            files_df,
            runs_df.filter("run_id = 1"),
            pages_df.union(pages_df),
        )
        assert (
            collect_timed_rows(
                consolidate.consolidate_reviews(*source_dfs, str(tmp_path))
            )
            == expected
        )
    assert read_quarantined_rows(spark, tmp_path, "uploads", "upload_id") == [(3,)]
    assert read_quarantined_rows(spark, tmp_path, "pages", "run_id", "page_no") == [
        (2, 1)
    ]
    assert read_quarantined_rows(spark, tmp_path, "sightings", "source", "id") == [
        ("archive", 3)
    ]


def seed(spark, store_dir, *summaries):
    """Seed a store from (product, time, pros, cons); the product name is the only positive keyword."""
    rows = [
        (
            f"s3://lake/summaries/{name}.json",
            name,
            updated_at,
            ([name], ["outage"], []),
            (pros, cons),
        )
        for name, updated_at, pros, cons in summaries
    ]
    flattened_df = summary_files.flatten(
        create_df(spark, tables.STORED_SUMMARIES, rows)
    )
    summary_files.seed_store(flattened_df, str(store_dir))


def test_refresh_calls_model_and_writes_only_for_newer_uploads(spark, tmp_path, calls):
    stored_summaries = [
        ("fresh", "2025-04-01T00:00:00", ["old"], []),
        ("stale", "2024-12-01T00:00:00", [], []),
    ]
    seed(spark, tmp_path, *stored_summaries)
    fresh_inode = get_inodes(tmp_path)["fresh.json"]
    names = ("fresh", "stale", "new")
    uploads_df = create_uploads_df(
        spark, *((f"{name}.json", make_review_json((5, name))) for name in names)
    )
    clock_skewed_summarizer = Summarizer(calls.model, now=timestamp_at(0))
    merged_df = maintain.refresh_store(
        uploads_df, clock_skewed_summarizer, str(tmp_path)
    )
    expected_actions = {"fresh": "kept", "stale": "replaced", "new": "inserted"}
    assert (
        dict(collect_rows(merged_df.select("product_name", "action")))
        == expected_actions
    )
    first_run_inodes = get_inodes(tmp_path)
    assert first_run_inodes["fresh.json"] == fresh_inode
    seed(spark, tmp_path, *stored_summaries)
    maintain.refresh_store(uploads_df, clock_skewed_summarizer, str(tmp_path))
    assert get_inodes(tmp_path) == first_run_inodes
    assert calls.made() == ["new", "stale"]


def test_repair_updates_only_successfully_retried_summaries(spark, tmp_path, calls):
    error_lines = [ERROR_PREFIX + "429"]
    seed(
        spark,
        tmp_path,
        ("both", "then", error_lines, error_lines),
        ("cons", "then", ["fine"], error_lines),
    )
    before = read_json_documents(tmp_path)
    maintain.repair_store(spark, calls.model, str(tmp_path))
    after = read_json_documents(tmp_path)
    repaired = after["lake/summaries/both.json"]
    assert repaired["summary"] == {"pros": ["both"], "cons": error_lines}
    assert repaired["last_updated_utc"] != "then"
    assert (
        repaired["generation_inputs"]
        == before["lake/summaries/both.json"]["generation_inputs"]
    )
    assert after["lake/summaries/cons.json"] == before["lake/summaries/cons.json"]


def test_repair_after_backfill_rewrites_document_at_original_path(
    spark, tmp_path, calls
):
    output_dir = tmp_path / "out"
    healthy_model = LiveModel(lambda prompt: "* mended")
    reviews_df = create_reviews_df(spark, [("a b", "5", "outage")])
    summarize.summarize_archive(reviews_df, calls.summarizer, str(output_dir))
    (output_dir / "summaries/by hand.json").write_bytes(
        (output_dir / "summaries/a%20b.json").read_bytes()
    )
    for rescan, expected_manual_line in (
        (False, ERROR_PREFIX + "503 busy"),
        (True, "mended"),
    ):
        maintain.repair_store(spark, healthy_model, str(output_dir), rescan)
        assert {
            name: document["summary"]["pros"]
            for name, document in read_json_documents(tmp_path).items()
        } == {
            "out/summaries/a%20b.json": ["mended"],
            "out/summaries/by hand.json": [expected_manual_line],
        }


def test_preexisting_documents_are_added_to_manifest(spark, tmp_path):
    (tmp_path / "old/summaries").mkdir(parents=True)
    (tmp_path / "old/summaries/tea.json").write_text('{"product_name": "tea"}')
    seed(spark, tmp_path, ("soap", "then", [], []))
    paths_df = summary_files.read_store(spark, str(tmp_path)).select("summary_path")
    assert collect_rows(paths_df) == [
        ("s3://lake/summaries/soap.json",),
        ("s3://old/summaries/tea.json",),
    ]
