"""Check that streaming results are independent of input order, batching, restarts and crashes."""

import json
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starsift.operators import summaries
from starsift.operators.generation import LiveModel
from starsift.operators.offline_model import list_keywords
from starsift.plans.summarize import Summarizer
from starsift.queries import inputs, streams
from starsift.sources import summary_files
from starsift.sources.result_tables import quarantine_location
from starsift.sources.tables import (
    MODEL_REPLIES,
    NOTIFICATIONS,
    RAW_FILES,
    RAW_REVIEWS,
    REVIEW_PAGES,
)
from starsift.streaming import reviews, triggers
from starsift.streaming.summaries import LiveSummaries, StoredFileSummaries
from tests.helpers import (
    assert_matches_sql,
    timestamp_at,
    make_review_json,
    make_notification_payload,
    collect_rows,
    write_table,
)
from tests.odd_tables import EDGE_CASE_TABLES


def append_input_file(input_dir, table, rows):
    location = Path(table.location(str(input_dir)))
    location.mkdir(parents=True, exist_ok=True)
    write_table(table, rows, location / f"{len(list(location.iterdir()))}.parquet")


def run_with_crash_recovery(spark, view, input_dir, *tables):
    """Process randomly ordered input in three runs, crashing the second just before its commit."""
    original_store = view.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("simulated crash")

    for run_index in range(3):
        for table in tables:
            shuffled_rows = random.Random(3).sample(
                EDGE_CASE_TABLES[table], len(EDGE_CASE_TABLES[table])
            )
            append_input_file(input_dir, table, shuffled_rows[run_index::3])
        sources = [table.load_stream(spark, str(input_dir)) for table in tables]
        view.store = store_and_crash if run_index == 1 else original_store
        if run_index == 1:
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                view.catch_up(*sources)
        else:
            view.catch_up(*sources)
    return view.read(spark)


@pytest.mark.parametrize(
    ("view", "sql", "tables"),
    [
        pytest.param(view, sql, tables, id=view.__name__)
        for view, sql, *tables in [
            (triggers.EventRequests, streams.STREAM_DISPATCH_ONCE_SQL, NOTIFICATIONS),
            (
                triggers.HourlyOutcomes,
                streams.STREAM_TRIGGER_COUNTERS_SQL,
                NOTIFICATIONS,
            ),
            (triggers.UploadBursts, streams.STREAM_UPLOAD_BURSTS_SQL, NOTIFICATIONS),
            (
                triggers.TriggerLag,
                streams.STREAM_TRIGGER_LAG_SQL,
                RAW_FILES,
                NOTIFICATIONS,
            ),
            (reviews.CollectedReviews, streams.STREAM_COLLECT_PAGES_SQL, REVIEW_PAGES),
            (reviews.CurrentReviews, streams.STREAM_CURRENT_REVIEWS_SQL, RAW_FILES),
            (reviews.CurrentKeywords, streams.STREAM_KEYWORDS_SQL, RAW_REVIEWS),
            (reviews.NegativeAlerts, streams.STREAM_NEGATIVE_ALERTS_SQL, RAW_REVIEWS),
        ]
    ],
)
def test_view_handles_out_of_order_input_and_crash_recovery(
    spark, tmp_path, odd_dir, view, sql, tables
):
    result_df = run_with_crash_recovery(
        spark, view(str(tmp_path / "out")), tmp_path / "in", *tables
    )
    assert_matches_sql(result_df, sql, odd_dir)


def test_summaries_handle_out_of_order_input_and_crash_recovery(
    spark, tmp_path, odd_dir
):
    store_dir = str(tmp_path / "store")
    summarizer = Summarizer(inputs.load_recorded_model(spark, odd_dir))
    view = LiveSummaries(
        store_dir, lambda session: RAW_FILES.load(session, odd_dir), summarizer
    )
    result_df = run_with_crash_recovery(spark, view, tmp_path / "in", NOTIFICATIONS)
    columns = ("summary_path", "product_name", "delivery_id", "upload_id", "n_reviews")
    report_df = summaries.format_report(result_df, *columns)
    assert_matches_sql(report_df, streams.STREAM_SUMMARIES_JOB_SQL, odd_dir)
    stored_df = summary_files.read_store(spark, store_dir)
    documents_df = summary_files.flatten(stored_df).drop("last_updated_utc")
    assert collect_rows(documents_df) == collect_rows(
        result_df.select(*documents_df.columns)
    )
    quarantine_df = spark.read.parquet(quarantine_location(store_dir, "deliveries"))
    assert dict(collect_rows(quarantine_df.groupBy("reason").count())) == {
        "missing": 3,
        "corrupt": 1,
        "unnamed": 1,
        "not_json": 6,
        "no_records": 7,
        "no_bucket": 3,
        "no_key": 2,
    }


def test_running_stream_reprocesses_overwritten_file(spark, tmp_path):
    def upload_review(upload_id, product, text):
        key = f"raw-reviews/{product}.json"
        append_input_file(
            tmp_path,
            RAW_FILES,
            [
                (
                    upload_id,
                    "lake",
                    key,
                    timestamp_at(upload_id),
                    make_review_json((5, text)),
                )
            ],
        )
        append_input_file(
            tmp_path,
            NOTIFICATIONS,
            [(upload_id, timestamp_at(upload_id), make_notification_payload(key))],
        )

    upload_review(1, "soap", "wangi")
    upload_review(2, "tea", "pahit")
    summaries_dir = tmp_path / "store/lake/summaries"
    view = LiveSummaries(
        str(tmp_path / "store"),
        lambda session: RAW_FILES.load(session, str(tmp_path)),
        Summarizer(LiveModel(list_keywords)),
    )
    query = view.start(
        NOTIFICATIONS.load_stream(spark, str(tmp_path)), every="0.2 seconds"
    )
    try:
        query.processAllAvailable()
        assert "wangi" in (summaries_dir / "soap.json").read_text()
        original_tea_summary = (summaries_dir / "tea.json").read_text()
        upload_review(3, "soap", "lembut")
        query.processAllAvailable()
    finally:
        query.stop()
    delivery_metrics = [
        progress.observedMetrics.get("deliveries") for progress in query.recentProgress
    ]
    assert [tuple(counts) for counts in delivery_metrics if counts] == [
        (2, 0, 0),
        (1, 0, 0),
    ]
    assert "wangi" not in (summaries_dir / "soap.json").read_text()
    assert "lembut" in (summaries_dir / "soap.json").read_text()
    assert (summaries_dir / "tea.json").read_text() == original_tea_summary


def test_delivery_does_not_scan_history_of_other_products(spark, tmp_path):
    def make_history_rows(row_id, product):
        upload = (
            row_id,
            "lake",
            f"raw-reviews/{product}.json",
            timestamp_at(0),
            make_review_json((5, product)),
        )
        return {
            RAW_FILES: upload,
            MODEL_REPLIES: (row_id, product, "Pros", timestamp_at(0), 1, product, None),
        }

    for table in (RAW_FILES, MODEL_REPLIES):
        append_input_file(
            tmp_path,
            table,
            [make_history_rows(n, f"other{n}")[table] for n in range(5000)],
        )
        # Intentionally corrupt the historical rows, leaving only the Parquet footer readable.
        [history_file] = Path(table.location(str(tmp_path))).iterdir()
        content = history_file.read_bytes()
        footer = content[-int.from_bytes(content[-8:-4], "little") - 8 :]
        history_file.write_bytes(content[:4] + footer.rjust(len(content) - 4, b"\xff"))
        append_input_file(tmp_path, table, [make_history_rows(5000, "soap")[table]])
    append_input_file(
        tmp_path,
        NOTIFICATIONS,
        [(1, timestamp_at(1), make_notification_payload("raw-reviews/soap.json"))],
    )
    view = LiveSummaries(
        str(tmp_path / "store"),
        lambda session: RAW_FILES.load(session, str(tmp_path)),
        Summarizer(inputs.load_recorded_model(spark, str(tmp_path))),
    )
    result_df = view.catch_up(NOTIFICATIONS.load_stream(spark, str(tmp_path)))
    assert collect_rows(result_df.select("upload_id", "pros")) == [(5000, ["soap"])]


def test_stored_file_summaries_handle_out_of_order_notifications(spark, tmp_path):
    bucket_dir = tmp_path / "storage/lake"
    (bucket_dir / "raw-reviews/old").mkdir(parents=True)
    view = StoredFileSummaries(
        str(bucket_dir.parent), Summarizer(LiveModel(list_keywords))
    )

    def process_deliveries(files, *deliveries):
        for name, body in files.items():
            (bucket_dir / "raw-reviews" / name).write_text(body)
        notifications = [
            (n, timestamp_at(n), make_notification_payload(f"raw-reviews/{name}"))
            for n, name in deliveries
        ]
        append_input_file(tmp_path, NOTIFICATIONS, notifications * 2)
        result_df = view.catch_up(NOTIFICATIONS.load_stream(spark, str(tmp_path)))
        document = json.loads((bucket_dir / "summaries/soap.json").read_text())
        keywords = document["generation_inputs"]["positive_keywords"]
        return (
            collect_rows(result_df.select("delivery_id", "status", "published")),
            keywords,
        )

    files = {
        "soap.json": make_review_json((5, "wangi")),
        "old/soap.json": make_review_json((5, "lama")),
    }
    assert process_deliveries(files, (5, "soap.json"), (1, "tea.json")) == (
        [(1, "missing", False), (5, "ok", True)],
        ["wangi"],
    )
    assert process_deliveries({}, (3, "old/soap.json"), (2, "soap.json")) == (
        [(1, "missing", False), (3, "ok", False), (5, "ok", True)],
        ["wangi"],
    )
    assert process_deliveries(
        {"soap.json": make_review_json((5, "lembut"))}, (6, "soap.json")
    )[1] == ["lembut"]
    # Intentionally malformed JSON.
    assert process_deliveries({"soap.json": "[{"}, (7, "soap.json")) == (
        [(1, "missing", False), (3, "ok", True), (7, "corrupt", False)],
        ["lama"],
    )
    quarantine_df = spark.read.parquet(quarantine_location(view.output, "deliveries"))
    assert collect_rows(quarantine_df.select("delivery_id", "reason")) == [
        (1, "missing"),
        (7, "corrupt"),
    ]


def test_later_reviews_retract_alerts_and_keywords(spark, tmp_path):
    alerts = reviews.NegativeAlerts(str(tmp_path / "alerts"))
    keywords = reviews.CurrentKeywords(str(tmp_path / "keywords"))
    review_rows = [
        (n, "soap", timestamp_at(n), "1" if n < 5 else "5", "biasa biasa")
        for n in range(11)
    ]
    row_counts = []
    for batch in (review_rows[:10], review_rows[10:]):
        append_input_file(tmp_path, RAW_REVIEWS, batch)
        source_df = RAW_REVIEWS.load_stream(spark, str(tmp_path))
        row_counts.append(
            (alerts.catch_up(source_df).count(), keywords.catch_up(source_df).count())
        )
    assert row_counts == [(7, 2), (0, 1)]


def test_batch_without_review_file_notifications_writes_no_summary(
    spark, tmp_path, odd_dir
):
    append_input_file(
        tmp_path,
        NOTIFICATIONS,
        [(1, timestamp_at(9000), make_notification_payload("summaries/soap.json"))],
    )
    summarizer = Summarizer(inputs.load_recorded_model(spark, odd_dir))
    store_dir = tmp_path / "store [1]"
    view = LiveSummaries(
        str(store_dir), lambda session: RAW_FILES.load(session, odd_dir), summarizer
    )
    assert view.catch_up(NOTIFICATIONS.load_stream(spark, str(tmp_path))).isEmpty()
    assert list(store_dir.rglob("*.json")) == []
