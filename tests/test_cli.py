"""Test that each CLI command passes the given paths and options to its job."""

import json

import pytest

from starsift import cli
from starsift.queries import inputs
from starsift.sources import summary_files, tables
from tests.helpers import (
    timestamp_at,
    make_review_json,
    make_notification_payload,
    write_table,
)

OFFLINE_GENERATOR_ARGS = "--generator starsift.operators.offline_model:list_keywords"
RECORDED_REPLIES_ARGS = "--replies {data}/model_replies.parquet"
PAGES_ARGS = "--runs {data}/scrape_runs.parquet --pages {data}/review_pages.parquet"
REVIEWS_ARGS = "--reviews {data}/raw_reviews.parquet"
UPLOADS_ARGS = "--uploads {data}/raw_files.parquet"
NOTIFICATIONS_ARGS = "--notifications {data}/notifications.parquet"
STOP_LIST_ARGS = "--stop-list {data}/stop_words.parquet wide"
SEED_ARGS = "--seed {data}/stored_summaries.parquet"

COMMANDS = {
    f"collect {PAGES_ARGS}": "raw-reviews/soap.json",
    f"export {REVIEWS_ARGS}": "raw-reviews/a%20b%2Bc.json",
    f"dispatch {NOTIFICATIONS_ARGS}": "requests/_SUCCESS",
    f"backfill {REVIEWS_ARGS} {RECORDED_REPLIES_ARGS} {STOP_LIST_ARGS}": "summaries/soap.json",
    f"consolidate {REVIEWS_ARGS} {UPLOADS_ARGS} {PAGES_ARGS}": "reviews/0/0-*/_SUCCESS",
    f"chain {PAGES_ARGS} {OFFLINE_GENERATOR_ARGS}": "summaries/soap.json",
    f"refresh {UPLOADS_ARGS} {RECORDED_REPLIES_ARGS} {SEED_ARGS}": "lake/summaries/empty.json",
    f"watch-summaries {NOTIFICATIONS_ARGS} {UPLOADS_ARGS} {RECORDED_REPLIES_ARGS}": "stage/summaries/soap.json",
    f"watch-lag {NOTIFICATIONS_ARGS} {UPLOADS_ARGS} --max-files 1": "table/0/0-*/_SUCCESS",
}


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_command_writes_its_output(spark, tmp_path, odd_dir, command):
    cli.main([*command.format(data=odd_dir).split(), "--output", str(tmp_path)], spark)
    assert len(list(tmp_path.glob(COMMANDS[command]))) == 1


def test_repair_replaces_stored_error_line(spark, tmp_path, odd_dir):
    summary_files.seed_store(
        inputs.load_stored_summaries(spark, odd_dir), str(tmp_path)
    )
    cli.main(
        f"repair {RECORDED_REPLIES_ARGS} --output {tmp_path}".format(
            data=odd_dir
        ).split(),
        spark,
    )
    document = json.loads((tmp_path / "lake/summaries/soap.json").read_text())
    assert document["summary"]["cons"] == ["Leaks"]


def test_summarize_single_file_with_keyword_options(spark, tmp_path):
    (tmp_path / "soap.json").write_text(make_review_json((5, "wangi " * 11 + "awet")))
    options = f"{OFFLINE_GENERATOR_ARGS} --max-count 0 --max-keywords 1"
    command = (
        f"summarize --files {tmp_path}/soap.json --output {tmp_path}/out {options}"
    )
    cli.main(command.split(), spark)
    document = json.loads((tmp_path / "out/local/summaries/soap.json").read_text())
    assert document["summary"] == {"pros": ["Buyers mention: wangi"], "cons": []}


def test_summarizes_collected_files_without_uploads_table(spark, tmp_path, odd_dir):
    def run_cli(command, data_dir=tmp_path):
        cli.main(command.format(data=data_dir).split(), spark)

    storage = tmp_path / "storage"
    key = "raw-reviews/soap.json"
    deliveries = [
        (1, timestamp_at(1), make_notification_payload(key)),
        (2, timestamp_at(1), make_notification_payload("raw-reviews/absent.json")),
    ]
    write_table(
        tables.NOTIFICATIONS, deliveries, tables.NOTIFICATIONS.location(str(tmp_path))
    )
    run_cli(f"collect {PAGES_ARGS} --output {storage}/lake", odd_dir)
    run_cli(f"dispatch {NOTIFICATIONS_ARGS} --output {tmp_path}/queue")
    for index, command in enumerate(
        [
            f"watch-summaries {NOTIFICATIONS_ARGS}",
            f"summarize --files {storage}/lake/raw-reviews --dispatched {tmp_path}/queue",
            f"summarize-stored --dispatched {tmp_path}/queue",
            f"summarize-stored --input-path s3://lake/{key}",
        ]
    ):
        run_cli(f"{command} {OFFLINE_GENERATOR_ARGS} --output {storage}")
        [summary_path] = storage.glob("*/summaries/*.json")
        assert summary_path == storage / "lake/summaries/soap.json"
        assert "z" * index in summary_path.read_text()
        (storage / "lake" / key).write_text(make_review_json((5, "z" * (index + 1))))


def test_query_command_prints_results(spark, odd_dir, capsys):
    cli.main(["query", "url_product", "--data", odd_dir], spark)
    assert "unknown-product-20250303000003" in capsys.readouterr().out


def test_summarizes_only_dispatched_objects_and_logs_failures(spark, tmp_path, caplog):
    keys = [f"raw-reviews/{name}.json" for name in ("soap", "tea")]
    uploads = [
        (n, "lake", key, timestamp_at(0), make_review_json((5, "wangi")))
        for n, key in enumerate(keys)
    ]
    rows_by_table = {
        tables.RAW_FILES: uploads,
        tables.NOTIFICATIONS: [
            (1, timestamp_at(1), make_notification_payload(keys[0])),
            (2, timestamp_at(1), "{}"),
        ],
        tables.MODEL_REPLIES: [],
    }
    for table, rows in rows_by_table.items():
        write_table(table, rows, table.location(str(tmp_path)))
    for command in (
        f"dispatch {NOTIFICATIONS_ARGS} --output {{data}}/queue",
        f"summarize {UPLOADS_ARGS} {RECORDED_REPLIES_ARGS} --dispatched {{data}}/queue --output {{data}}/store",
    ):
        cli.main(command.format(data=tmp_path).split(), spark)
    assert [path.name for path in tmp_path.rglob("*.json")] == ["soap.json"]
    assert caplog.messages == [
        "Deliveries by outcome: {'rejected': 1, 'started': 1}",
        "1 summaries, 1 of them with a failed model call",
    ]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("--conf oops repair", "expected KEY=VALUE"),
        ("repair --generator nowhere:generate", "No module named 'nowhere'"),
        ("repair --generator json", "json is not a function"),
    ],
)
def test_invalid_option_reports_error_before_spark_starts(capsys, command, complaint):
    with pytest.raises(SystemExit):
        cli.main(command.split())
    assert complaint in capsys.readouterr().err
