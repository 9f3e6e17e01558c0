"""Test that mid-task failures do not affect the results."""

import json
import os
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from starsift.operators.generation import LiveModel
from starsift.operators.skew import sort_into_partitions
from starsift.sources import named_files
from starsift.sources.result_tables import TotalsTable
from tests.helpers import collect_rows


def kill_worker_on_first_attempt(log):
    """Simulate node loss by exiting the Python worker without cleanup on the first attempt."""
    context = TaskContext.get()
    if context.attemptNumber() == 0:
        (log / f"{context.stageId()}-{context.partitionId()}").touch()
        os._exit(1)


def get_failed_stages(log):
    return {path.name.partition("-")[0] for path in log.iterdir()}


def test_files_are_complete_after_writer_crashes_in_both_stages(
    spark, tmp_path, tmp_path_factory, many_partitions
):
    crash_log_dir = tmp_path_factory.mktemp("deaths")

    class CrashingFraming(named_files.Framing):
        def around(self, entries):
            for chunk in super().around(entries):
                if chunk == self.closing:
                    kill_worker_on_first_attempt(crash_log_dir)
                yield chunk

    numbers_df = spark.range(900).selectExpr(
        "id", "IF(id < 800, 'hot', concat('n', id % 10)) AS key"
    )
    text = col("id").cast("string")
    framing = CrashingFraming(b"[", b",", b"]")
    file_set = named_files.FileSet(str(tmp_path), "numbers")
    file_set.write_sorted(
        sort_into_partitions(numbers_df, ["key"], ["id"]), col("key"), text, framing
    )
    expected = {"hot": [*range(800)]} | {
        f"n{n}": [*range(800 + n, 900, 10)] for n in range(10)
    }
    output_paths = [
        path for path in tmp_path.iterdir() if path.name != named_files.MANIFESTS
    ]
    assert {
        path.name: json.loads(path.read_bytes()) for path in output_paths
    } == expected
    assert collect_rows(file_set.manifest(spark)) == [
        (name,) for name in sorted(expected)
    ]
    assert len(get_failed_stages(crash_log_dir)) == 2


def test_replies_survive_task_failure_and_are_not_recomputed(spark, tmp_path):
    def generate(prompt):
        if prompt == "7":
            kill_worker_on_first_attempt(tmp_path)
        return f"{prompt} {os.urandom(8).hex()}"

    requests_df = spark.range(20).selectExpr("id", "CAST(id AS STRING) AS prompt")
    replies_df = LiveModel(generate, tasks=4).answer(requests_df)
    replies = collect_rows(replies_df.select("id", "response_text"))
    assert [reply.split()[0] for _, reply in replies] == [str(n) for n in range(20)]
    assert collect_rows(replies_df.select("id", "response_text")) == replies
    assert len(get_failed_stages(tmp_path)) == 1


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    table = TotalsTable(str(tmp_path), "key string, n bigint", ("key",))
    changes_df = spark.createDataFrame([("a", 1)], table.schema)
    for batch_id in (0, 1):
        table.upsert(changes_df, batch_id)
    [success_marker] = tmp_path.glob("0/1-*/_SUCCESS")
    success_marker.unlink()
    assert collect_rows(table.read(spark)) == [("a", 1)]
    table.upsert(changes_df, 1)
    assert collect_rows(table.read(spark)) == [("a", 2)]


@pytest.mark.parametrize("tasks", [None, 2])
def test_task_retry_repeats_only_its_own_model_calls(spark, tmp_path_factory, tasks):
    call_log_dir, crash_log_dir = (
        tmp_path_factory.mktemp(name) for name in ("calls", "deaths")
    )

    def generate(prompt):
        context = TaskContext.get()
        (
            call_log_dir
            / f"{context.stageId()} {context.partitionId()} {context.attemptNumber()} {prompt}"
        ).touch()
        if prompt == "99":
            kill_worker_on_first_attempt(crash_log_dir)
        return prompt

    requests_df = spark.range(0, 100, 1, 1).selectExpr(
        "id", "CAST(id AS STRING) AS prompt"
    )
    replies_df = LiveModel(generate, tasks, calls_per_task=10).answer(requests_df)
    assert collect_rows(replies_df.select("id", "response_text")) == [
        (n, str(n)) for n in range(100)
    ]
    calls = [tuple(path.name.split()[:2]) for path in call_log_dir.iterdir()]
    assert 100 < len(calls) <= 110
    if tasks:
        assert max(Counter(stage for stage, _ in set(calls)).values()) == tasks
