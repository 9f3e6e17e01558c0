"""Generate pros and cons with a language model, using live calls or logged responses."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    size,
    spark_partition_id,
    struct,
)

from starsift.functions import prompts
from starsift.operators import keywords as keyword_ops
from starsift.operators.columns import explode_with_position
from starsift.operators.skew import latest_per_group, filter_by_keys
from starsift.scratch import checkpoint, new_folder
from starsift.sources import storage

REQUEST_KEY = ("product_name", "category")

_REPLY_COLUMNS = ("response_text", "error_message")


class Model(ABC):
    """Base class for language model backends."""

    @abstractmethod
    def answer(self, requests: DataFrame) -> DataFrame:
        """Replace ``prompt`` with ``call_id``, ``response_text`` and ``error_message``.

        Requests also have ``product_name`` and ``category``; other columns pass through.
        A failed call has a null ``response_text``. A null prompt must not trigger a call.
        """

    def with_answers(
        self, df: DataFrame, category_prompts: Mapping[str, Column]
    ) -> DataFrame:
        """Add a column of response lines per category, named after the lowercased category."""
        for category, prompt in category_prompts.items():
            requests = df.withColumns({"category": lit(category), "prompt": prompt})
            lines = prompts.parse_reply_lines(*_REPLY_COLUMNS).alias(category.lower())
            df = self.answer(requests).select(*df.columns, lines)
        return df

    def for_products(self, products: DataFrame) -> "Model":
        """Return an equivalent model that only needs to serve the given ``product_name`` values."""
        return self


@dataclass(frozen=True)
class RecordedModel(Model):
    """Replays the latest logged call for each request's product and category."""

    replies: DataFrame
    skip_failures: bool = False

    def answer(self, requests: DataFrame) -> DataFrame:
        """See :meth:`Model.answer`."""
        return requests.drop("prompt").join(
            self._last_calls(), list(REQUEST_KEY), "left"
        )

    def with_answers(
        self, df: DataFrame, category_prompts: Mapping[str, Column]
    ) -> DataFrame:
        """See :meth:`Model.with_answers`. The log is read and joined once for all categories."""
        category_entries = collect_list(struct("category", struct(*_REPLY_COLUMNS)))
        calls_by_product = self._last_calls().groupBy("product_name")
        replies = calls_by_product.agg(
            map_from_entries(category_entries).alias("_replies")
        )
        line_columns = {
            category.lower(): prompts.parse_reply_lines(
                *(col("_replies")[category][name] for name in _REPLY_COLUMNS)
            )
            for category in category_prompts
        }
        joined = df.join(replies, "product_name", "left").withColumns(line_columns)
        return joined.select(*df.columns, *line_columns)

    def for_products(self, products: DataFrame) -> Model:
        """See :meth:`Model.for_products`. Other products' calls are filtered out before ranking."""
        return replace(
            self, replies=filter_by_keys(self.replies, products, "product_name")
        )

    def _last_calls(self) -> DataFrame:
        calls = self.replies
        if self.skip_failures:
            calls = calls.filter(col("response_text").isNotNull())
        return latest_per_group(calls, REQUEST_KEY, ["called_at", "call_id"]).select(
            *REQUEST_KEY, "call_id", *_REPLY_COLUMNS
        )


@dataclass(frozen=True)
class LiveModel(Model):
    """Calls ``generate(prompt)`` on the executors, once per request.

    Each task makes up to roughly ``calls_per_task`` calls and its responses are persisted
    immediately, which bounds the calls repeated after an executor loss. ``tasks`` limits the number
    of concurrent tasks (one per core by default), each making ``threads_per_task`` concurrent calls.
    An exception, or a timeout after ``timeout_seconds``, becomes that request's ``error_message``.
    """

    generate: Callable[[str], str]
    tasks: int | None = None
    threads_per_task: int = 1
    calls_per_task: int = 250
    timeout_seconds: float = 300

    def answer(self, requests: DataFrame) -> DataFrame:
        """See :meth:`Model.answer`."""
        requests = checkpoint(requests)
        parallelism = (
            self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        )
        n_tasks = max(parallelism, math.ceil(requests.count() / self.calls_per_task))
        # Assign rows to tasks round-robin, starting from a per-partition offset.
        row_index = monotonically_increasing_id() + F.hash(spark_partition_id())
        assigned_requests = requests.withColumn(
            "_task", pmod(row_index, lit(n_tasks)).cast("int")
        )
        if self.tasks is None or n_tasks == parallelism:
            responses = checkpoint(self._ask(assigned_requests, n_tasks))
        else:
            responses = self._ask_in_waves(
                assigned_requests, math.ceil(n_tasks / parallelism)
            )
        return responses.withColumn("call_id", lit(None).cast("long"))

    def _ask_in_waves(self, assigned_requests: DataFrame, n_waves: int) -> DataFrame:
        """Run each wave of tasks as a separate job, since Spark can't cap a stage's concurrency."""
        spark = assigned_requests.sparkSession
        scratch_dir = new_folder(assigned_requests.sparkSession, "calls")
        requests = assigned_requests.withColumn(
            "wave", floor(col("_task") / self.tasks)
        )
        requests.repartition("wave").write.partitionBy("wave").parquet(
            f"{scratch_dir}/requests"
        )
        requests = spark.read.parquet(storage.literal(f"{scratch_dir}/requests"))
        for wave in range(n_waves):
            responses = self._ask(
                requests.filter(col("wave") == wave).drop("wave"), self.tasks
            )
            responses.write.mode("append").parquet(f"{scratch_dir}/answers")
        return spark.read.parquet(storage.literal(f"{scratch_dir}/answers"))

    def _ask(self, assigned_requests: DataFrame, n_tasks: int) -> DataFrame:
        requests = assigned_requests.repartitionById(
            n_tasks, col("_task") % n_tasks
        ).drop("_task")
        null_reply_columns = dict.fromkeys(_REPLY_COLUMNS, lit(None).cast("string"))
        output_template = requests.drop("prompt").withColumns(null_reply_columns)
        return requests.mapInArrow(self._answer_batches, output_template.schema)

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.threads_per_task) as pool:
            for batch in batches:
                results = list(
                    pool.map(self._call_in_time, batch["prompt"].to_pylist())
                )
                yield (
                    batch.drop_columns("prompt")
                    .append_column(
                        "response_text", pa.array((r[0] for r in results), pa.string())
                    )
                    .append_column(
                        "error_message", pa.array((r[1] for r in results), pa.string())
                    )
                )

    def _call_in_time(self, prompt: str | None) -> tuple[bytes | None, bytes | None]:
        """Call the model with a timeout.

        Calls can't be interrupted, so one that times out keeps running in its own daemon thread.
        """
        if prompt is None:
            return None, None
        results = [(None, f"no reply within {self.timeout_seconds:g} seconds".encode())]
        thread = threading.Thread(
            target=lambda: results.append(self._call(prompt)), daemon=True
        )
        thread.start()
        thread.join(self.timeout_seconds)
        return results[-1]

    def _call(self, prompt: str) -> tuple[bytes | None, bytes | None]:
        try:
            reply = self.generate(prompt)
            return (None if reply is None else reply.encode(errors="replace")), None
        except Exception as error:
            return None, str(error).encode(errors="replace")


def build_requests(keywords: DataFrame) -> DataFrame:
    """Build one request (``n_keywords``, ``prompt``) per product and category that has keywords."""
    keyword_lists = keyword_ops.collect_keyword_lists(
        keyword_ops.with_category(keywords), REQUEST_KEY
    )
    return keyword_lists.select(
        *REQUEST_KEY,
        size("keywords").cast("long").alias("n_keywords"),
        prompts.build_prompt("category", prompts.join_keywords("keywords")).alias(
            "prompt"
        ),
    )


def with_summary_lines(responses: DataFrame) -> DataFrame:
    """Replace the raw response and error text with summary ``lines`` and a ``failed`` flag."""
    return responses.withColumns(
        {
            "lines": prompts.parse_reply_lines("response_text", "error_message"),
            "failed": col("response_text").isNull(),
        }
    ).drop("response_text", "error_message")


def explode_summary_lines(responses: DataFrame, *keys: str) -> DataFrame:
    """Explode each response into one row per summary ``line``, numbered by ``line_no``."""
    lines = explode_with_position(
        with_summary_lines(responses), "lines", "line_no", "line"
    )
    return lines.select(*keys, "line_no", "line", "failed")
