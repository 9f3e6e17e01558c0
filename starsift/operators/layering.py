"""Hierarchical summarization of arbitrarily long keyword lists using bounded-size prompts.

Each batch of keywords is summarized independently. Adjacent partial summaries are then merged
in a tree reduction until one remains per product and category. This distributes a long list
across many tasks, so no single row has to hold all of it.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from starsift.functions import prompts
from starsift.operators import generation
from starsift.operators import keywords as keyword_ops
from starsift.operators.generation import REQUEST_KEY, Model
from starsift.operators.skew import join_lookup
from starsift.scratch import checkpoint

SUMMARIES_PER_MERGE = 8

_COUNT_COLUMNS = ("n_keywords", "n_calls", "n_failed_calls", "n_covered")


def summarize_hierarchically(
    keywords: DataFrame,
    model: Model,
    batch_size: int = keyword_ops.KEYWORDS_PER_BATCH,
    fan_in: int = SUMMARIES_PER_MERGE,
) -> DataFrame:
    """Return one summary per product and category, with call and coverage metrics.

    A failed call loses only the keywords in its subtree; ``n_covered`` counts those that reached
    the final summary. If none did, ``failed`` is true and the summary is an error line.
    """
    if batch_size < 1 or fan_in < 2:
        raise ValueError(
            "A batch needs at least one keyword, and a merge two summaries."
        )
    layer = _summarize_batches(keywords, model, batch_size)
    is_final = col("n_parts") == 1
    final_summaries = []
    while True:
        final_summaries.append(
            layer.filter(is_final).withColumn("n_layers", lit(len(final_summaries) + 1))
        )
        if layer.filter(~is_final).isEmpty():
            break
        layer = _merge_summaries(layer.filter(~is_final), model, fan_in)
    return generation.with_summary_lines(
        reduce(DataFrame.unionByName, final_summaries)
    ).select(
        *REQUEST_KEY,
        "n_keywords",
        "n_covered",
        "n_layers",
        "n_calls",
        "n_failed_calls",
        "failed",
        prompts.join_lines("lines").alias("summary_text"),
    )


def _summarize_batches(keywords: DataFrame, model: Model, batch_size: int) -> DataFrame:
    batches = checkpoint(keyword_ops.batch_keywords(keywords, batch_size))
    batch_counts = batches.groupBy(*REQUEST_KEY).agg(F.max("batch_no").alias("n_parts"))
    n_keywords = col("n_keywords").cast("long")
    zero = lit(0).cast("long")
    requests = join_lookup(batches, batch_counts, REQUEST_KEY).select(
        *REQUEST_KEY,
        col("batch_no").alias("part_no"),
        "n_parts",
        n_keywords.alias("n_keywords"),
        n_keywords.alias("n_covered"),
        zero.alias("n_calls"),
        zero.alias("n_failed_calls"),
        prompts.build_prompt("category", "keywords").alias("prompt"),
    )
    return _ask(requests, model)


def _merge_summaries(layer: DataFrame, model: Model, fan_in: int) -> DataFrame:
    """Merge adjacent summaries in groups of ``fan_in``.

    Groups with fewer than two non-null summaries pass through without a model call.
    """
    sorted_texts = sort_array(
        collect_list(struct("part_no", "response_text"))
    ).response_text
    groups = layer.groupBy(
        *REQUEST_KEY,
        keyword_ops.batch_number(col("part_no"), fan_in).alias("part_no"),
        keyword_ops.batch_number(col("n_parts"), fan_in).alias("n_parts"),
    ).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        array_compact(sorted_texts).alias("texts"),
        F.min("error_message").alias("error_message"),
    )
    groups = checkpoint(groups)
    passthrough = groups.filter(size("texts") < 2).withColumn(
        "response_text", get("texts", 0)
    )
    to_merge = groups.filter(size("texts") >= 2).withColumn(
        "prompt", prompts.build_merge_prompt("category", "texts")
    )
    return _ask(to_merge.drop("texts", "error_message"), model).unionByName(
        passthrough.drop("texts")
    )


def _ask(requests: DataFrame, model: Model) -> DataFrame:
    failed = col("response_text").isNull()
    updated_counts = {
        "n_calls": col("n_calls") + 1,
        "n_failed_calls": col("n_failed_calls") + failed.cast("long"),
        "n_covered": when(failed, 0).otherwise(col("n_covered")),
    }
    return model.answer(requests).drop("call_id").withColumns(updated_counts)
