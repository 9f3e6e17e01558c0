"""Build, merge and repair summaries.

Summaries use a flat schema here: one row per summary, with a column for each of the five lists.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    when,
)

from starsift.functions import prompts, text, times
from starsift.functions.prompts import CATEGORY_TO_SENTIMENT
from starsift.operators import generation
from starsift.operators.generation import Model
from starsift.sources.summary_files import KEYWORD_LISTS, LINE_LISTS

INSERTED = "inserted"
REPLACED = "replaced"
KEPT = "kept"


def unpivot_by_category(summaries: DataFrame, *columns: str) -> DataFrame:
    """Unpivot to one row per summary and ``category``, with ``columns``, keywords and lines."""
    category_structs = [
        struct(
            lit(category).alias("category"),
            coalesce(f"{sentiment}_keywords", array()).alias("keywords"),
            col(category.lower()).alias("lines"),
        )
        for category, sentiment in CATEGORY_TO_SENTIMENT.items()
    ]
    return summaries.select(*columns, inline(array(*category_structs)))


def with_pros_and_cons(keyword_lists: DataFrame, model: Model) -> DataFrame:
    """Generate ``pros`` and ``cons`` from keyword lists, calling ``model`` once per list.

    A category without keywords skips the call and stays empty; a failed call yields an error line.
    """
    keywords = {
        c: col(f"{sentiment}_keywords")
        for c, sentiment in CATEGORY_TO_SENTIMENT.items()
    }
    category_prompts = {
        category: when(
            size(words) > 0,
            prompts.build_prompt(lit(category), prompts.join_keywords(words)),
        )
        for category, words in keywords.items()
    }
    lines = {
        category.lower(): when(size(words) > 0, col(category.lower())).otherwise(
            array()
        )
        for category, words in keywords.items()
    }
    return model.with_answers(keyword_lists, category_prompts).withColumns(lines)


def run_timestamp(now: datetime | None = None) -> Column:
    """Return the run timestamp as a literal so that retried tasks write identical documents."""
    return lit(now or datetime.now(UTC))


def with_last_updated(summaries: DataFrame, updated_at: Column) -> DataFrame:
    """Set ``last_updated_utc``."""
    return summaries.withColumn("last_updated_utc", times.iso_utc(updated_at))


def format_report(summaries: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and format the five lists as text, with keywords sorted and lines in order."""
    return summaries.select(
        *columns,
        *(
            prompts.join_keywords(sort_array(name)).alias(name)
            for name in KEYWORD_LISTS
        ),
        *(
            prompts.join_lines(text.drop_null_entries(name)).alias(name)
            for name in LINE_LISTS
        ),
    )


def find_uploads_to_refresh(
    latest_uploads: DataFrame, stored_summaries: DataFrame
) -> DataFrame:
    """Find uploads with a missing or stale summary; ``action`` is ``inserted`` or ``replaced``.

    A stored summary with an unparseable timestamp is treated as stale.
    """
    existing = stored_summaries.select(
        "summary_path",
        lit(REPLACED).alias("action"),
        times.parse_iso_utc(col("last_updated_utc")).alias("summarized_at"),
    )
    return (
        latest_uploads.join(existing, "summary_path", "left")
        .filter(coalesce(col("summarized_at") < col("uploaded_at"), lit(True)))
        .fillna({"action": INSERTED})
        .drop("summarized_at")
    )


def retry_failed(stored_summaries: DataFrame, model: Model) -> DataFrame:
    """Retry the model call for every stored list that contains only an error line.

    Return one row per retry with a ``repaired`` flag and the new ``lines``, or the old on failure.
    """
    failed = unpivot_by_category(
        stored_summaries, "summary_path", "product_name"
    ).filter(prompts.has_failed("lines"))
    prompt = prompts.build_prompt(
        "category", prompts.join_keywords(sort_array("keywords"))
    )
    requests = failed.withColumnRenamed("lines", "old_lines").withColumn(
        "prompt", prompt
    )
    return generation.with_summary_lines(
        model.answer(requests.drop("keywords"))
    ).select(
        "summary_path",
        "category",
        "product_name",
        (~col("failed")).alias("repaired"),
        "call_id",
        when(col("failed"), col("old_lines")).otherwise(col("lines")).alias("lines"),
    )


def merge_repairs(
    stored_summaries: DataFrame, retries: DataFrame, updated_at: Column
) -> DataFrame:
    """Return all summaries with successful retries merged in; ``repaired`` rows get a new timestamp."""
    lines_by_category = map_from_entries(collect_list(struct("category", "lines")))
    repairs = (
        retries.filter("repaired")
        .groupBy("summary_path")
        .agg(lines_by_category.alias("_lines"))
    )
    is_repaired = col("_lines").isNotNull()
    merged_lines = {
        c.lower(): coalesce(col("_lines")[c], c.lower()) for c in CATEGORY_TO_SENTIMENT
    }
    last_updated = when(is_repaired, times.iso_utc(updated_at)).otherwise(
        col("last_updated_utc")
    )
    return (
        stored_summaries.join(repairs, "summary_path", "left")
        .withColumns(
            {**merged_lines, "last_updated_utc": last_updated, "repaired": is_repaired}
        )
        .drop("_lines")
    )
