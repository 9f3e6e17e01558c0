"""Monitoring reports for the summary store and model calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    size,
    try_divide,
    when,
)

from starsift.functions import prompts, text, times
from starsift.functions.ratings import SENTIMENTS
from starsift.operators import keywords as keyword_ops
from starsift.operators import summaries as summary_ops
from starsift.operators import uploads as upload_ops
from starsift.operators.columns import (
    with_columns_evaluated_once,
    explode_with_position,
)
from starsift.operators.skew import (
    latest_per_group,
    join_lookup,
    top_k_per_group,
    with_previous,
)
from starsift.operators.uploads import UPLOAD_ORDER
from starsift.operators.words import count_words
from starsift.scratch import checkpoint


def check_freshness(summaries: DataFrame, uploads: DataFrame) -> DataFrame:
    """Classify each summary as ``missing``, ``orphan``, ``stale`` or ``fresh``."""
    summary_times = summaries.select(
        "summary_path",
        times.parse_iso_utc(col("last_updated_utc")).alias("summarized_at"),
        lit(True).alias("is_stored"),
    )
    is_pending = coalesce(col("uploaded_at") > col("summarized_at"), lit(True))
    upload_stats = (
        join_lookup(
            upload_ops.filter_valid(upload_ops.validate(uploads)),
            summary_times,
            ["summary_path"],
        )
        .groupBy("summary_path")
        .agg(
            F.max("uploaded_at").alias("last_uploaded_at"),
            count_if(is_pending).alias("n_pending"),
        )
    )
    status = (
        when(col("is_stored").isNull(), "missing")
        .when(col("last_uploaded_at").isNull(), "orphan")
        .when(col("n_pending") > 0, "stale")
        .otherwise("fresh")
    )
    return (
        upload_stats.join(summary_times, "summary_path", "full")
        .fillna({"n_pending": 0})
        .withColumn("status", status)
        .select(
            "summary_path", "last_uploaded_at", "summarized_at", "n_pending", "status"
        )
    )


def measure_keyword_drift(summaries: DataFrame, uploads: DataFrame) -> DataFrame:
    """Compare the keywords of each stored summary and its latest valid upload, per sentiment."""
    valid_uploads = upload_ops.filter_valid(upload_ops.validate(uploads))
    latest_uploads = latest_per_group(valid_uploads, ["summary_path"], UPLOAD_ORDER)
    current = upload_ops.with_keywords(
        checkpoint(latest_uploads.join(summaries, "summary_path", "left_semi"))
    )
    old_keywords = array_distinct(text.drop_null_entries("old"))
    new_keywords = col("new")
    n_kept = col("n_kept")
    n_union = col("n_kept") + col("n_added") + col("n_dropped")
    join_keys = ["summary_path", "sentiment"]
    return (
        _unpivot_by_sentiment(summaries, "old")
        .join(_unpivot_by_sentiment(current, "new"), join_keys)
        .withColumn(
            "n_kept", size(array_intersect(old_keywords, new_keywords)).cast("long")
        )
        .select(
            *join_keys,
            n_kept,
            (size(new_keywords) - n_kept).alias("n_added"),
            (size(old_keywords) - n_kept).alias("n_dropped"),
        )
        .withColumn("overlap", coalesce(try_divide(n_kept, n_union), lit(1.0)))
    )


def measure_grounding(summaries: DataFrame) -> DataFrame:
    """Count each generated line's terms that are keywords of its own or the opposite category."""
    combined_keywords = concat(
        text.drop_null_entries("positive_keywords"),
        text.drop_null_entries("negative_keywords"),
    )
    category_summaries = summary_ops.unpivot_by_category(
        summaries.withColumn("both_sides", combined_keywords),
        "summary_path",
        "both_sides",
    )
    lines = explode_with_position(category_summaries, "lines", "line_no", "line")
    return (
        with_columns_evaluated_once(
            lines.filter(~prompts.is_error_line(col("line"))), terms=text.terms("line")
        )
        .filter(size("terms") > 0)
        .withColumn("n_own", _count_terms_in("keywords"))
        .select(
            "summary_path",
            "category",
            "line_no",
            size("terms").alias("n_terms"),
            "n_own",
            (_count_terms_in("both_sides") - col("n_own")).alias("n_opposite"),
        )
    )


def count_redundant_calls(uploads: DataFrame) -> DataFrame:
    """Count the model calls triggered by uploads, per summary and category.

    Also counts distinct prompts and calls that repeat the previous call's prompt.
    """
    keys = ["summary_path", "category"]
    valid_uploads = upload_ops.filter_valid(upload_ops.validate(uploads))
    upload_columns = ["upload_id", "uploaded_at", "summary_path"]
    reviews = upload_ops.explode_review_records(
        valid_uploads.select(*upload_columns, "records").repartition("upload_id")
    )
    keywords = keyword_ops.filter_by_max_count(
        count_words(reviews, [*upload_columns, "sentiment"])
    )
    keyword_lists = keyword_ops.collect_keyword_lists(
        keyword_ops.with_category(keywords),
        [*upload_columns, "category"],
        may_be_hot=False,
    )
    keywords_hash = text.sha256_digest(prompts.join_keywords("keywords")).alias("asked")
    calls = checkpoint(keyword_lists.select(*keys, *UPLOAD_ORDER, keywords_hash))
    return (
        with_previous(calls, keys, UPLOAD_ORDER, col("asked"), "asked_before")
        .groupBy(*keys)
        .agg(
            count("*").alias("n_calls"),
            count_distinct("asked").alias("n_distinct"),
            count_if(col("asked") == col("asked_before")).alias("n_repeats"),
        )
    )


def compute_call_metrics(replies: DataFrame) -> DataFrame:
    """Compute call counts, failures, top error and latency percentiles per UTC day and category."""
    keys = ["call_date", "category"]
    failed = col("response_text").isNull()
    derived_columns = {
        "call_date": times.utc_date("called_at"),
        "failed": failed,
        "error": when(failed, col("error_message")),
    }
    call_counts = checkpoint(
        replies.withColumns(derived_columns)
        .groupBy(*keys, "failed", "error", "latency_ms")
        .agg(count_distinct("call_id").alias("n"))
    )
    daily_totals = call_counts.groupBy(*keys).agg(
        F.sum("n").alias("n_calls"),
        F.sum(col("n") * col("failed").cast("int")).alias("n_failed"),
    )
    top_errors = top_k_per_group(
        _sum_counts_by(call_counts, keys, "error"), keys, [desc("n"), "error"], 1
    )
    return daily_totals.join(
        top_errors.selectExpr(*keys, "error AS top_error"), keys, "left"
    ).join(
        _percentiles_from_histogram(
            _sum_counts_by(call_counts, keys, "latency_ms"), keys
        ),
        keys,
        "left",
    )


def _unpivot_by_sentiment(summaries: DataFrame, value_column: str) -> DataFrame:
    """Unpivot each summary to one row per ``sentiment``, with its keywords in ``value_column``."""
    keyword_columns = [
        col(f"{sentiment}_keywords").alias(sentiment) for sentiment in SENTIMENTS
    ]
    return summaries.unpivot("summary_path", keyword_columns, "sentiment", value_column)


def _count_terms_in(keywords_column: str) -> Column:
    return size(array_intersect(keywords_column, "terms"))


def _sum_counts_by(counts: DataFrame, keys: list[str], column: str) -> DataFrame:
    return (
        counts.dropna(subset=[column]).groupBy(*keys, column).agg(F.sum("n").alias("n"))
    )


def _percentiles_from_histogram(histogram: DataFrame, keys: list[str]) -> DataFrame:
    """Compute p50 and p95 latency from a histogram, whose size doesn't grow with call volume."""
    window = Window.partitionBy(*keys)
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("n").over(window.orderBy("latency_ms")),
            "total": F.sum("n").over(window),
        }
    )

    def percentile(pct: int) -> Column:
        meets_threshold = col("up_to") * 100 >= col("total") * pct
        return F.min(when(meets_threshold, col("latency_ms"))).alias(f"p{pct}_ms")

    return cumulative_counts.groupBy(*keys).agg(percentile(50), percentile(95))
