"""Bounded, deterministic sampling of labelled texts for fitting a classifier."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, greatest, lit, octet_length, xxhash64

from starsift.llm.frames import sanitize_text

MAX_LABELS = 256


def balanced_sample(examples: DataFrame, bytes_per_label: int) -> pa.Table:
    """Sample distinct, untruncated texts by hash for each non-null ``label``.

    Texts are added until a label reaches ``bytes_per_label``, exceeding it by at most one text. A
    first pass computes per-label sampling rates, so only about twice that budget is shuffled.
    """
    examples = examples.filter(col("label").isNotNull()).select(
        "label", sanitize_text()
    )
    sample_key = xxhash64("text") / 2.0**64 + 0.5
    size = octet_length("text") + 1
    rate = greatest(2 * bytes_per_label / F.sum(size), F.min(sample_key))
    rates = examples.groupBy("label").agg(rate.alias("rate")).orderBy("label")
    rates = rates.limit(MAX_LABELS + 1).collect()
    if len(rates) > MAX_LABELS:
        raise ValueError(
            f"A classifier can't be fitted to more than {MAX_LABELS} labels."
        )
    if not rates:
        return examples.limit(0).toArrow()
    rate_by_label = create_map(*(lit(value) for row in rates for value in row))
    label_window = Window.partitionBy("label").orderBy(sample_key, "text")
    return (
        examples.filter(sample_key <= rate_by_label[col("label")])
        .distinct()
        .withColumn("bytes_before", F.sum(size).over(label_window) - size)
        .filter(col("bytes_before") < bytes_per_label)
        .toArrow()
        .sort_by([("label", "ascending"), ("bytes_before", "ascending")])
        .select(["label", "text"])
    )
