"""Normalize misspelt and elongated words to their canonical spelling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    first,
    length,
    lit,
    overlay,
    sequence,
    shiftright,
    struct,
    zeroifnull,
)

from starsift.scratch import checkpoint

SHORTEST, LONGEST = 5, 20


def find_canonical_spellings(word_counts: DataFrame) -> DataFrame:
    """Map each ``word`` with count ``n`` to its ``canonical`` form and the number of ``hops`` to it.

    Only words of ``SHORTEST`` to ``LONGEST`` lowercase ASCII letters are included. A word's parent
    is the most frequent word at edit distance 1, provided it is at least twice as frequent. Counts
    at least double with every hop, so chains are short; each pointer-jumping pass halves them.
    """
    words = checkpoint(
        word_counts.filter(col("word").rlike(rf"\A[a-z]{{{SHORTEST},{LONGEST}}}\z"))
    )
    edges = checkpoint(_find_parents(words))
    while True:
        next_hops = edges.selectExpr(
            "word AS canonical", "canonical AS further", "hops AS more"
        )
        joined = edges.join(next_hops, "canonical", "left")
        if joined.filter(col("further").isNotNull()).isEmpty():
            break
        edges = checkpoint(
            joined.select(
                "word",
                coalesce("further", "canonical").alias("canonical"),
                (col("hops") + zeroifnull("more")).alias("hops"),
            )
        )
    return words.join(edges, "word", "left").select(
        "word",
        "n",
        coalesce("canonical", "word").alias("canonical"),
        zeroifnull("hops").alias("hops"),
    )


def _find_parents(words: DataFrame) -> DataFrame:
    """Find each word's parent without pairwise comparisons.

    Each word generates one ``?`` wildcard pattern per letter and insertion point. Two words are
    at edit distance 1 if and only if they share a pattern, and at most 27 words can share one.
    """
    position = shiftright("edit", 1)
    replace_length = col("edit") % 2
    pattern = overlay("word", lit("?"), position + 1, replace_length)
    frequency_window = Window.partitionBy("pattern").orderBy(desc("n"), "word")
    most_frequent = first(struct((-col("n")).alias("minus_n"), "word")).over(
        frequency_window
    )
    return (
        words.withColumn("edit", explode(sequence(lit(0), 2 * length("word"))))
        .select("word", "n", pattern.alias("pattern"))
        .withColumn("best", most_frequent)
        .filter(-col("best.minus_n") >= 2 * col("n"))
        .groupBy("word")
        .agg(F.min("best").word.alias("canonical"), lit(1).alias("hops"))
    )
