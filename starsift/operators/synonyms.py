"""Find synonyms by distributional similarity.

Each word is a vector of its context words, weighted by local mutual information (Evert, 2005).
Antonyms such as "cheap" and "costly" share context words, so the same context word is a separate
feature in positive and negative reviews. Co-occurrences seen for only one product are ignored,
since they are often just that product's name.

There is no minimum word frequency. Instead, vectors with little evidence are shrunk towards zero,
so two rare words don't match on a single shared co-occurrence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    log,
    sqrt,
    stack,
    struct,
    xxhash64,
)

from starsift.operators import listings, neighbours
from starsift.operators.columns import rounded_sort_key
from starsift.operators.skew import join_lookup, top_k_per_group
from starsift.operators.words import extract_skip_grams, with_sentiment
from starsift.scratch import checkpoint, materialize_as_parquet

# A word gets half weight at this many occurrences in informative contexts, excluding its top one.
_SHRINKAGE_COUNT = 5

# Particles and noise words co-occur with any context slightly above chance, so low lift is ignored.
_MIN_LIFT = 2


def find_synonyms(
    reviews: DataFrame, k: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Find word pairs that are mutual ``k``-nearest neighbours with at least ``min_similarity``.

    ``merge_into`` is the most frequent word in each connected component of these pairs.
    """
    vectors = checkpoint(build_word_vectors(reviews))
    similarity_order = [rounded_sort_key(col("similarity")).desc(), "synonym"]
    candidates = neighbours.all_within(vectors, min_similarity).toDF(
        "word", "synonym", "similarity"
    )
    nearest = checkpoint(
        top_k_per_group(candidates, ["word"], similarity_order, k).drop("rank")
    )
    reversed_pairs = nearest.selectExpr("synonym AS word", "word AS synonym")
    mutual_pairs = checkpoint(
        nearest.join(reversed_pairs, ["word", "synonym"], "left_semi")
    )

    edges = mutual_pairs.selectExpr("word AS a", "synonym AS b")
    components = listings.components(edges).toDF("word", "group")
    word_counts = vectors.selectExpr("item AS word", "n_item").distinct()
    most_frequent = F.min(struct(-col("n_item"), "word")).word.alias("merge_into")
    merge_targets = join_lookup(
        components,
        components.join(word_counts, "word").groupBy("group").agg(most_frequent),
        ["group"],
    )
    return (
        top_k_per_group(mutual_pairs, ["word"], similarity_order, k)
        .join(merge_targets, "word")
        .select("word", "rank", "synonym", "similarity", "merge_into")
    )


def build_word_vectors(reviews: DataFrame) -> DataFrame:
    """Build sparse vectors: a value ``x`` per word (``item``) and informative context (``feature``).

    A context is informative if it co-occurs with the word in multiple products, well above chance.
    The dot product of two vectors is their cosine similarity times the geometric mean of their
    shrinkage factors.
    """
    counts, n = _count_contexts(reviews), col("n")
    multi_product = counts.filter("is_general")
    word_counts = counts.groupBy("item").agg(F.sum(n).alias("n_item"))
    context_counts = multi_product.groupBy("feature").agg(F.sum(n).alias("n_feature"))
    expected_count = col("n_item") * (
        col("n_feature") / multi_product.agg(F.sum(n)).scalar()
    )
    informative = checkpoint(
        join_lookup(
            join_lookup(multi_product, word_counts, ["item"]),
            context_counts,
            ["feature"],
        )
        .withColumn("weight", n * log(n / expected_count / _MIN_LIFT))
        .filter(col("weight") > 0)
    )
    n_excluding_top = F.sum(n) - F.max(n)
    shrinkage_factor = n_excluding_top / (n_excluding_top + _SHRINKAGE_COUNT)
    scale = sqrt(shrinkage_factor / F.sum(col("weight") ** 2)).alias("scale")
    scaled = join_lookup(informative, informative.groupBy("item").agg(scale), ["item"])
    return scaled.filter(col("scale") > 0).select(
        "item",
        "feature",
        (col("weight") * col("scale")).alias("x"),
        "n_item",
        "n_feature",
    )


def _count_contexts(reviews: DataFrame) -> DataFrame:
    """Count co-occurrences (``n``) of each word (``item``) and context (``feature``)."""
    rated = with_sentiment(reviews).filter(col("rating").isNotNull())
    texts = rated.select(
        xxhash64("product_name").alias("product"), "sentiment", "review_text"
    )
    pair_counts = materialize_as_parquet(
        extract_skip_grams(texts)
        .groupBy("sentiment", "word", "later")
        .agg(
            count("*").alias("n"),
            (F.min("product") < F.max("product")).alias("is_general"),
        )
    )
    right_context = concat_ws(" before ", "sentiment", "later")
    left_context = concat_ws(" after ", "sentiment", "word")
    word_contexts = stack(lit(2), "word", right_context, "later", left_context)
    return pair_counts.select(word_contexts.alias("item", "feature"), "n", "is_general")
