"""TextRank (Mihalcea and Tarau, 2004) on the word graph of every product and sentiment.

Nearly all of these graphs are tiny, so they are bucketed and scored in memory to avoid a shuffle
per iteration. Graphs that exceed the in-memory edge limit stay distributed and are scored with
iterative joins. Both strategies produce the same scores.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    stack,
)

from starsift.operators.skew import join_lookup, apply_per_partition
from starsift.operators.words import PRODUCT_SENTIMENT_KEYS as GRAPH
from starsift.scratch import checkpoint

ITERATIONS = 20
BASE_SCORE, DAMPING = 0.15, 0.85
MAX_EDGES_IN_MEMORY = 2_000_000

_ITERATIONS_PER_CHECKPOINT = 5
_SCORE_SCHEMA = "product_name string, sentiment string, word string, n_neighbours bigint, score double"


def score_words(
    edges: DataFrame,
    max_edges_in_memory: int = MAX_EDGES_IN_MEMORY,
    together: bool = False,
) -> DataFrame:
    """Compute TextRank word scores per graph from undirected ``edges`` (``a``, ``b``, ``weight``).

    Set ``together`` only if each graph is co-located in one partition and every partition fits in
    memory. The partitions are then used as buckets, so edges are not checkpointed or shuffled.
    """
    if together:
        return apply_per_partition(edges, _score_bucket, _SCORE_SCHEMA)
    edges = checkpoint(edges)
    edge_counts = edges.groupBy(*GRAPH).count()
    is_large = col("count") > max_edges_in_memory
    n_edges, n_large = edge_counts.agg(F.sum("count"), count_if(is_large)).first()
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, math.ceil(4 * (n_edges or 0) / MAX_EDGES_IN_MEMORY))
    if not n_large:
        return _iterate_in_buckets(edges, n_buckets)
    large_graphs = checkpoint(edge_counts.filter(is_large).drop("count"))
    small_scores = _iterate_in_buckets(
        join_lookup(edges, large_graphs, GRAPH, "left_anti"), n_buckets
    )
    return small_scores.unionByName(
        _iterate_with_joins(join_lookup(edges, large_graphs, GRAPH, "left_semi"))
    )


def _iterate_in_buckets(edges: DataFrame, n_buckets: int) -> DataFrame:
    return (
        edges.withColumn("bucket", pmod(F.hash(*GRAPH), lit(n_buckets)))
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_score_bucket, _SCORE_SCHEMA)
    )


def _score_bucket(edges: pa.Table) -> pa.Table:
    """Score all graphs in a bucket at once, treating them as disjoint components of one graph."""
    endpoints = pa.concat_tables(
        edges.select([*GRAPH, endpoint, "weight"]).rename_columns({endpoint: "word"})
        for endpoint in "ab"
    )
    node_key = np.zeros(len(endpoints), np.int64)
    for name in (*GRAPH, "word"):
        dict_encoded = endpoints[name].combine_chunks().dictionary_encode()
        node_key = (
            node_key * len(dict_encoded.dictionary) + dict_encoded.indices.to_numpy()
        )
    _, first_row, source = np.unique(node_key, return_index=True, return_inverse=True)
    target = np.roll(source, len(edges))
    weight = endpoints["weight"].to_numpy()
    transition_prob = weight / np.bincount(source, weight)[source]
    score = np.ones(len(first_row))
    for _ in range(ITERATIONS):
        score = BASE_SCORE + DAMPING * np.bincount(
            target, score[source] * transition_prob
        )
    words = endpoints.drop_columns("weight").take(first_row)
    words = words.append_column("n_neighbours", [np.bincount(source)])
    return words.append_column("score", [score])


def _iterate_with_joins(edges: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), "a", "b", "b", "a").alias("word", "other")
    directed_edges = edges.select(*GRAPH, both_directions, "weight")
    nodes = checkpoint(
        directed_edges.groupBy(*GRAPH, "word")
        .agg(count("*").alias("n_neighbours"), F.sum("weight").alias("total"))
        .withColumn("node", monotonically_increasing_id())
    )
    targets = nodes.selectExpr(*GRAPH, "word AS other", "node AS target")
    transitions = checkpoint(
        join_lookup(
            join_lookup(directed_edges, nodes, [*GRAPH, "word"]),
            targets,
            [*GRAPH, "other"],
        ).select("node", "target", (col("weight") / col("total")).alias("share"))
    )
    scores = nodes.select("node", lit(1.0).alias("score"))
    for iteration in range(1, ITERATIONS + 1):
        scores = (
            join_lookup(transitions, scores, ["node"])
            .groupBy(col("target").alias("node"))
            .agg(
                (BASE_SCORE + DAMPING * F.sum(col("score") * col("share"))).alias(
                    "score"
                )
            )
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.join(scores, "node").select(*GRAPH, "word", "n_neighbours", "score")
