"""Group products that share identical review text into connected components."""

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    length,
    lit,
    struct,
    xxhash64,
)

from starsift.functions import text
from starsift.operators.skew import join_lookup
from starsift.scratch import checkpoint

MIN_SHARED_CHARS = 40
MAX_EDGES_IN_MEMORY = 250_000

# A node's hash and name.
_HashedNode = tuple[int, str]


def find_connected_products(
    reviews: DataFrame,
    min_chars: int = MIN_SHARED_CHARS,
    max_links_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Return every product with its component's minimum product name (``group_name``) and size."""
    node_labels = components(
        build_shared_text_edges(reviews, min_chars), max_links_in_memory
    )
    groups = node_labels.groupBy("label").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    connected_products = join_lookup(node_labels, groups, ["label"]).withColumnRenamed(
        "node", "product_name"
    )
    return (
        reviews.select("product_name")
        .distinct()
        .join(connected_products, "product_name", "left")
        .select(
            "product_name",
            coalesce("group_name", "product_name").alias("group_name"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def build_shared_text_edges(
    reviews: DataFrame, min_chars: int = MIN_SHARED_CHARS
) -> DataFrame:
    """Build edges (``a``, ``b``) from each text's first product by name to the others sharing it.

    A star graph gives the same connectivity as all pairwise edges, with only one edge per product.
    """
    product_texts = checkpoint(
        reviews.filter(length("review_text") >= min_chars).select(
            text.sha256_digest("review_text").alias("text_id"),
            col("product_name").alias("b"),
        )
    )
    hubs = (
        product_texts.groupBy("text_id")
        .agg(F.min("b").alias("a"), F.max("b").alias("last"))
        .filter(col("a") != col("last"))
    )
    return _deduplicate_edges(join_lookup(product_texts, hubs, ["text_id"], "inner"))


def components(
    edges: DataFrame, max_links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Assign a connected component ``label`` to every ``node`` in the edge list (``a``, ``b``).

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each iteration relabels every
    node as the minimum-hash node known to be connected to it. This preserves the components and
    shrinks even a long path by a constant factor. Each task runs union-find on chunks of
    ``max_links_in_memory`` edges, which eliminates most of the iterations.
    """
    edges, label_mappings = checkpoint(edges), []
    for iteration in itertools.count():
        label_mappings.append(
            checkpoint(_label_by_min_hash(edges, iteration, max_links_in_memory))
        )
        edges = checkpoint(
            _deduplicate_edges(_relabel_nodes(edges, label_mappings[-1], "a", "b"))
        )
        if edges.isEmpty():
            break
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = checkpoint(_relabel_nodes(mapping, labels, "label"))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _label_by_min_hash(edges: DataFrame, iteration: int, chunk_size: int) -> DataFrame:
    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            ((a_hash, a), (b_hash, b))
            for batch in batches
            for a, b, a_hash, b_hash in zip(*batch.to_pydict().values())
        )
        return map(_union_find, itertools.batched(pairs, chunk_size))

    return (
        edges.select(
            "a", "b", *(xxhash64(lit(iteration), endpoint) for endpoint in "ab")
        )
        .mapInArrow(label_chunks, "node string, hash bigint, label string")
        .groupBy("node")
        .agg(F.min(struct("hash", "label")).label.alias("label"))
    )


def _relabel_nodes(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    for column in columns:
        joined = join_lookup(
            df, labels.selectExpr(f"node AS {column}", "label AS _new"), [column]
        )
        df = joined.withColumn(column, coalesce("_new", column)).drop("_new")
    return df


def _union_find(pairs: Iterable[tuple[_HashedNode, _HashedNode]]) -> pa.RecordBatch:
    """Label each node with the minimum node of its connected component within ``pairs``."""
    parent: dict[_HashedNode, _HashedNode] = {}

    def find_root(node: _HashedNode) -> _HashedNode:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in pairs:
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = min_root
    hashes, labels = zip(*map(find_root, list(parent)))
    return pa.record_batch(
        {"node": [name for _, name in parent], "hash": hashes, "label": labels}
    )
