"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import pyarrow.parquet as pq
import pytest

from starsift.llm import queries
from starsift.llm.jaccard_join import JaccardJoin
from starsift.llm.shingle_prefixes import PartitioningConfig
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_words,
    split_words,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force(texts, width, percent):
    """Return the expected similarity links and each document's connected component.

    Links are reported only between the first documents of distinct shingle sets.
    """
    shingle_sets = [shingles(text, width) for text in texts]
    links = [
        (a, b)
        for (a, set_a), (b, set_b) in itertools.combinations(enumerate(shingle_sets), 2)
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]
    labels = list(range(len(texts)))
    for a, b in links:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    representative_links = [
        pair
        for pair in links
        if all(shingle_sets.index(shingle_sets[n]) == n for n in pair)
    ]
    return representative_links, [
        (n, len(shingle_sets[n]), labels[n]) for n in range(len(texts))
    ]


def apply_random_edit(rng, words, vocabulary):
    position = rng.randrange(len(words))
    return (
        words[:position]
        + rng.choices(vocabulary, k=rng.randrange(3))
        + words[position + 1 :]
    )


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_links_and_components_match_brute_force(
    spark, many_partitions, configure, width, percent
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    rng = random.Random(width)
    vocabulary = generate_words(rng, 150)
    boilerplate = generate_words(rng, 25)
    corpus = [
        rng.choices(vocabulary, k=rng.randint(2, 120)) + boilerplate * (n % 2)
        for n in range(30)
    ]
    for _ in range(220):
        corpus.append(apply_random_edit(rng, rng.choice(corpus) or ["x"], vocabulary))
    texts = [
        " ".join(words) for words in rng.sample(corpus, len(corpus))
    ] + EDGE_CASE_TEXTS * 2
    join = JaccardJoin(
        create_docs_df(spark, texts),
        width,
        percent,
        PartitioningConfig(1_500, hot_sets=20),
    )
    expected_links, expected_components = brute_force(texts, width, percent)
    assert len(expected_links) > 100
    assert [row[:2] for row in collect_rows(join.links())] == expected_links
    assert collect_rows(join.components()) == expected_components


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{n}" for n in range(22)]
    texts = [
        words,
        words[:20],
        words[:17],
        ["É", "b"],
        ["é", "b"],
        ["É\tB"],
        ["b", "É"],
    ]
    join = JaccardJoin(create_docs_df(spark, map(" ".join, texts)), 3, 90)
    assert collect_rows(join.links()) == [(0, 1, 0.9)]
    assert [row[2] for row in collect_rows(join.membership())] == [0, 1, 2, 3, 4, 3, 6]


def test_keeps_one_row_per_component_with_edge_case_ids_and_columns(spark):
    rows = [(None, "a b"), (7, "A b"), (7, "A b"), (7, "c"), (9, "a b"), (None, "d")]
    rows += [(1, None), (1, None), (2, "")]
    docs_df = create_docs_df(spark, rows).selectExpr(
        "*", "1 AS row_key", "2 AS _key_0", "3 AS count"
    )
    expected = [(7, "A b"), (7, "c"), (None, "d"), (1, None), (1, None), (2, "")]
    assert collect_rows(JaccardJoin(docs_df).one_per_component()) == sort_rows(
        (*r, 1, 2, 3) for r in expected
    )
    assert JaccardJoin(docs_df.limit(0)).components().isEmpty()


def test_large_near_duplicate_cluster_needs_few_comparisons(spark):
    class CountingJoin(JaccardJoin):
        n_compared = 0

        def _verified(self, pairs):
            self.n_compared += pairs.count()
            return super()._verified(pairs)

    rng = random.Random(3)
    original = generate_words(rng, 150)
    near_duplicates = [list(original) for _ in range(1500)]
    for index, words in enumerate(near_duplicates):
        for position in rng.sample(range(150), index % 5):
            words[position] = f"edit{index}"
    texts = list(map(" ".join, near_duplicates))
    join = CountingJoin(create_docs_df(spark, texts), 3, 90)
    member_ids = {
        doc_id
        for doc_id, _, component in collect_rows(join.components())
        if component == 0
    }
    first_set, *_ = shingle_sets = [shingles(text, 3) for text in texts]
    similar_ids = {
        n
        for n, doc_set in enumerate(shingle_sets)
        if 10 * len(doc_set & first_set) >= 9 * len(doc_set | first_set)
    }
    assert member_ids >= similar_ids
    assert join.n_compared < 5 * len(near_duplicates)


def test_query_matches_brute_force_on_sample_documents(spark, data_root):
    table = (
        pq.read_table(f"{data_root}/sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    doc_ids, (_, components) = table["doc_id"], brute_force(table["text"], 3, 90)
    actual = collect_rows(
        queries.near_duplicate_components(spark, f"{data_root}/sf0.001")
    )
    assert actual == [
        (doc_ids[n], size, doc_ids[label]) for n, size, label in components
    ]
