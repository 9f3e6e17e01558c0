"""Test benchmark contamination detection and the Hamming index against brute-force references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from starsift.llm import decontamination
from starsift.llm.decontamination import ContaminationConfig, ShingleBloomFilter
from starsift.llm.hamming import HammingIndex
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, generate_words


def create_benchmark_df(spark, texts):
    return create_docs_df(spark, texts).toDF("item_id", "text")


def max_window_similarity(words, item):
    def get_shingle_weights(tokens):
        counts = Counter(zip(*(tokens[offset:] for offset in range(5))))
        return Counter(
            {shingle: n * len("".join(shingle)) for shingle, n in counts.items()}
        )

    item_weights = get_shingle_weights(item)
    if not item_weights & get_shingle_weights(words):
        return 0
    windows = (
        get_shingle_weights(words[start : start + len(item)])
        for start in range(len(words))
    )
    return (
        max((item_weights & window).total() for window in windows)
        / item_weights.total()
    )


@pytest.mark.parametrize(("radius", "blocks"), [(0, 2), (3, 4), (11, 4), (14, 5)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 17)) for n in range(1700)
    )
    queries = [rng.choice(fingerprints) ^ mask for mask in flip_masks]
    index = HammingIndex(
        np.array(fingerprints, np.uint64), np.arange(200) % 2, radius, blocks
    )
    assert list(zip(*index.search(np.array(queries, np.uint64), 1))) == [
        (query_idx, fingerprint_idx)
        for query_idx, query in enumerate(queries)
        for fingerprint_idx in range(1, 200, 2)
        if (query ^ fingerprints[fingerprint_idx]).bit_count() <= radius
    ]


def test_find_contamination_has_exact_similarity_and_high_recall(spark):
    rng = random.Random(1)
    items = [generate_words(rng, rng.randint(5, 90)) for _ in range(30)]
    corpus = []
    for doc_id in range(240):
        leak = list(rng.choice(items)) * (doc_id % 4 > 0)
        for position in rng.sample(range(len(leak)), min(doc_id % 3, len(leak))):
            leak[position] = "edited"
        prefix = generate_words(rng, rng.randrange(20))
        suffix = generate_words(rng, doc_id % 7)
        corpus.append(prefix + leak + suffix)
    expected = {
        (doc_id, item_id): similarity
        for doc_id, words in enumerate(corpus)
        for item_id in range(30)
        if (similarity := max_window_similarity(words, items[item_id])) >= 0.8
    }
    docs = create_docs_df(spark, map(" ".join, corpus))
    benchmark = create_benchmark_df(spark, map(" ".join, items))
    leaks = collect_rows(decontamination.find_contamination(docs, benchmark))
    actual = {leak[:2]: leak[2] for leak in leaks}
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert all(
        pair in actual for pair, similarity in expected.items() if similarity == 1
    )
    assert len(actual) >= 0.97 * len(expected) > 100
    assert (
        collect_rows(
            decontamination.find_contamination(
                docs, benchmark, ContaminationConfig(block_bytes=5000)
            )
        )
        == leaks
    )


def test_corpus_is_scanned_once_for_multiple_benchmark_blocks(spark):
    rng = random.Random(3)
    items = [" ".join(generate_words(rng, 30)) for _ in range(4)]
    corpus = [*items, *EDGE_CASE_TEXTS]
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(texts: pa.Array) -> pa.Array:
        rows_read.add(len(texts))
        return texts

    text = arrow_udf(count_reads, "string").asNondeterministic()("text")
    docs = create_docs_df(spark, corpus).withColumn("text", text)
    benchmark = [*items, None, "one"]
    config = ContaminationConfig(block_bytes=400)
    leaks = decontamination.find_contamination(
        docs, create_benchmark_df(spark, benchmark), config
    )
    assert [leak[:2] for leak in collect_rows(leaks)] == [(n, n) for n in range(4)]
    assert rows_read.value == len(corpus)


@pytest.mark.parametrize(("n_cells", "most_others"), [(1 << 12, 0), (1, 200)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(n_cells, most_others):
    rng = random.Random(4)
    items = [generate_words(rng, rng.randint(50, 90)) for _ in range(100)]
    bloom_filter = ShingleBloomFilter(ContaminationConfig(), n_cells)
    for batch in (items[:50], items[50:], [["short"]]):
        bloom_filter.add(pa.array(map(" ".join, batch)))
    contaminated = [
        [*generate_words(rng, 9), *item[:20], "edited", *item[21:]] for item in items
    ]
    assert all(
        max_window_similarity(words, item) >= 0.8
        for words, item in zip(contaminated, items)
    )
    assert bloom_filter.may_hold_item(pa.array(map(" ".join, contaminated))).all()
    clean = [generate_words(rng, n) + rng.choice(items)[: n % 9] for n in range(200)]
    assert (
        bloom_filter.may_hold_item(pa.array(map(" ".join, clean))).sum() <= most_others
    )


def test_matching_ignores_case_and_punctuation_in_long_text(spark):
    item = "Which river flows through the old town of Ébène?"
    filler = "which river flows through the plain " * 60_000
    texts = [f"{filler}“WHICH river, flows\nthrough the old-town of éBÈNE”!!", filler]
    leaks = decontamination.find_contamination(
        create_docs_df(spark, texts), create_benchmark_df(spark, [item])
    )
    assert collect_rows(leaks) == [(0, 0, 1.0, 360_000, 9)]


def test_long_benchmark_sentences_can_match_individually(spark):
    rng = random.Random(2)
    sentences = [" ".join(generate_words(rng, count)) + "." for count in (13, 12, 20)]
    docs = create_docs_df(spark, sentences)
    benchmark = create_benchmark_df(spark, [" ".join(sentences), None])
    assert decontamination.find_contamination(docs, benchmark).isEmpty()
    leaks = decontamination.find_contamination(
        docs, decontamination.with_long_sentences(benchmark)
    )
    assert [leak[:2] for leak in collect_rows(leaks)] == [(0, 0), (2, 0)]


def test_handles_edge_case_rows_items_and_column_names(spark, either_join):
    item = "one two three four five six"
    contaminated = [(None, item), (3, f"so {item}"), (3, f"so {item}")]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one two three"),
        (20, "four five six"),
    ]
    docs = create_docs_df(spark, clean + contaminated, 1).selectExpr(
        "*", "1 AS _key_0", "'x' AS contaminated"
    )
    benchmark = create_benchmark_df(spark, [None, "", "one", item, item])
    assert collect_rows(
        decontamination.flag_contamination(docs, benchmark)
    ) == sort_rows(
        [(*row, 1, False, 0, 0.0) for row in clean]
        + [(*row, 1, True, 1, 1.0) for row in contaminated]
    )
    decontaminated = decontamination.decontaminate(docs, benchmark)
    assert collect_rows(decontaminated) == sort_rows((*row, 1, "x") for row in clean)
    for unmatchable_benchmark in (
        benchmark.limit(0),
        create_benchmark_df(spark, [None, "one"]),
    ):
        assert decontamination.decontaminate(
            docs, unmatchable_benchmark
        ).count() == len(clean + contaminated)
    assert decontamination.flag_contamination(docs.limit(0), benchmark).isEmpty()
