"""Test that approximate results stay within their stated error bounds of the exact values."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from starsift.operators import sketches
from starsift.queries import keywords, vocabulary
from starsift.sources.tables import RAW_REVIEWS
from tests.helpers import reference_tokenize, create_reviews_df, collect_rows


@pytest.fixture(scope="module", params=["sample", "boundary cases"])
def data_dir(request, data_root, odd_dir):
    return f"{data_root}/sf0.01" if request.param == "sample" else odd_dir


@pytest.fixture(scope="module")
def counts(spark, data_dir):
    return collect_rows(keywords.word_counts(spark, data_dir))


def reference_tfidf_vectors(data_dir, min_doc_fraction=0.0):
    """Compute each product's L2-normalized TF-IDF vector without Spark."""
    term_freqs = defaultdict(Counter)
    for review in pq.read_table(RAW_REVIEWS.location(data_dir)).to_pylist():
        term_freqs[review["product_name"]].update(
            reference_tokenize(review["review_text"])
        )
    term_freqs = {name: words for name, words in term_freqs.items() if words}
    doc_freqs = Counter(word for words in term_freqs.values() for word in words)
    idfs = {
        w: math.log(len(term_freqs) / n)
        for w, n in doc_freqs.items()
        if n / len(term_freqs) >= min_doc_fraction
    }
    vectors = {
        name: np.array([words[w] * idf for w, idf in idfs.items()])
        for name, words in term_freqs.items()
    }
    return {name: v / np.linalg.norm(v) for name, v in vectors.items() if v.any()}


def test_vocabulary_estimates_are_within_tolerance(spark, data_dir, counts):
    exact_counts = defaultdict(Counter)
    for product, sentiment, word, n in counts:
        for scope in (("product", product), ("sentiment", sentiment), ("all", "")):
            exact_counts[scope][word] += n
    actual = collect_rows(vocabulary.approx_vocabulary(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*scope, c.total()) for scope, c in exact_counts.items()
    )
    for scope, name, _, estimate in actual:
        assert estimate == pytest.approx(
            len(exact_counts[scope, name]), rel=0.05, abs=2
        )


def assert_heavy_hitters(actual, exact_counts):
    for sentiment, word_counts in exact_counts.items():
        total = word_counts.total()
        estimates = {
            word: n for s, word, n, t in actual if s == sentiment and t == total
        }
        assert {
            word for word, n in word_counts.items() if n >= total / 1000
        } <= estimates.keys()
        assert all(
            abs(n - word_counts[w]) <= total / 2000 <= word_counts[w]
            for w, n in estimates.items()
        )


def test_heavy_hitters_are_within_error_bounds(spark, data_dir, counts):
    exact_counts = defaultdict(Counter)
    for _, sentiment, word, n in counts:
        exact_counts[sentiment][word] += n
    assert_heavy_hitters(
        collect_rows(vocabulary.approx_frequent_words(spark, data_dir)), exact_counts
    )


def test_heavy_hitters_are_within_error_bounds_when_sketch_overflows(spark):
    noise = [
        str(n).translate(str.maketrans("0123456789", "qwrtpsdfgh"))
        for n in range(199_701)
    ]
    words = ["heavy"] * 200 + noise + ["light"] * 99
    reviews_df = create_reviews_df(spark, [("p", "5", " ".join(words))])
    assert_heavy_hitters(
        collect_rows(sketches.find_heavy_hitters(reviews_df)),
        {"positive": Counter(words)},
    )


def test_prompt_size_percentiles_are_within_rank_error(spark, data_dir, counts):
    keyword_lists = defaultdict(list)
    for product, sentiment, word, n in counts:
        if n <= 10:
            keyword_lists[sentiment, product].append(word)
    actual = collect_rows(vocabulary.approx_prompt_sizes(spark, data_dir))
    expected_keys = [
        (category, pct) for category in ("Cons", "Pros") for pct in (50, 90, 99, 100)
    ]
    assert [row[:2] for row in actual] == expected_keys
    for category, pct, n_requests, n_chars in actual:
        target_sentiment = {"Pros": "positive", "Cons": "negative"}[category]
        sizes = sorted(
            len(", ".join(words))
            for (s, _), words in keyword_lists.items()
            if s == target_sentiment
        )
        ranks = [rank for rank, size in enumerate(sizes, 1) if size == n_chars]
        assert n_requests == len(sizes)
        assert (
            min(abs(rank - len(sizes) * pct / 100) for rank in ranks)
            <= len(sizes) / 100 + 1
        )
        assert pct < 100 or n_chars == sizes[-1]
