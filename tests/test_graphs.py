"""Test iterative operators against brute-force results, above and below their in-memory limits."""

import itertools
import random
from collections import Counter

import pytest

from starsift.operators import centrality, listings, spelling, vocabulary, word_sets
from starsift.queries.vocabulary import KEYWORD_CENTRALITY_SQL
from starsift.sources.tables import RAW_REVIEWS
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    reference_tokenize,
    create_reviews_df,
    collect_rows,
)


def test_join_based_centrality_for_large_graphs_matches_reference_sql(spark, odd_dir):
    edges_df = vocabulary.count_cooccurrences(RAW_REVIEWS.load(spark, odd_dir))
    scores_df = centrality.score_words(edges_df, max_edges_in_memory=4)
    assert_matches_sql(scores_df, KEYWORD_CENTRALITY_SQL, odd_dir)


@pytest.mark.parametrize("max_links_in_memory", [1, 40, 10_000])
def test_connected_components_handle_long_chains_and_widely_shared_texts(
    spark, max_links_in_memory
):
    chain = random.Random(1).sample([f"chain{n:03}" for n in range(150)], 150)
    reviews = [(name, "5", f"{n:040}") for n in range(149) for name in chain[n : n + 2]]
    reviews += [(f"star{n:02}", None, "😀" * 40) for n in range(60)] * 2
    reviews += [(name, "5", text) for name in ("x", "y") for text in ("😀" * 39, None)]
    result_df = listings.find_connected_products(
        create_reviews_df(spark, reviews), max_links_in_memory=max_links_in_memory
    )
    expected = [(name, "chain000", 150) for name in sorted(chain)]
    expected += [(f"star{n:02}", "star00", 60) for n in range(60)] + [
        ("x", "x", 1),
        ("y", "y", 1),
    ]
    assert collect_rows(result_df) == expected


def test_canonical_spellings_match_brute_force(spark):
    rng = random.Random(2)
    words = ("".join(rng.choices("ab", k=rng.randint(5, 8))) for _ in range(250))
    counts = {word: rng.randint(1, 40) for word in words}
    counts |= {"z" * length: 2 ** (20 - length) for length in range(5, 21)}

    def is_one_edit_apart(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    def resolve_canonical(word, hops=0):
        parents = [
            (-n, w)
            for w, n in counts.items()
            if n >= 2 * counts[word] and is_one_edit_apart(word, w)
        ]
        return resolve_canonical(min(parents)[1], hops + 1) if parents else (word, hops)

    excluded_rows = [("zzzz", 10**6), ("z" * 21, 1), ("abab\n", 10**6)]
    counts_df = spark.createDataFrame(
        [*counts.items(), *excluded_rows], "word string, n long"
    )
    result_df = spelling.find_canonical_spellings(counts_df)
    assert_same_rows(
        collect_rows(result_df),
        [(word, n, *resolve_canonical(word)) for word, n in counts.items()],
    )


@pytest.mark.parametrize("words_per_block", [70, 100_000])
def test_frequent_itemsets_match_brute_force(spark, words_per_block):
    rng = random.Random(3)
    word_pool = ["b", "b\n", "bb", "dan", *(a + b for a in "cdf" for b in "efgh")]
    texts = [
        " ".join(rng.choices(word_pool, k=rng.randrange(9))) for _ in range(300)
    ] + [None]
    counts = Counter(
        " ".join(itemset)
        for text in texts
        for size in (2, 3)
        for itemset in itertools.combinations(
            sorted(set(reference_tokenize(text))), size
        )
    )
    expected = [
        ("positive", itemset, itemset.count(" ") + 1, n, n / 301)
        for itemset, n in counts.items()
        if n >= 7
    ]
    reviews_df = create_reviews_df(
        spark, [("p", "5", text) for text in texts] + [("p", "3", None)]
    )
    result_df = word_sets.find_frequent_itemsets(
        reviews_df.union(reviews_df), one_review_in=50, words_per_block=words_per_block
    )
    assert {row[2] for row in expected} == {2, 3}
    assert_same_rows(collect_rows(result_df), expected)
