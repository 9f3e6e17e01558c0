"""Tests for span deduplication against a sequential brute-force scan of the corpus."""

import itertools
import random
from collections import Counter

from starsift.llm import span_dedup
from starsift.llm.span_dedup import SpanThresholds
from starsift.scratch import checkpoint
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_sentences,
    generate_words,
)

TWO_SENTENCE_RULES = SpanThresholds(min_sentences=2, min_words=2)


def enumerate_spans(sentences, thresholds):
    """Yield (word offset, words, covered sentence indices) for every span meeting the thresholds.

    Spans of any length are included, not just the shortest qualifying ones.
    """
    sentence_ids = [n for n, sentence in enumerate(sentences) for _ in sentence.split()]
    boundaries = [*map(sentence_ids.index, range(len(sentences))), len(sentence_ids)]
    words = " ".join(sentences).split()
    window_size = thresholds.long_words
    for (a, start), (b, end) in itertools.combinations(enumerate(boundaries), 2):
        if end - start >= (
            thresholds.min_words if b - a >= thresholds.min_sentences else window_size
        ):
            yield start, tuple(words[start:end]), set(range(a, b))
    for start in {
        boundary - shift for boundary in boundaries for shift in (0, window_size)
    }:
        if 0 <= start <= len(words) - window_size:
            overlap = Counter(sentence_ids[start : start + window_size])
            covered = {
                n
                for n in overlap
                if overlap[n] == sentence_ids.count(n) or 2 * overlap[n] > window_size
            }
            yield start, tuple(words[start : start + window_size]), covered


def brute_force(corpus, thresholds):
    """Return each document's sentences that are not covered by a repeat of an earlier span."""
    first_seen, result = {}, []
    for doc_id, sentences in enumerate(corpus):
        duplicate_indices = set()
        for start, span, covered in sorted(enumerate_spans(sentences, thresholds)):
            if first_seen.setdefault(span, (doc_id, start)) != (doc_id, start):
                duplicate_indices |= covered
        result.append(
            [
                sentence
                for n, sentence in enumerate(sentences)
                if n not in duplicate_indices
            ]
        )
    return result


def deduplicate_spans(spark, texts, thresholds=TWO_SENTENCE_RULES):
    return [
        row[1]
        for row in collect_rows(
            span_dedup.remove_duplicate_spans(create_docs_df(spark, texts), thresholds)
        )
    ]


def test_span_removal_matches_brute_force(spark, many_partitions):
    rng = random.Random(1)
    shared_passages = [
        generate_sentences(rng, rng.randint(1, 6), rng.choice([6, 14, 60]))
        for _ in range(25)
    ]
    corpus = [
        [
            s
            for _ in range(4)
            for s in rng.choice(
                [rng.choice(shared_passages), generate_sentences(rng, 2)]
            )
        ]
        for _ in range(150)
    ]
    texts = [
        "".join(s + rng.choice([" ", "\n", "  "]) for s in sentences)
        for sentences in corpus
    ]
    expected = brute_force(corpus, SpanThresholds())
    actual = deduplicate_spans(spark, texts, SpanThresholds())
    assert [text.split() for text in actual] == [
        " ".join(retained).split() for retained in expected
    ]
    unchanged_ids = [n for n in range(150) if expected[n] == corpus[n]]
    assert 20 < len(unchanged_ids) < 130
    assert all(actual[n] == texts[n] for n in unchanged_ids)


def test_detects_fifty_word_duplicate_with_one_sentence_boundary_at_any_position(spark):
    rng = random.Random(3)
    texts, passages = [], []
    for boundary in range(49):
        passage = generate_words(rng, 50)
        passage[boundary] += "."
        passages.append(" ".join(passage))
        for _ in range(2):
            before = generate_words(rng, 5)
            after = generate_words(rng, 5)
            texts.append(" ".join(["Start.", *before, *passage, *after]) + ". End.")
    actual = deduplicate_spans(spark, texts, SpanThresholds())
    assert actual[::2] == texts[::2]
    for passage, text, deduped in zip(passages, texts[1::2], actual[1::2]):
        assert (
            passage not in deduped
            and deduped.startswith("Start. ")
            and deduped.endswith(" End.")
        )
        assert set(deduped.split(". ")) < set(text.split(". "))


def test_preserves_formatting_around_removed_spans(spark):
    cases = {
        "A a. B b.": "A a. B b.",
        " Kept. A a. B b.\n\nNext. ": " Kept.\n\nNext. ",
        "Kept\nA  a.\nB b. Été.": "Kept\nÉté.",
        'Said "so." A a. B b.': 'Said "so."',
        "A a. B b. End": "End",
        "A a. B b. A a. B b.\n": "",
        "a a. B b.": "a a. B b.",
        "X. Y. Z. X. Y.": "X. Y. Z.",
    }
    assert deduplicate_spans(spark, cases) == list(cases.values())
    spans_df = span_dedup.find_duplicate_spans(
        create_docs_df(spark, ["A. B.", "É. A. B."]), TWO_SENTENCE_RULES
    )
    assert collect_rows(spans_df) == [(1, 4, 9)]


def test_keeps_only_first_occurrence_of_frequent_passage(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(2)
    passage = " ".join(generate_sentences(rng, 9))
    unique_texts = [" ".join(generate_words(rng, 30)) + "." for _ in range(900)]
    actual = deduplicate_spans(
        spark,
        [text + f" {passage}" * (n % 3 == 1) for n, text in enumerate(unique_texts)],
    )
    assert actual == [
        unique_texts[0],
        f"{unique_texts[1]} {passage}",
        *unique_texts[2:],
    ]


def test_span_keys_are_stable_when_task_retry_reorders_rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    docs_df = create_docs_df(
        spark, [f"Own {n}. Said again. And again." for n in range(12)], 1
    )
    sorted_dfs = (
        checkpoint(docs_df.sortWithinPartitions("doc_id", ascending=ascending))
        for ascending in (True, False)
    )
    ascending_rows, descending_rows = (
        collect_rows(span_dedup.hash_spans(df, TWO_SENTENCE_RULES)) for df in sorted_dfs
    )
    assert len(ascending_rows) == 24
    assert ascending_rows == descending_rows


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "P. Q."),
        (50, "P. Q. R."),
        (50, "P. Q. R."),
    ]
    rows += [(60, "Same again. " * 100_000)]
    docs_df = create_docs_df(spark, rows).selectExpr(
        "*", "1 AS _cuts_0", "'x' AS n_removed_chars"
    )
    expected = [(*row, 1, 0) for row in rows if row[0] not in (None, 60)]
    expected += [(None, "", 1, 5), (60, "Same again.", 1, 1_199_989)]
    assert collect_rows(
        span_dedup.remove_duplicate_spans(docs_df, TWO_SENTENCE_RULES)
    ) == sort_rows(expected)
    assert span_dedup.remove_duplicate_spans(docs_df.limit(0)).isEmpty()
