"""Test that shuffle and task sizes stay bounded as the input grows, without affecting results."""

import itertools
import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import count, explode, lit, sequence, udf, xxhash64

from starsift.operators import excerpts, skew, themes
from starsift.operators.keywords import with_keywords_by_sentiment
from starsift.queries import keywords, streams, summaries, vocabulary
from starsift.queries.catalog import get_reference_sql
from starsift.scratch import checkpoint
from starsift.sources.tables import MODEL_REPLIES, RAW_REVIEWS, STOP_LISTS
from starsift.streaming import runner
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    get_executed_plan,
    reference_tokenize,
    make_review_rows,
    create_reviews_df,
    collect_rows,
    write_table,
)

TEXT_BYTES_PER_TASK = 6000
SENTIMENTS = {"5": "positive", "3": "neutral", "1": "negative", None: "negative"}


def generate_reviews():
    """Generate skewed random reviews (a third for one product) with empty texts and duplicates."""
    rng = np.random.default_rng(0)
    words = ["".join(letters) for letters in itertools.product("bcdfgh", repeat=3)] + [
        "dan"
    ] * 9
    reviews = [
        (f"p{n % 100}" if n % 3 else "hit", rating, " ".join(rng.choice(words, n % 13)))
        for n in range(450)
        for rating in SENTIMENTS
    ]
    rows = make_review_rows([*reviews, ("hit", "5", None), ("quiet", "5", None)])
    return rows + rows[::9]


@pytest.fixture
def large_dir(tmp_path, monkeypatch, no_broadcasts):
    """Return a data directory whose reviews total about 12 times the per-task size limit."""
    monkeypatch.setattr(skew, "TEXT_BYTES_PER_TASK", TEXT_BYTES_PER_TASK)
    write_table(RAW_REVIEWS, generate_reviews(), RAW_REVIEWS.location(str(tmp_path)))
    return str(tmp_path)


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_shuffles(plan):
    """Return the partition keys and partition count of each hash shuffle in a plan."""
    matches = re.findall(r"[-+] Exchange hashpartitioning\((.*), (\d+)\)", plan)
    return [(re.sub(r"#\d+L?", "", keys), int(n)) for keys, n in matches]


def reference_greedy_selection(reviews):
    groups = defaultdict(dict)
    for review_id, product, _, rating, text in reviews:
        groups[product, SENTIMENTS[rating]][review_id] = text
    for group, texts in groups.items():
        words_by_id = {
            review_id: reference_tokenize(text) for review_id, text in texts.items()
        }
        weights = Counter(word for words in words_by_id.values() for word in set(words))
        total = weights.total()
        for pick_no in range(1, 6):
            gains = {
                n: sum(weights[word] for word in set(words))
                for n, words in words_by_id.items()
            }
            _, best_id = min(
                (-gain / (len(words_by_id[n]) + 10), n) for n, gain in gains.items()
            )
            for word in words_by_id[best_id]:
                weights[word] = 0
            if gains[best_id]:
                yield *group, pick_no, best_id, texts[best_id], gains[
                    best_id
                ], 1 - weights.total() / total


def test_review_selection_uses_one_shuffle_without_hot_products(spark, large_dir):
    reviews_df = RAW_REVIEWS.load(spark, large_dir)
    assert_same_rows(
        collect_rows(excerpts.select_representative_reviews(reviews_df)),
        list(reference_greedy_selection(generate_reviews())),
    )
    plan = get_executed_plan(
        excerpts.select_representative_reviews(
            reviews_df.filter("product_name <> 'hit'")
        )
    )
    assert [keys for keys, _ in get_shuffles(plan)] == ["product_name, sentiment"]


def test_large_df_derived_from_small_batch_is_not_broadcast(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    write_table(
        RAW_REVIEWS, generate_reviews()[:10], RAW_REVIEWS.location(str(tmp_path))
    )
    plans = []

    def process_batch(batch_df, _):
        exploded_col = explode(sequence(lit(1), lit(10_000))).alias("n")
        large_df = checkpoint(
            batch_df.select("review_id", exploded_col).select(
                xxhash64("*").alias("key")
            )
        )
        plans.append(
            get_executed_plan(
                large_df.join(large_df.alias("other"), "key").agg(count("*"))
            )
        )

    stream_df = RAW_REVIEWS.load_stream(spark, str(tmp_path))
    runner.start(
        stream_df, process_batch, str(tmp_path / "out"), None
    ).awaitTermination()
    assert ["Broadcast" in plan for plan in plans] == [False]
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "100k"


def test_keyword_lists_are_never_broadcast(spark, tmp_path):
    write_table(
        RAW_REVIEWS, generate_reviews()[:10], RAW_REVIEWS.location(str(tmp_path))
    )
    reviews_df = RAW_REVIEWS.load(spark, str(tmp_path))
    result_df = with_keywords_by_sentiment(
        reviews_df.select("review_id"), reviews_df, "review_id"
    )
    assert "Broadcast" not in get_executed_plan(result_df)


def test_themes_are_unchanged_when_only_frequent_words_are_broadcast(
    spark, monkeypatch
):
    rows = [
        (product, rating, text) for _, product, _, rating, text in generate_reviews()
    ]
    reviews_df = create_reviews_df(
        spark, rows + [("hit", "1", "bbb glued.together bbc")] * 20
    )
    model = themes.ThemeModel(n_themes=3, iterations=2)
    expected = collect_rows(themes.find_complaint_themes(reviews_df, model))
    monkeypatch.setattr(themes, "MAX_BROADCAST_BYTES", 8000)
    result_df = themes.find_complaint_themes(reviews_df, model)
    assert_same_rows(collect_rows(result_df), expected)
    assert "product_name, theme_no" not in dict(
        get_shuffles(get_executed_plan(result_df))
    )


def assert_repartitioned_by(partition_keys, df):
    """Assert that non-hot products are shuffled into more partitions than the session default."""
    default_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assert any(
        keys == partition_keys and n > default_partitions
        for keys, n in get_shuffles(get_executed_plan(df))
    )


def run_and_validate_query(query, spark, data_dir):
    """Run a query, assert that it matches its reference SQL, and return the result."""
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, get_reference_sql(query), data_dir)
    return result_df


def test_keyword_evidence_is_partitioned_by_product_and_sentiment(spark, large_dir):
    result_df = run_and_validate_query(vocabulary.keyword_evidence, spark, large_dir)
    assert_repartitioned_by("product_name, sentiment", result_df)


def test_stream_keywords_are_partitioned_by_product_and_sentiment(spark, large_dir):
    assert_repartitioned_by(
        "product_name, sentiment",
        run_and_validate_query(streams.stream_keywords, spark, large_dir),
    )


def test_keyword_centrality_is_partitioned_by_product(spark, large_dir):
    assert_repartitioned_by(
        "product_name",
        run_and_validate_query(vocabulary.keyword_centrality, spark, large_dir),
    )


def test_keyword_batches_have_bounded_task_size(spark, large_dir):
    assert_repartitioned_by(
        "product_name, category",
        run_and_validate_query(keywords.keyword_batches, spark, large_dir),
    )


def test_approx_prompt_sizes_have_bounded_task_size(spark, large_dir, monkeypatch):
    result_df = vocabulary.approx_prompt_sizes(spark, large_dir)
    assert_repartitioned_by("product_name", result_df)
    monkeypatch.undo()
    single_task_df = vocabulary.approx_prompt_sizes(spark, large_dir)
    assert collect_rows(result_df.filter("pct = 100")) == collect_rows(
        single_task_df.filter("pct = 100")
    )


def capture_stored_dfs(monkeypatch, target):
    """Patch the checkpoint function at dotted path `target`; return a list recording its inputs."""
    captured_dfs = []

    def capture_and_checkpoint(df):
        captured_dfs.append(df)
        return checkpoint(df)

    monkeypatch.setattr(target, capture_and_checkpoint)
    return captured_dfs


def test_first_summary_layer_has_bounded_task_size(spark, large_dir, monkeypatch):
    checkpointed_dfs = capture_stored_dfs(
        monkeypatch, "starsift.operators.layering.checkpoint"
    )
    result_df = summaries.layered_summaries(spark, large_dir)
    expected_df = summaries.summary_prompts(spark, large_dir).drop("prompt")
    assert collect_rows(
        result_df.select("product_name", "category", "n_covered")
    ) == collect_rows(expected_df)
    assert_repartitioned_by("product_name, category", checkpointed_dfs[0])


def test_stopword_candidates_have_bounded_task_size(spark, large_dir, monkeypatch):
    write_table(STOP_LISTS, [("wide", "bbb")], STOP_LISTS.location(large_dir))
    checkpointed_dfs = capture_stored_dfs(
        monkeypatch, "starsift.operators.vocabulary.checkpoint"
    )
    assert not run_and_validate_query(
        vocabulary.stopword_candidates, spark, large_dir
    ).isEmpty()
    assert_repartitioned_by("product_name", checkpointed_dfs[0])


def test_enrich_requests_has_bounded_task_size(spark, large_dir):
    # Synthetic model replies.
    replies = [
        (n, name, "Pros", timestamp_at(n), 1, "- fine", None)
        for n, name in enumerate(["hit", "p1"])
    ]
    write_table(MODEL_REPLIES, replies, MODEL_REPLIES.location(large_dir))
    assert_repartitioned_by(
        "product_name",
        run_and_validate_query(summaries.enrich_requests, spark, large_dir),
    )


def test_summary_prompts_have_bounded_task_size(spark, large_dir):
    assert_repartitioned_by(
        "product_name",
        run_and_validate_query(summaries.summary_prompts, spark, large_dir),
    )


def test_contested_keywords_have_bounded_task_size(spark, large_dir):
    assert_repartitioned_by(
        "product_name",
        run_and_validate_query(vocabulary.contested_keywords, spark, large_dir),
    )


@pytest.fixture
def odd_large_dir(large_dir):
    """Return `large_dir` with synthetic edge-case rows for a hot, a non-hot and a null product.

    Each gets a duplicate row, an ID with two texts, null IDs, timestamps and texts, and texts without words.
    """
    edge_cases = [
        *[(9001, timestamp_at(9001), "tidak awet, kuat")] * 2,
        (9001, timestamp_at(9002), "Awet kuat"),
        (None, None, "GAK  awet kuat"),
        *((9003, timestamp_at(9003), text) for text in (None, "", " ", "123", "tidak")),
    ]
    edge_case_rows = [
        (review_id, product, timestamp, "5", text)
        for product in ("hit", "odd", None)
        for review_id, timestamp, text in edge_cases
    ]
    base_rows = [row for row in generate_reviews() if (row[1], row[3]) != ("hit", "5")]
    write_table(
        RAW_REVIEWS, base_rows + edge_case_rows, RAW_REVIEWS.location(large_dir)
    )
    return large_dir


def collect_edge_case_rows(df):
    product_filter = "product_name IS NULL OR product_name IN ('hit', 'odd')"
    return collect_rows(
        df.filter(product_filter).filter("sentiment = 'positive'").drop("sentiment")
    )


def assert_counted_in_small_tasks(query, spark, data_dir):
    """Assert that only non-hot products' texts are shuffled, into more partitions than `word_counts` uses."""
    # Synthetic reviews.
    reviews = make_review_rows(
        [(f"p{n % 300}", "5", "tidak awet kuat") for n in range(1200)]
    )
    write_table(RAW_REVIEWS, reviews, RAW_REVIEWS.location(data_dir))
    shuffles = dict(
        get_shuffles(get_executed_plan(run_and_validate_query(query, spark, data_dir)))
    )
    baseline_shuffles = dict(
        get_shuffles(get_executed_plan(keywords.word_counts(spark, data_dir)))
    )
    assert list(shuffles) == ["product_name"]
    assert shuffles["product_name"] > baseline_shuffles["product_name"]


def test_top_phrases_have_bounded_task_size(spark, large_dir):
    assert_counted_in_small_tasks(vocabulary.top_phrases, spark, large_dir)


def test_top_phrases_count_all_edge_case_rows(spark, odd_large_dir):
    actual = collect_edge_case_rows(vocabulary.top_phrases(spark, odd_large_dir))
    assert actual == [(product, 1, "awet kuat", 4) for product in (None, "hit", "odd")]


def test_negated_words_have_bounded_task_size(spark, large_dir):
    assert_counted_in_small_tasks(vocabulary.negated_words, spark, large_dir)


def test_negated_words_count_all_edge_case_rows(spark, odd_large_dir):
    actual = collect_edge_case_rows(vocabulary.negated_words(spark, odd_large_dir))
    assert actual == [(product, "awet", 3, 4) for product in (None, "hit", "odd")]


@pytest.mark.parametrize("max_broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 2000])
def test_keyword_evidence_uses_five_scans_regardless_of_broadcast_limit(
    spark, large_dir, monkeypatch, max_broadcast_bytes
):
    """Expect one sizing scan, plus a non-hot and a hot product scan for both keywords and examples."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_row():
        rows_read.add(1)
        return True

    reviews_df = RAW_REVIEWS.load(spark, large_dir)
    instrumented_df = reviews_df.filter(
        udf(count_row, "boolean").asNondeterministic()()
    )
    lookup_fn = partial(skew.look_up_by_weight, max_bytes=max_broadcast_bytes)
    monkeypatch.setattr("starsift.queries.inputs.reviews", lambda *_: instrumented_df)
    monkeypatch.setattr("starsift.operators.vocabulary.look_up_by_weight", lookup_fn)
    run_and_validate_query(vocabulary.keyword_evidence, spark, large_dir)
    assert rows_read.value == 5 * reviews_df.count()


def test_keyword_evidence_deduplicates_reviews_and_excludes_null_products(
    spark, odd_large_dir
):
    latest_reviews = [
        (1, 9001, "Awet kuat"),
        (2, 9001, "tidak awet, kuat"),
        (3, None, "GAK  awet kuat"),
    ]
    examples = itertools.product(["hit", "odd"], ["awet", "kuat"], latest_reviews)
    actual = collect_edge_case_rows(vocabulary.keyword_evidence(spark, odd_large_dir))
    assert actual == [(product, word, *review) for product, word, review in examples]
