"""Classifier tests: accuracy on held-out documents and invariance to irrelevant inputs."""

import random

import pytest
from pyspark.sql.functions import col, lit, when

from starsift.llm import language_id, quality_model, queries
from starsift.llm.samples import balanced_sample
from tests.helpers import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, generate_words

# Synthetic languages. Alphabets in the same language family differ by one letter.
ALPHABETS = {
    "da": "aeklmnrstø",
    "nb": "aeklmnrstå",
    "sv": "aeklmnrstö",
    "es": "aiocdlrsñ",
    "pt-BR": "aiocdlrsã",
    "xx": "абвгдеж",
}


def create_multilingual_df(spark, seed, docs_per_language):
    rng = random.Random(seed)
    rows = [
        (" ".join(generate_words(rng, 60, alphabet)), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(docs_per_language)
    ]
    return spark.createDataFrame(rows, "text string, lang string")


def test_balanced_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [("big", f"text {n:04}") for n in range(3000)] + [("big", "a copy")] * 3000
    rows += [("small", "x" * 5000), (None, "no label")]
    examples = spark.createDataFrame(rows, "label string, text string")
    sample = balanced_sample(examples, bytes_per_label=1000)
    assert sample == balanced_sample(examples.repartition(5), bytes_per_label=1000)
    assert sample["label"].to_pylist()[-2:] == ["big", "small"]
    assert 101 <= len(set(sample["text"].to_pylist())) == len(sample) <= 102


def test_language_id_distinguishes_related_languages(spark):
    model = language_id.fit(create_multilingual_df(spark, 1, 30))
    assert model.families == [["da", "nb", "sv"], ["es", "pt-BR"], ["xx"]]
    assert len(model.pair_weights) == 4
    predictions = model.identify(create_multilingual_df(spark, 2, 20)).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )

    docs = create_docs_df(
        spark, [*EDGE_CASE_TEXTS, "12 + 3 … ½ 😀", (3, "one")]
    ).withColumn("score", lit("x"))
    edge_predictions = collect_rows(
        model.identify(docs).select("doc_id", "lang_pred", "score")
    )
    undetermined = [row for row in edge_predictions if row[1] not in ALPHABETS]
    assert undetermined == [(n, "und", 0) for n in (0, 1, 2, 8)]
    assert len(edge_predictions) == 10 and all(
        0 <= row[2] <= 1 for row in edge_predictions
    )
    mixed = docs.limit(0).unionByName(
        create_multilingual_df(spark, 3, 2), allowMissingColumns=True
    )
    filtered = model.keep_identified(mixed, languages=["sv"])
    assert (filtered.columns, [row.lang for row in filtered.collect()]) == (
        mixed.columns,
        ["sv", "sv"],
    )
    assert model.identify(docs.limit(0)).isEmpty()


def test_language_id_with_single_language_or_empty_training_set(spark):
    docs = create_multilingual_df(spark, 1, 2)
    for train_docs, expected in (
        (docs.filter("lang = 'es'"), "es"),
        (docs.limit(0), "und"),
    ):
        predictions = language_id.fit(train_docs).identify(docs)
        assert collect_rows(predictions.select("lang_pred").distinct()) == [(expected,)]


def test_language_id_accuracy_on_held_out_documents(spark, data_root):
    docs = queries.load(spark, f"{data_root}/sf0.01", "documents")
    held_out = queries.languages(spark, f"{data_root}/sf0.01").filter("held_out")
    is_correct = [
        row.lang == row.lang_pred for row in held_out.join(docs, "doc_id").collect()
    ]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_model_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    docs, labels = (
        queries.load(spark, f"{data_root}/sf0.01", t) for t in ("documents", "labels")
    )
    scores = collect_rows(queries.quality_scores(spark, f"{data_root}/sf0.01"))
    true_labels = dict(collect_rows(labels.select("doc_id", "quality")))
    for label in (0, 1):
        predictions = [
            row[3] for row in scores if row[1] and true_labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    is_held_out = col("doc_id").isin([row[0] for row in scores if row[1]])
    flipped = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    retrained_scores = collect_rows(queries.quality_scores(spark, str(tmp_path)))
    assert [row[2] for row in retrained_scores] == pytest.approx(
        [row[2] for row in scores]
    )


def test_quality_model_learns_sparse_signal_in_long_texts(spark):
    rng = random.Random(5)
    noise_words = generate_words(rng, 2000)
    signal_words = generate_words(rng, 4)
    texts = [
        " ".join(
            rng.choices(noise_words, k=300) + rng.choices(signal_words, k=4 * (n % 2))
        )
        for n in range(700)
    ]
    docs = create_docs_df(spark, texts)
    labels = spark.range(600).selectExpr("id doc_id", "id % 2 label")
    scored = quality_model.fit(docs, labels).score(docs.filter("doc_id >= 600"))
    assert scored.filter("predicted = doc_id % 2").count() >= 97


def test_quality_model_converges_despite_highly_repetitive_texts(spark):
    rng = random.Random(6)
    vocabulary = generate_words(rng, 500)
    frequencies = [1 / rank for rank in range(1, 501)]
    # Synthetic corruptions. The word repetition is extreme enough to destabilize early training.
    corruptions = [
        lambda words: [word for word in words[:2] for _ in range(30)],
        lambda words: [f"{word.upper()}!!" for word in words],
        lambda words: [f"{word} |" for word in words],
    ]
    rows = []
    for n in range(4000):
        words = rng.choices(vocabulary, frequencies, k=60)
        text = " ".join(words if n % 8 else rng.choice(corruptions)(words))
        rows.append((n, text, int(n % 8 > 0), int((n % 8 > 0) != (n % 101 == 0))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int, label int")
    model = quality_model.fit(docs, docs.filter("doc_id < 3200"))
    assert (
        model.score(docs).filter("doc_id >= 3200 AND predicted != truth").count() <= 4
    )


def test_quality_model_handles_edge_cases_and_empty_training_set(spark):
    rng = random.Random(4)
    texts = [
        ("!!! " if n % 2 else " ").join(generate_words(rng, 30)) for n in range(40)
    ]
    label_rows = [(n, 1 - n % 2) for n in range(30)] * 2 + [
        (None, 1),
        (30, None),
        (31, 7),
        (99, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    docs = create_docs_df(spark, [*texts, *EDGE_CASE_TEXTS, (None, "x")]).selectExpr(
        "*", "'x' AS label"
    )
    model = quality_model.fit(docs, labels, quality_model.TrainingConfig(steps=1000))
    scored = collect_rows(
        model.score(docs.withColumn("score", lit("x"))).drop("text", "label")
    )[1:]
    assert [row[2] for row in scored[30:40]] == [1, 0] * 5
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    assert scored[40][1:] == scored[41][1:]
    untrained = quality_model.fit(docs, labels.limit(0))
    assert collect_rows(untrained.score(docs).select("score").distinct()) == [(0.5,)]
    assert quality_model.fit(docs.limit(0), labels).score(docs.limit(0)).isEmpty()
