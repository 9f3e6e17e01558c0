"""Test the text models on held-out data and on synthetic data with known structure."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from starsift.operators import rating_models, synonyms, themes
from starsift.sources.tables import RAW_REVIEWS
from tests.helpers import create_reviews_df, collect_rows

# Synthetic vocabulary per theme: (aspect terms, positive words, negative words).
THEMES = {
    "delivery": ("courier shipment parcel", "quick fast speedy", "late slow delayed"),
    "price": ("cost fee rate", "cheap low modest", "costly steep dear"),
    "packaging": ("box carton wrap", "neat tidy sturdy", "torn dented crushed"),
}
REVIEWS_WITHOUT_KEYWORDS = [
    ("quiet", "1", None),
    ("quiet", "1", "123 dan"),
    ("quiet", None, ""),
]


def generate_review_phrase(rng, theme, is_positive):
    aspects, positive_words, negative_words = (words.split() for words in THEMES[theme])
    opinion_word = rng.choice(positive_words if is_positive else negative_words)
    return " ".join(rng.sample([rng.choice(aspects), opinion_word], 2))


@pytest.mark.parametrize(
    "predict", [rating_models.predict_sentiment, rating_models.predict_stars]
)
def test_held_out_ratings_do_not_leak_into_predictions(spark, data_root, predict):
    reviews_df = RAW_REVIEWS.load(spark, f"{data_root}/sf0.001")
    relabeled_df = reviews_df.withColumn(
        "star_rating", expr("IF(review_id % 5 = 0, '1', star_rating)")
    )
    expected, actual = (
        [(row[0], row[3]) for row in collect_rows(predict(df))]
        for df in (reviews_df, relabeled_df)
    )
    assert expected == actual


def test_train_test_split_depends_on_rating_and_review_id(spark):
    rated_texts = [
        ("5", "good"),
        ("1", "bad"),
        ("x", "Good!"),
        ("99", "good"),
        ("2", "bad unseen"),
    ]
    reviews_df = create_reviews_df(
        spark, [("p", *review) for review in rated_texts] + REVIEWS_WITHOUT_KEYWORDS
    )
    assert collect_rows(
        rating_models.predict_sentiment(reviews_df.union(reviews_df))
    ) == [
        (1, "train", "positive", "positive"),
        (2, "train", "negative", "positive"),
        (3, "unrated", None, "positive"),
        (4, "train", "positive", "positive"),
        (5, "test", "negative", "positive"),
    ]
    star_predictions = collect_rows(rating_models.predict_stars(reviews_df))
    assert [row[1:3] for row in star_predictions[2:]] == [
        ("unrated", None),
        ("unrated", None),
        ("test", 2),
    ]
    assert star_predictions[0][3] == star_predictions[2][3] > 3 > star_predictions[1][3]


def test_models_fall_back_to_defaults_without_training_rows(spark):
    reviews_df = create_reviews_df(spark, [("p", None, "anything")])
    assert collect_rows(rating_models.predict_sentiment(reviews_df)) == [
        (1, "unrated", None, "negative")
    ]
    assert collect_rows(rating_models.predict_stars(reviews_df)) == [
        (1, "unrated", None, 3.0)
    ]


@pytest.mark.parametrize("broadcast_bytes", [themes.MAX_BROADCAST_BYTES, 0])
def test_recovers_synthetic_themes_and_shares(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(themes, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(4)
    theme_mixtures = {"slow": [8, 1, 1], "dear": [0, 10, 0], "even": [3, 3, 4]}
    reviews = [
        (
            product,
            "1",
            ", ".join(
                generate_review_phrase(rng, t, False)
                for t in np.repeat(list(THEMES), mixture)
            ),
        )
        for product, mixture in theme_mixtures.items()
        for _ in range(20)
    ]
    reviews += [
        ("dear", rating, "courier late") for rating in ("5", None)
    ] * 50 + REVIEWS_WITHOUT_KEYWORDS
    themes_df = themes.find_complaint_themes(
        create_reviews_df(spark, reviews), themes.ThemeModel(n_themes=3)
    )
    shares = defaultdict(dict)
    for product, _, top_words, share in collect_rows(themes_df):
        label_words = set(top_words.split(", ")[:6])
        [theme] = [
            t
            for t, words in THEMES.items()
            if label_words <= set(" ".join(words).split())
        ]
        shares[product][theme] = 10 * share
    assert shares == {
        p: pytest.approx(dict(zip(THEMES, m)), abs=0.01)
        for p, m in theme_mixtures.items()
    }


def test_themes_handle_large_vocabulary_and_products_with_only_rare_words(spark):
    rng = random.Random(6)
    digits_to_letters = str.maketrans("0123456789", "bcdfghjklm")
    reviews = [
        ("all", "1", generate_review_phrase(rng, theme, False))
        for theme in THEMES
        for _ in range(300)
    ]
    reviews += [
        (
            "all",
            "1",
            f"{generate_review_phrase(rng, theme, False)} {theme}{str(n).translate(digits_to_letters)}",
        )
        for theme in THEMES
        for n in range(700)
    ]
    reviews += [("rare", "2", "pricecb. pricedfg. pricejmm"), ("lone", "1", "unheard")]
    themes_df = themes.find_complaint_themes(
        create_reviews_df(spark, reviews), themes.ThemeModel(n_themes=3)
    )
    shares = defaultdict(dict)
    for product, _, top_words, share in collect_rows(themes_df):
        shares[product][top_words] = share
    totals = {
        product: sum(product_shares.values())
        for product, product_shares in shares.items()
    }
    assert totals == pytest.approx({"all": 1, "rare": 1, "lone": 1})
    assert [share for label, share in shares["rare"].items() if "costly" in label][
        0
    ] > 0.75


def test_recovers_synthetic_synonyms_and_excludes_antonyms(spark):
    rng = random.Random(5)
    reviews = [
        (
            f"p{n // 2}",
            rating,
            ". ".join(
                generate_review_phrase(rng, theme, rating == "5") for theme in THEMES
            ),
        )
        for n, rating in enumerate("15" * 700)
    ]
    # Add unrelated words whose only shared context is one popular product's name.
    reviews += [
        ("hit", "5", f"brandname {word}") for word in ("monday", "uncle", "green") * 200
    ]
    synonym_rows = collect_rows(
        synonyms.find_synonyms(
            create_reviews_df(spark, reviews + REVIEWS_WITHOUT_KEYWORDS)
        )
    )
    synonym_groups = [words.split() for theme in THEMES.values() for words in theme]
    expected = {
        (a, b) for group in synonym_groups for a in group for b in group if a != b
    }
    assert {(word, synonym) for word, _, synonym, _, _ in synonym_rows} == expected
    for group in synonym_groups:
        [canonical_word] = {row[4] for row in synonym_rows if row[0] in group}
        assert canonical_word in group
