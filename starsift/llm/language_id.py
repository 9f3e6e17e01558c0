"""Two-stage language identification: predict the family, then the language within it.

One-vs-rest linear SVMs select the family. One-vs-one SVMs then vote on the language, so each
classifier only has to separate two related languages. Features are hashed words and character
n-grams, extracted from the letters of the lowercased text.
"""

import itertools
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.llm import frames
from starsift.llm.samples import balanced_sample
from starsift.llm.subwords import Subwords, relative_frequencies
from starsift.llm.words import Words, letter

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 << 20

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_CHARACTER_ORDERS = (1, 2, 3, 4)
_BATCH_BYTES = 2 << 20

# Maps an SVM margin of 1 to a confidence of 0.95.
_CONFIDENCE_SLOPE = 3.0

_FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample limits.

    Whole texts are sampled for each language until ``bytes_per_language`` is reached, then split
    into examples of ``example_words`` words so the model also learns to classify short texts.
    Each SVM has ``2 ** bits`` weights, and ``cost`` is the margin violation penalty (C).
    """

    bytes_per_language: int = 400_000
    example_words: int = 16
    bits: int = 18
    cost: float = 20.0
    epochs: int = 4
    seed: int = 1


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with SVM weights per family and per within-family pair."""

    families: Sequence[Sequence[str]]
    family_weights: Sequence[np.ndarray]
    pair_weights: Mapping[tuple[str, str], np.ndarray]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a confidence ``score`` in [0, 1] that increases with the margins.

        Predictions use the full text and no other columns. Null texts and texts without letters get
        ``und`` with score 0, as do all texts if the model is empty. Ties go to the first language.
        All rows and other columns are preserved; existing output columns are overwritten.
        """
        return self._identify(docs, "lang_pred", "score")

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows identified with at least ``min_score``, limited to ``languages`` if given."""
        lang_col, score_col = (
            frames.unique_column_name(docs, name) for name in ("lang", "score")
        )
        is_allowed = (
            col(lang_col) != UNDETERMINED
            if languages is None
            else col(lang_col).isin(*languages)
        )
        scored_docs = self._identify(docs, lang_col, score_col)
        return scored_docs.filter(is_allowed & (col(score_col) >= min_score)).drop(
            lang_col, score_col
        )

    def _identify(self, docs: DataFrame, lang_col: str, score_col: str) -> DataFrame:
        families = self.families
        weights = docs.sparkSession.sparkContext.broadcast(
            (self.family_weights, self.pair_weights)
        )

        def predict_batch(texts: pa.Array) -> frames.ColumnBatch:
            return dict(
                zip((lang_col, score_col), _predict(texts, families, *weights.value))
            )

        schema = f"{lang_col} string, {score_col} double"
        return frames.with_text_columns(docs, schema, predict_batch, _BATCH_BYTES)


def fit(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on documents that have a ``lang`` label and at least one letter, deduplicated by text.

    Regional variants such as ``pt-BR`` belong to the family of their base language.
    """
    examples = docs.select(
        col("lang").cast("string").alias("label"), frames.sanitize_text()
    )
    examples = examples.filter(col("text").rlike(r"\p{L}"))
    sample = balanced_sample(examples, config.bytes_per_language)
    feature_bags = {
        language: _build_examples(
            sample.filter(pc.field("label") == language)["text"], config
        )
        for language in sorted(set(sample["label"].to_pylist()))
    }

    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in feature_bags:
        code = re.split("[-_]", language.lower())[0]
        family = family_by_code.get(language) or family_by_code.get(code, code)
        languages_by_family.setdefault(family, []).append(language)

    def train_classifier(
        positive: Sequence[str], negative: Sequence[str]
    ) -> np.ndarray:
        class_bags = (
            [bag for lang in langs for bag in feature_bags[lang]]
            for langs in (positive, negative)
        )
        return _train_svm(*class_bags, config)

    groups = list(languages_by_family.values())
    pairs = [pair for group in groups for pair in itertools.combinations(group, 2)]
    if (len(groups) + len(pairs)) * 4 << config.bits > MAX_MODEL_BYTES:
        raise ValueError(
            f"{len(pairs)} pairs of languages are too many to broadcast; lower bits."
        )
    return LanguageModel(
        groups,
        [
            train_classifier(
                group, [lang for lang in feature_bags if lang not in group]
            )
            for group in groups
        ],
        {
            (lang_a, lang_b): train_classifier([lang_a], [lang_b])
            for lang_a, lang_b in pairs
        },
    )


def _words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), letter)


def _build_examples(
    texts: pa.ChunkedArray, config: TrainingConfig
) -> list[_FeatureBag]:
    words = _words(texts.combine_chunks())
    subwords = Subwords(words, _CHARACTER_ORDERS, config.bits)
    example_words = config.example_words
    return [
        relative_frequencies(
            subwords.features(start, min(start + example_words, text_end))
        )
        for text_start, text_end in itertools.pairwise(words.bounds.tolist())
        for start in range(text_start, text_end, example_words)
    ]


def _train_svm(
    positive: list[_FeatureBag], negative: list[_FeatureBag], config: TrainingConfig
) -> np.ndarray:
    """Fit hinge-loss linear SVM weights by dual coordinate descent (Hsieh et al., 2008)."""
    examples = positive + [(features, -values) for features, values in negative]
    squared_norms = [float(values @ values) for _, values in examples]
    weights = np.zeros(1 << config.bits, np.float32)
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        for i in rng.permutation(len(examples)).tolist():
            features, values = examples[i]
            residual = 1 - float(weights.take(features) @ values)
            new_alpha = min(
                max(alphas[i] + residual / squared_norms[i], 0.0), config.cost
            )
            if new_alpha != alphas[i]:
                weights[features] += (new_alpha - alphas[i]) * values
                alphas[i] = new_alpha
    return weights


def _predict(
    texts: pa.Array,
    families: Sequence[Sequence[str]],
    family_weights: Sequence[np.ndarray],
    pair_weights: Mapping[tuple[str, str], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if not families:
        return predictions, scores
    words = _words(texts)
    subwords = Subwords(
        words, _CHARACTER_ORDERS, len(family_weights[0]).bit_length() - 1
    )
    n_features = np.maximum(subwords.counts(words.bounds), 1)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return subwords.sums(weights, words.bounds) / n_features

    family_margins = np.array([compute_margins(weights) for weights in family_weights])
    predicted_families = family_margins.argmax(axis=0)
    for family in np.unique(predicted_families[has_letter]):
        rows = np.flatnonzero(has_letter & (predicted_families == family))
        languages = families[family]
        pair_margins = np.full((len(languages), len(languages), len(rows)), np.inf)
        for a, b in itertools.combinations(range(len(languages)), 2):
            pair_margins[a, b] = compute_margins(
                pair_weights[languages[a], languages[b]]
            )[rows]
            pair_margins[b, a] = -pair_margins[a, b]
        # Pick the language with the most pairwise votes, breaking ties by highest minimum margin.
        min_confidence = _margins_to_confidence(pair_margins.min(axis=1))
        best_indices = ((pair_margins > 0).sum(axis=1) + min_confidence / 2).argmax(
            axis=0
        )
        predictions[rows] = np.array(languages, object)[best_indices]
        language_confidence = min_confidence[best_indices, np.arange(len(rows))]
        scores[rows] = (
            _margins_to_confidence(family_margins[family, rows]) * language_confidence
        )
    return predictions, scores


def _margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(_CONFIDENCE_SLOPE * margins / 2)
