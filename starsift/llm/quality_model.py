"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2016).

Words, word bigrams and character n-grams are hashed into an embedding table. Each document's
embeddings are mean-pooled, and a softmax layer outputs the probabilities of the two labels.
Both layers are trained with SGD on a bounded sample. Scoring takes a single pass.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from starsift.llm import frames
from starsift.llm.arrays import HASH_INCREMENT, sum_segments
from starsift.llm.samples import balanced_sample
from starsift.llm.subwords import Subwords, hash_to_buckets, relative_frequencies
from starsift.llm.words import Words

LABELS = (0, 1)

_CHARACTER_ORDERS = (1, 2, 3)
_BATCH_BYTES = 2 << 20

# Fixed (unhashed) feature indices for end of text and for an immediately repeated word.
_END_OF_TEXT, _SAME_WORD_AGAIN = 0, 1

# With n examples, a squared correlation up to _CHANCE / n is treated as noise. Uncorrelated features
# still learn at _BASE_RATE, and _RARE_SHARE smooths the frequencies of very rare features.
_CHANCE, _BASE_RATE, _RARE_SHARE = 12, 1e-3, 1e-4

# Minimum distance between the output vectors of the two labels.
_MIN_SEPARATION = 2.5


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample limits.

    Up to ``docs_per_label`` documents are sampled per label, then downsampled to
    ``bytes_per_label``. The embedding table has ``2 ** bits`` rows.
    """

    docs_per_label: int = 1_500
    bytes_per_label: int = 6 << 20
    bits: int = 19
    dimensions: int = 8
    steps: int = 10_000
    learning_rate: float = 1.0
    seed: int = 1


class _Features:
    """Features for a batch: subwords, one bigram per word, and one end-of-text marker per text."""

    def __init__(self, texts: pa.Array, bits: int) -> None:
        words = Words(texts)
        self._bounds = words.bounds
        self._subwords = Subwords(words, _CHARACTER_ORDERS, bits)
        hashes = self._subwords.word_hashes
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[words.bounds[words.bounds < len(hashes)]] = 0
        bigrams = hash_to_buckets(
            prev_hashes * HASH_INCREMENT + hashes + np.uint64(1), bits
        )
        self._pairs = np.where(prev_hashes == hashes, _SAME_WORD_AGAIN, bigrams)

    def means(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean feature weight for each text."""
        total = self._subwords.sums(weights, self._bounds) + weights[_END_OF_TEXT]
        total += sum_segments(
            weights.take(self._pairs).astype(np.float64), self._bounds
        )
        return total / (self._subwords.counts(self._bounds) + np.diff(self._bounds) + 1)

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct features and their relative frequencies."""
        end_marker = np.array([_END_OF_TEXT], np.int32)
        return [
            relative_frequencies(
                np.concatenate(
                    [self._subwords.features(a, b), self._pairs[a:b], end_marker]
                )
            )
            for a, b in zip(self._bounds[:-1], self._bounds[1:])
        ]


@dataclass(frozen=True)
class QualityModel:
    """An embedding for each hashed feature, and the weights and bias of the softmax layer."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``).

        Scoring uses the full text and no other columns; null text is treated as empty. All rows
        and other columns are preserved; existing output columns are overwritten.
        """
        # Mean pooling is linear, so the output layer can be applied to the embeddings up front.
        log_odds = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        weights = docs.sparkSession.sparkContext.broadcast(log_odds)
        bits = len(log_odds).bit_length() - 1
        intercept = float(self.bias[1] - self.bias[0])

        def score_batch(texts: pa.Array) -> frames.ColumnBatch:
            scores = 0.5 + 0.5 * np.tanh(
                (_Features(texts, bits).means(weights.value) + intercept) / 2
            )
            return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

        return frames.with_text_columns(
            docs, "score double, predicted int", score_batch, _BATCH_BYTES
        )


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Null IDs and other label values are ignored. Texts are deduplicated per label, so a text with
    both labels counts once for each. With no training examples, every score is 0.5.
    """
    labels = labels.select(frames.doc_id(), col("label").cast("int")).dropna()
    labels = labels.filter(col("label").isin(*LABELS)).distinct()
    counts_by_label = dict(labels.groupBy("label").count().collect())
    negatives, positives = (
        labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(config.docs_per_label)
        for label in LABELS
    )
    examples = docs.select(frames.doc_id(), "text").join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    sample = balanced_sample(examples, config.bytes_per_label)

    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy()
    batches = (
        _Features(texts[text_slice], config.bits)
        for text_slice in frames.text_slices(texts)
    )
    embeddings, output = _train_sgd(
        [bag for batch in batches for bag in batch.bags()], targets, config
    )
    if not len(targets):
        return QualityModel(embeddings, output, np.zeros(len(LABELS)))
    # The sample is class-balanced, so use the bias to restore the original class priors.
    total_counts = np.array([counts_by_label.get(label, 0) for label in LABELS])
    sample_counts = np.bincount(targets, minlength=len(LABELS))
    return QualityModel(
        embeddings, output, np.log((total_counts + 1) / (sample_counts + 1))
    )


def _train_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy using single-example SGD with linear learning rate decay.

    Averaging thousands of features leaves each with a tiny gradient, so embedding updates are
    normalized to move a document's mean by the same amount regardless of its length. A few
    outliers could shrink the output layer until learning stalls, so it is rescaled to keep the
    label vectors at least ``_MIN_SEPARATION`` apart.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.bits, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, len(LABELS)))
    if not bags:
        return embeddings, output.astype(np.float32)
    learning_rates = _compute_learning_rates(bags, targets, len(embeddings))
    for step, example_index in enumerate(rng.integers(len(bags), size=config.steps)):
        features, weights = bags[example_index]
        feature_embeddings = embeddings.take(features, axis=0)
        hidden = weights @ feature_embeddings
        logits = hidden @ output
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[targets[example_index]] -= 1
        if abs(error[0]) < 1e-3:
            continue
        error *= config.learning_rate * (1 - step / config.steps)
        step_sizes = weights * learning_rates.take(features)
        gradient = (output @ error / (step_sizes @ weights)).astype(np.float32)
        embeddings[features] = feature_embeddings - step_sizes[:, None] * gradient
        output -= np.outer(hidden, error) / (1 + hidden @ hidden) / 10
        output *= max(1, _MIN_SEPARATION / np.linalg.norm(output[:, 1] - output[:, 0]))
    return embeddings, output.astype(np.float32)


def _compute_learning_rates(
    bags: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute per-feature learning rates, favoring rare features that correlate with the label.

    With a single global rate, the most frequent characters would dominate every update.
    """
    standardized_targets = (targets - targets.mean()) / (targets.std() or 1)
    mean_freq, mean_sqrt_freq, covariance = np.zeros((3, n_features))
    for (features, weights), target in zip(bags, standardized_targets):
        mean_freq[features] += weights / len(bags)
        mean_sqrt_freq[features] += np.sqrt(weights) / len(bags)
        covariance[features] += np.sqrt(weights) * target / len(bags)
    excess_r2 = covariance**2 / np.maximum(
        mean_freq - mean_sqrt_freq**2, 1e-12
    ) - _CHANCE / len(bags)
    return ((excess_r2.clip(0, 1) + _BASE_RATE) / (mean_freq + _RARE_SHARE)).astype(
        np.float32
    )
