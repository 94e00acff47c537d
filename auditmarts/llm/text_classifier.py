"""Logistic regression document classifier using text statistics and a bag of words over the training vocabulary."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditmarts.llm import arrays
from auditmarts.llm.runtime import make_arrow_udf, prepare_session, sanitise_text
from auditmarts.llm.words import between, hash_normalised_words

# Likelihood-ratio test threshold: a word independent of the label exceeds it with probability of about 1e-6.
_MIN_STATISTIC = 24.0
_PENALTY, _NEWTON_STEPS = 0.1, 25
# Words outnumber texts, so non-significant words are heavily regularised to avoid overfitting label noise.
_WEAK_FEATURE_PENALTY = 100.0
_NUM_TEXT_STAT_FEATURES = 15
_CHUNK_WORDS = 1 << 15


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model with one ``weights`` column and one positive label rate in ``priors`` per target.

    Text statistic weights come first, then one weight per entry in ``words``. Both arrays are broadcast.
    """

    targets: tuple[str, ...]
    priors: tuple[float, ...]
    words: Broadcast
    weights: Broadcast

    def log_odds(self, text: Column) -> Column:
        """Return a struct column with the log odds of each target."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _Features.of(_extract_features(texts), self.words.value)
            return arrays.struct_column(
                **dict(zip(self.targets, map(features.times, self.weights.value.T)))
            )

        return make_arrow_udf(
            score_batch, ", ".join(f"{target} double" for target in self.targets)
        )(sanitise_text(text))


def fit_text_classifier(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    sample_size: int = 20_000,
) -> TextClassifier:
    """Fit a classifier to the binary ``targets`` columns of ``labels``, using at most ``sample_size`` documents.

    Null labels are ignored. Identical texts are deduplicated and their labels averaged. A target with no labels
    gets zero log odds for every text.
    """
    label_means = [
        F.avg(F.col(target).cast("double")).alias(target) for target in targets
    ]
    doc_labels = (
        labels.select("doc_id", *targets)
        .dropna("all", subset=list(targets))
        .groupBy("doc_id")
        .agg(*label_means)
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    texts = docs.select("doc_id", sanitise_text(F.col("text")).alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sc = prepare_session(docs.sparkSession).sparkContext
    sample = (
        texts.groupBy("text")
        .agg(*label_means)
        .repartition(sc.defaultParallelism, "text")
    )
    features_udf = make_arrow_udf(
        _extract_features, "make_up array<float>, words array<long>"
    )
    examples = sample.select(
        features_udf("text").alias("described"),
        F.xxhash64("text").alias("order"),
        *targets,
    ).toArrow()
    examples = examples.sort_by("order")
    raw_features = examples["described"].combine_chunks()
    vocabulary = pc.unique(raw_features.field("words").flatten()).to_numpy()
    features = _Features.of(raw_features, vocabulary)
    priors, weights = zip(
        *(_fit_target(features, examples[target].to_numpy()) for target in targets)
    )
    return TextClassifier(
        tuple(targets),
        priors,
        sc.broadcast(vocabulary),
        sc.broadcast(np.column_stack(weights)),
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    """Extract each text's distinct word hashes (``words``) and text statistics (``make_up``).

    The statistics are an intercept, length features, character class ratios and the repeated word ratio.
    """
    (content, bounds), (words, word_bounds) = arrays.flatten_bytes(
        texts
    ), hash_normalised_words(texts)
    byte_counts = np.diff(bounds)
    word_counts = np.diff(word_bounds)
    rows = arrays.rows_of(word_bounds)
    is_upper = between(content, "A", "Z")
    is_digit = between(content, "0", "9")
    is_space = content <= ord(" ")
    is_punctuation = (content == ord(".")) | (content == ord(","))
    is_symbol = (content < 0x80) & ~(
        between(content, "a", "z") | is_upper | is_digit | is_space | is_punctuation
    )
    char_masks = is_upper, is_digit, is_punctuation, is_symbol, content == ord("\n")
    ratios = [
        np.diff(np.searchsorted(np.flatnonzero(mask), bounds))
        / np.maximum(byte_counts, 1)
        for mask in char_masks
    ]
    encoded = pc.dictionary_encode(words.view(np.int64))
    row_word_keys = arrays.sorted_distinct(rows << 32 | encoded.indices.to_numpy())
    distinct_counts = np.bincount(row_word_keys >> 32, minlength=len(texts))
    ratios.append(1 - distinct_counts / np.maximum(word_counts, 1))
    log_lengths = np.log1p(word_counts), np.log1p(
        byte_counts / np.maximum(word_counts, 1)
    )
    text_stats = np.column_stack(
        [np.ones(len(texts)), *log_lengths, *ratios, *np.sqrt(ratios)]
    ).astype(np.float32)
    return arrays.struct_column(
        make_up=arrays.list_column(
            text_stats.ravel(), np.arange(len(texts) + 1) * _NUM_TEXT_STAT_FEATURES
        ),
        words=arrays.list_column(
            encoded.dictionary.take(row_word_keys & 0xFFFFFFFF),
            arrays.lengths_to_bounds(distinct_counts),
        ),
    )


@dataclass(frozen=True)
class _Features:
    """Feature matrix with one row per text: dense statistics (``make_up``), then ``width`` sparse word indicators."""

    make_up: np.ndarray
    columns: np.ndarray
    bounds: np.ndarray
    width: int

    @classmethod
    def of(cls, raw_features: pa.Array, vocabulary: np.ndarray) -> "_Features":
        text_stats = (
            raw_features.field("make_up")
            .flatten()
            .to_numpy()
            .reshape(-1, _NUM_TEXT_STAT_FEATURES)
        )
        words, bounds = arrays.flatten_values(raw_features.field("words"))
        word_indices = pc.index_in(words, pa.array(vocabulary)).fill_null(-1).to_numpy()
        bounds = bounds - np.searchsorted(np.flatnonzero(word_indices < 0), bounds)
        return cls(
            text_stats.astype(np.float64),
            word_indices[word_indices >= 0].astype(np.intp),
            bounds,
            len(vocabulary),
        )

    @cached_property
    def chunks(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Non-empty sparse rows as ``(rows, columns, bounds)`` chunks sized to fit the CPU cache."""
        rows = np.flatnonzero(np.diff(self.bounds))
        bounds = np.append(self.bounds[rows], len(self.columns))
        return [
            (
                rows[start:end],
                self.columns[bounds[start] : bounds[end]],
                bounds[start : end + 1] - bounds[start],
            )
            for start, end in pairwise(arrays.run_bounds(bounds[:-1] // _CHUNK_WORDS))
        ]

    def times(self, weights: np.ndarray) -> np.ndarray:
        product = self.make_up @ weights[:_NUM_TEXT_STAT_FEATURES]
        for rows, columns, bounds in self.chunks:
            product[rows] += np.add.reduceat(
                weights[_NUM_TEXT_STAT_FEATURES:].take(columns), bounds[:-1]
            )
        return product

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.concatenate([row_weights @ self.make_up, self.word_sums(row_weights)])

    def word_sums(self, row_weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.width)
        for rows, columns, bounds in self.chunks:
            np.add.at(sums, columns, np.repeat(row_weights[rows], np.diff(bounds)))
        return sums


def _fit_target(features: _Features, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit one target and return its smoothed positive label rate and feature weights.

    A word is significant, and gets the lower penalty, if the positive count among texts containing it differs
    significantly from the previous fit's prediction. The overall positive rate is a poor baseline because one large
    cluster of similar texts can skew it.
    """
    label_mask = (~np.isnan(labels)).astype(np.float64)
    labels = np.nan_to_num(labels)
    prior = float((labels.sum() + 1) / (label_mask.sum() + 2))
    doc_counts = features.word_sums(label_mask)
    positive_counts = features.word_sums(labels)

    def deviates_significantly(expected_counts: np.ndarray) -> np.ndarray:
        cells = np.maximum(
            [
                (positive_counts, expected_counts),
                (doc_counts - positive_counts, doc_counts - expected_counts),
            ],
            1e-9,
        )
        return (
            2
            * sum(
                observed * np.log(observed / expected) for observed, expected in cells
            )
            >= _MIN_STATISTIC
        )

    is_significant = np.zeros(features.width, bool)
    weights = np.zeros(_NUM_TEXT_STAT_FEATURES + features.width)
    while True:
        has_low_penalty = np.pad(
            is_significant, (_NUM_TEXT_STAT_FEATURES, 0), constant_values=True
        )
        weights = _fit_logistic(
            features,
            labels,
            label_mask,
            np.where(has_low_penalty, _PENALTY, _WEAK_FEATURE_PENALTY),
            weights,
        )
        newly_significant = (
            deviates_significantly(
                features.word_sums(label_mask * _sigmoid(features.times(weights)))
            )
            & ~is_significant
        )
        if not newly_significant.any():
            return prior, weights
        is_significant |= newly_significant


def _fit_logistic(
    features: _Features,
    labels: np.ndarray,
    label_mask: np.ndarray,
    penalties: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Optimise ``weights`` on the labelled rows using Newton's method with per-feature L2 penalties."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            np.sum(label_mask * np.logaddexp(0, logits) - labels * logits)
            + np.sum(penalties * weights**2) / 2
        )

    for _ in range(_NEWTON_STEPS):
        probabilities = label_mask * _sigmoid(features.times(weights))
        gradient = features.column_sums(probabilities - labels) + penalties * weights
        step = _newton_step(
            features, probabilities * (1 - probabilities), penalties, gradient
        )
        if np.abs(step).max() < 1e-4:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _newton_step(
    features: _Features,
    variances: np.ndarray,
    penalties: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve for the Newton step using conjugate gradients, as the Hessian is too large to materialise.

    The preconditioner uses the exact Hessian block for the text statistics and the diagonal for the word features.
    """
    hessian_block = features.make_up.T * variances @ features.make_up + np.diag(
        penalties[:_NUM_TEXT_STAT_FEATURES]
    )
    inverse = np.linalg.inv(hessian_block)
    diagonal = features.word_sums(variances) + penalties[_NUM_TEXT_STAT_FEATURES:]

    def precondition(vector: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                inverse @ vector[:_NUM_TEXT_STAT_FEATURES],
                vector[_NUM_TEXT_STAT_FEATURES:] / diagonal,
            ]
        )

    step = np.zeros(len(gradient))
    residual = gradient
    direction = precondition(gradient)
    error = initial_error = np.sum(residual * direction)
    while error > initial_error / 100:
        hessian_product = (
            features.column_sums(variances * features.times(direction))
            + penalties * direction
        )
        step_size = error / np.sum(direction * hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        preconditioned = precondition(residual)
        previous_error = error
        error = np.sum(residual * preconditioned)
        direction = preconditioned + error / previous_error * direction
    return step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
