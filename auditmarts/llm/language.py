"""Language identification with error-correcting output codes.

Each language is assigned a codeword of +1/-1 bits. For each bit, a logistic classifier over hashed byte n-grams is
trained to separate one subset of languages from the rest. Decoding picks the language whose codeword has the lowest
loss against the classifier outputs, weighting each bit by its reliability for that language. This tolerates a few
bit errors, and a text with similar losses for several codewords is flagged as ambiguous.
"""

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditmarts.llm.arrays import sliding_view, struct_column
from auditmarts.llm.runtime import (
    Batches,
    Workspace,
    make_arrow_udf,
    merge_arrays,
    prepare_session,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_FEATURE_BITS = 14
_FEATURES = 1 << _FEATURE_BITS
# Shifted left by 24, 16, 8 and 0 bits, an odd multiplier hashes the first one to four bytes of a 32-bit word.
_GRAM_MULTIPLIERS = np.uint32(0x9E3779B1) << np.array([[24], [16], [8], [0]], np.uint32)
_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_BLOCK_BYTES = 1 << 16
_TEXTS_PER_TASK = 1000
_PHRASES_PER_TEXT, _PHRASE_WORDS = 4, 5
_EPOCHS, _LEARNING_RATE = 2, 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters: ``codewords`` and ``reliability`` are (languages, bits); ``weights`` is (features, bits)."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds of each bit classifier for each text."""
        logits = np.zeros((len(texts), self.codewords.shape[1]))
        for row, text in enumerate(texts.to_pylist()):
            if text:
                features, values = _extract_ngram_features(text)
                logits[row] = values @ self.weights.take(features, axis=0)
        return logits

    def losses(self, logits: np.ndarray) -> np.ndarray:
        """Return the weighted mean logistic loss of each row of ``logits`` against each codeword."""
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        return sum(
            np.logaddexp(0, -bit * logits) @ (bit_weights * (self.codewords == bit)).T
            for bit in (1, -1)
        )


def fit_language_model(
    labelled_df: DataFrame, texts_per_language: int = 1000
) -> LanguageModel:
    """Train on at most ``texts_per_language`` full texts per ``lang``, sampled by text hash.

    Rows with a null ``lang``, or whose ``text`` is null or has no letters, are ignored, and the rest are deduplicated.
    If no valid rows remain, the model has no languages.
    """
    valid_df = labelled_df.select(
        F.col("lang").cast("string"), _text_with_letters().alias("text")
    ).dropna()
    with Workspace(labelled_df.sparkSession, "language") as workspace:
        sample = workspace.table(_sample_texts(valid_df, texts_per_language, workspace))
        counts = dict(sample.groupBy("lang").count().collect())
        languages = tuple(sorted(counts))
        codewords = make_codewords(len(languages))
        weights = np.zeros((_FEATURES, codewords.shape[1]))
        model = LanguageModel(languages, codewords, weights, np.ones(codewords.shape))
        if len(languages) < 2:
            return model
        num_tasks = math.ceil(sum(counts.values()) / _TEXTS_PER_TASK)
        train_df = sample.repartitionById(
            num_tasks, F.col("draw") % num_tasks
        ).sortWithinPartitions("key", "lang")
        weights = (
            merge_arrays(
                train_df, partial(_train_bit_classifiers, languages, codewords), weights
            )
            / num_tasks
        )
        model = replace(model, weights=weights.astype(np.float32))
        return replace(
            model,
            reliability=merge_arrays(
                sample, partial(_count_correct_bits, model), model.reliability
            ),
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag, based only on the full ``text``.

    A text is ambiguous if the second-best language's loss is within ``min_margin`` of the best; ties are broken
    alphabetically. A text that is null or has no letters is ``und`` with score 0 and not ambiguous, as is every text
    if the model has no languages. Existing columns with these three names are replaced; all others pass through.
    """
    broadcast_model = prepare_session(docs.sparkSession).sparkContext.broadcast(model)
    result_type = "lang_pred string, score double, ambiguous boolean"
    decode_udf = make_arrow_udf(
        lambda texts: _decode(broadcast_model.value, min_margin, texts), result_type
    )
    return with_struct_fields(docs, decode_udf(_text_with_letters()))


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.2
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose language is neither undetermined nor ambiguous."""
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model, min_margin
    )
    return predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")
    ).select("row.*")


def make_codewords(languages: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages; for more, pick the best-separated of 100 random codes."""
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 6:
        return 1.0 - 2 * (
            np.arange(1, 2 ** (languages - 1)) >> np.arange(languages)[:, None] & 1
        )
    balanced_code = np.tile(
        1.0 - 2 * (np.arange(languages)[:, None] % 2),
        math.ceil(10 * math.log2(languages)),
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(languages, 1)].max(),
    )


def _text_with_letters() -> Column:
    text = F.col("text").cast("string")
    return F.when(text.rlike(r"\p{L}"), F.make_valid_utf8(text))


def _sample_texts(df: DataFrame, size: int, workspace: Workspace) -> DataFrame:
    """Sample up to ``size`` distinct texts per language, ranking hashes first so only sampled texts are shuffled."""
    keyed = df.withColumn("key", F.xxhash64("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    keys = workspace.table(
        keyed.select("lang", "key")
        .distinct()
        .withColumn("draw", rank)
        .where(F.col("draw") <= size)
    )
    if keys.where("draw = 1").count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return keyed.join(F.broadcast(keys), ["lang", "key"]).dropDuplicates(
        ["lang", "key"]
    )


def _extract_ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed 1- to 4-gram indices and the square roots of their relative frequencies (a unit vector)."""
    content = b" " + text.lower().encode().translate(_NON_LETTERS_TO_SPACE) + b"   "
    ngrams = sliding_view(np.frombuffer(content, np.uint8), "<u4")
    counts = 0
    for start in range(0, len(ngrams), _BLOCK_BYTES):
        hashes = ngrams[
            start : start + _BLOCK_BYTES
        ].copy() * _GRAM_MULTIPLIERS >> np.uint32(32 - _FEATURE_BITS)
        counts = counts + np.bincount(hashes.ravel(), minlength=_FEATURES)
    features = np.flatnonzero(counts > 0)
    return features, np.sqrt(
        counts[features] / (len(_GRAM_MULTIPLIERS) * len(ngrams)), dtype=np.float32
    )


def _train_bit_classifiers(
    languages: tuple[str, ...], codewords: np.ndarray, batches: Batches
) -> np.ndarray:
    """Train all bit classifiers with AdaGrad on full texts, augmented with random phrases to simulate short texts."""
    rng, examples = np.random.default_rng(0), []
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        words, bits = row["text"].split(), codewords[languages.index(row["lang"])] > 0
        spans = rng.integers(
            [0, 1], [len(words), _PHRASE_WORDS + 1], (_PHRASES_PER_TEXT, 2)
        )
        texts = [
            row["text"],
            *(" ".join(words[start : start + length]) for start, length in spans),
        ]
        examples += [(*_extract_ngram_features(text), bits) for text in texts]
    weights = np.zeros((_FEATURES, codewords.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-3)
    for index in chain.from_iterable(
        rng.permutation(len(examples)) for _ in range(_EPOCHS)
    ):
        features, values, bits = examples[index]
        gradient = np.outer(
            values, (1 + np.tanh(values @ weights[features] / 2)) / 2 - bits
        )
        squared_grad_sum[features] += gradient**2
        weights[features] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[features])
        )
    return weights


def _count_correct_bits(model: LanguageModel, batches: Batches) -> np.ndarray:
    correct_counts = np.zeros(model.codewords.shape)
    for batch in batches:
        labels = [
            model.languages.index(language) for language in batch["lang"].to_pylist()
        ]
        np.add.at(
            correct_counts,
            labels,
            model.outputs(batch["text"]) * model.codewords[labels] > 0,
        )
    return correct_counts


def _decode(model: LanguageModel, min_margin: float, texts: pa.Array) -> pa.Array:
    predictions = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    ambiguous = np.zeros(len(texts), bool)
    if model.languages:
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        losses = model.losses(model.outputs(texts.drop_null()))
        margins = losses - losses.min(axis=1, keepdims=True)
        predictions[is_valid] = losses.argmin(axis=1)
        # Codewords differ in about half their bits, so twice the loss margin is the log odds between two languages.
        scores[is_valid] = 1 / np.exp(-2 * margins).sum(axis=1)
        ambiguous[is_valid] = (margins <= min_margin).sum(axis=1) > 1
    names = pa.array([*model.languages, UNDETERMINED])
    return struct_column(
        lang_pred=names.take(predictions), score=scores, ambiguous=ambiguous
    )
