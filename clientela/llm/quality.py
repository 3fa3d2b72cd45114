"""A quality classifier over averaged subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), with the character n-grams of
Bojanowski et al. (2017). Words, word bigrams and character n-grams are hashed to rows of an embedding table. A text is
represented by the mean of its embeddings, which a softmax layer maps to label probabilities. Tokenization splits on
whitespace only and preserves case, because all-caps text and stray symbols are quality signals.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import ColumnOrName
from clientela.llm.arrays import (
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from clientela.llm.examples import SampleLimits, sample_examples, text_key_columns
from clientela.llm.text import (
    WHITESPACE,
    Texts,
    count_hashed_ngrams,
    apply_text_udf,
    iter_text_chunks,
)

_TRAINING_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for a ``2 ** bits`` by ``dimensions`` embedding table, fitted on a ``sample`` of labelled texts.

    Training runs for ``epochs`` epochs, or more if needed to reach ``least_steps`` steps. The learning rates decay
    linearly to zero. The embedding rate is higher because each row contributes only a small fraction of a text's mean.
    """

    bits: int = 18
    dimensions: int = 8
    ngram_sizes: tuple[int, ...] = (2, 3, 4)
    epochs: int = 3
    least_steps: int = 6000
    embedding_rate: float = 20.0
    output_rate: float = 0.05
    sample: SampleLimits = SampleLimits(max_texts=10_000, max_bytes=16 << 20)
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """The embedding table, and the weights and biases of the softmax over the labels 0 and 1."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    ngram_sizes: np.ndarray


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a model by stochastic gradient descent to the documents whose ``quality`` in ``labels`` is 0 or 1.

    ``settings.sample`` limits the data collected to the driver. Other labels, null ids and texts without words are
    ignored, and duplicate texts count once per distinct label. With no examples, any text with words scores 0.5.
    """
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    candidates = docs.select("doc_id", *text_key_columns()).join(valid_labels, "doc_id")
    examples = _build_examples(
        sample_examples(docs, candidates, settings.sample).toArrow(), settings
    )
    pa.default_memory_pool().release_unused()
    return _fit_sgd(examples, settings)


def quality_score(text: ColumnOrName, model: QualityModel) -> Column:
    """Return the probability that the full, untruncated text has label 1. Null, empty or blank texts score 0.

    This is a column expression, so it needs no shuffle, scores duplicate rows identically and affects no other column.
    """
    # Averaging and the output layer are both linear, so tasks need only each row's logits, not its embedding.
    logits = model.embeddings @ model.weights
    biases = model.biases
    ngram_sizes = model.ngram_sizes.tolist()

    def score_batch(texts: pa.Array) -> pa.Array:
        features = _Features(texts, ngram_sizes, len(logits).bit_length() - 1)
        probabilities = _softmax(features.means(logits) + biases)[:, 1]
        return pa.array(
            np.where(np.diff(features.words.offsets) > 0, probabilities, 0.0)
        )

    return apply_text_udf(text, score_batch, "double")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``. Each row is scored independently.

    All columns are preserved, regardless of their names. Empty input gives an empty result.
    """
    return docs.filter(quality_score("text", model) >= threshold)


class _FeatureBag(NamedTuple):
    """A text's sorted feature ids, delta-encoded as ``gaps``, and their ``counts``; about three bytes per feature."""

    gaps: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, feature_ids: np.ndarray, counts: np.ndarray) -> Self:
        columns = np.diff(feature_ids, prepend=0), counts
        return cls(
            *(
                values.astype(np.min_scalar_type(int(values.max(initial=0))))
                for values in columns
            )
        )

    def rows_and_shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature ids (embedding table rows) and the weight of each in the text's mean."""
        return np.cumsum(self.gaps, dtype=np.intp), (
            self.counts / self.counts.sum()
        ).astype(np.float32)


class _Features:
    """Hashed features for a batch of texts: a unigram, a bigram and the character n-grams of each token."""

    def __init__(
        self, column: pa.Array, ngram_sizes: tuple[int, ...], bits: int
    ) -> None:
        texts = Texts.of(column)
        self.words = texts.runs(~texts.mask(WHITESPACE))
        padded_vocab = [
            f"<{word.decode(errors='replace')}>" for word in self.words.spellings()
        ]
        self.subwords = count_hashed_ngrams(padded_vocab, ngram_sizes, bits)

        hashes = self.words.hashes()
        prev_hashes = np.roll(hashes, 1) * (
            np.diff(offsets_to_parent_indices(self.words.offsets), prepend=-1) == 0
        )
        # All bigrams of a repeated word map to one feature, so repetition is detected even for unseen words.
        bigram_hashes = mix64(mix64(prev_hashes) + hashes) * (prev_hashes != hashes)
        self.word_rows = (
            np.column_stack([hashes, bigram_hashes]) >> (64 - bits)
        ).astype(np.int64)

    def means(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool the rows of ``table`` over each text's features."""
        subwords, words = self.subwords, self.words
        subword_sums = segment_sums(
            table.take(subwords.columns, axis=0) * subwords.values[:, None],
            subwords.offsets,
        )
        token_sums = subword_sums.take(words.codes, axis=0) + sum(
            table.take(ids, axis=0) for ids in self.word_rows.T
        )
        features_per_token = (
            segment_sums(subwords.values, subwords.offsets)[words.codes]
            + self.word_rows.shape[1]
        )
        return (
            segment_sums(token_sums, words.offsets)
            / np.maximum(segment_sums(features_per_token, words.offsets), 1)[:, None]
        )

    def bags(self) -> Iterator[_FeatureBag]:
        """Yield each text's distinct feature ids and their counts."""
        subwords = self.subwords
        lengths = np.diff(subwords.offsets)
        for start, end in pairwise(self.words.offsets):
            codes, word_counts = np.unique(
                self.words.codes[start:end], return_counts=True
            )
            subword_idx = concat_ranges(subwords.offsets[codes], lengths[codes])
            word_features = self.word_rows[start:end].ravel()
            feature_ids, inverse = np.unique(
                np.concatenate([subwords.columns[subword_idx], word_features]),
                return_inverse=True,
            )
            counts = np.append(
                subwords.values[subword_idx] * np.repeat(word_counts, lengths[codes]),
                np.ones(len(word_features)),
            )
            yield _FeatureBag.of(feature_ids, np.bincount(inverse, counts))


def _build_examples(
    sample: pa.Table, settings: QualitySettings
) -> list[tuple[_FeatureBag, int]]:
    """Return the feature bag and label of each text that has words, sorted so that input order does not matter."""
    sample = sample.sort_by([("key", "ascending"), ("label", "ascending")])
    chunks = (
        sample["text"][chunk]
        for chunk in iter_text_chunks(sample["text"], _TRAINING_CHUNK_BYTES)
    )
    bags = (
        bag
        for texts in chunks
        for bag in _Features(texts, settings.ngram_sizes, settings.bits).bags()
    )
    return [
        (bag, label)
        for bag, label in zip(bags, sample["label"].to_pylist(), strict=True)
        if len(bag.counts)
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_sgd(
    examples: list[tuple[_FeatureBag, int]], settings: QualitySettings
) -> QualityModel:
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bits, settings.dimensions), np.float32)
    weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, 2)
    ).astype(np.float32)
    biases = np.zeros(2, np.float32)
    epochs = max(settings.epochs, -(-settings.least_steps // max(len(examples), 1)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, example_idx in enumerate(order):
        bag, label = examples[example_idx]
        feature_ids, feature_weights = bag.rows_and_shares()
        vectors = embeddings.take(feature_ids, axis=0)
        mean = feature_weights @ vectors
        gradient = _softmax(mean @ weights + biases)
        gradient[label] -= 1
        gradient *= 1 - step / len(order)
        embeddings[feature_ids] = vectors - np.outer(
            feature_weights, settings.embedding_rate * (weights @ gradient)
        )
        weights -= settings.output_rate * np.outer(mean, gradient)
        biases -= settings.output_rate * gradient
    return QualityModel(embeddings, weights, biases, np.array(settings.ngram_sizes))
