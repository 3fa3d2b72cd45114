"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of the hashed character n-grams of its letters. Each language
has several centroids, fitted by spherical k-means, so that its scripts and registers need not resemble each other. A
text is assigned the language of the centroid with the highest cosine similarity, and is flagged as rejected if even
that similarity is unusually low.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import ColumnOrName
from clientela.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_lists,
    segment_sums,
    unpack_lists,
)
from clientela.llm.examples import SampleLimits, sample_examples, text_key_columns
from clientela.llm.text import (
    SparseRows,
    to_utf8_bytes,
    count_hashed_ngrams,
    apply_text_udf,
    iter_text_chunks,
)

UNDETERMINED_LANGUAGE = "und"


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for language identification.

    Vectors have ``2 ** bits`` features. Each language has up to ``centroids`` centroids, fitted on its ``sample``.
    Clusters with less than ``least_cluster_share`` of the sample are dropped, as they tend to hold mislabelled texts.
    Document frequencies and rejection thresholds are computed from all labelled texts. A language's threshold is the
    ``rejected_share`` quantile of the scores of its correctly classified texts.
    """

    bits: int = 15
    ngram_sizes: tuple[int, ...] = (1, 2, 3)
    centroids: int = 4
    iterations: int = 10
    least_cluster_share: float = 0.05
    rejected_share: float = 0.01
    sample: SampleLimits = SampleLimits(
        max_texts=1000, max_bytes=2 << 20, per_label=True
    )
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Column ``i`` of ``centroids`` belongs to ``languages[i]`` and has rejection threshold ``least_cosines[i]``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    least_cosines: np.ndarray
    ngram_sizes: np.ndarray


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a classifier on full texts labelled by ``lang``. Rows with no language or no letters are not fitted."""
    labelled = docs.select(
        F.col("lang").cast("string").alias("label"), F.col("text").cast("string")
    ).dropna()
    idf = _compute_idf(labelled, settings)
    sample = sample_examples(
        labelled.select("text"),
        labelled.select("label", *text_key_columns()),
        settings.sample,
    )
    fitted = sample.groupBy("label").applyInArrow(
        lambda texts: _fit_centroids(texts, idf, settings),
        "label string, number long, centroid binary",
    )
    fitted = fitted.toArrow().sort_by([("label", "ascending"), ("number", "ascending")])
    centroids = (
        unpack_lists(fitted["centroid"], np.float32)[0].reshape(-1, len(idf)).T.copy()
    )
    languages = np.array(fitted["label"].to_pylist(), str)
    model = LanguageModel(
        idf,
        centroids,
        languages,
        np.zeros(len(languages)),
        np.array(settings.ngram_sizes),
    )

    predictions_by_label = labelled.select(
        "label", detect_language("text", model).alias("nearest")
    ).groupBy("label")
    # Truncate cosines to three decimals to bound the size of the frequency table behind the exact percentile.
    cosine = F.when(
        F.col("nearest.language") == F.col("label"),
        F.floor(F.col("nearest.score") * 1000),
    )
    thresholds = dict(
        predictions_by_label.agg(
            F.percentile(cosine, settings.rejected_share) / 1000
        ).collect()
    )
    return replace(
        model,
        least_cosines=np.array([thresholds[language] or 0.0 for language in languages]),
    )


def detect_language(text: ColumnOrName, model: LanguageModel) -> Column:
    """Return a struct of the full text's predicted ``language``, cosine similarity ``score`` and ``rejected`` flag.

    A text that is null or has no letters is ``und`` with score 0 and is rejected, as is every text if the model has no
    languages. Ties go to the language that sorts first. Texts may be of any length. As a column expression, it needs no
    shuffle, gives duplicate rows the same result, leaves other columns unchanged and returns no rows for empty input.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        vectors = _to_normalized_tfidf(
            _count_letter_ngrams(
                texts, model.ngram_sizes.tolist(), len(model.idf).bit_length() - 1
            ),
            model.idf,
        )
        undetermined_scores = np.where(np.diff(vectors.offsets) == 0, np.inf, -np.inf)
        cosines = np.column_stack(
            [_cosine_similarities(vectors, model.centroids), undetermined_scores]
        )
        nearest = cosines.argmax(axis=1)
        scores = np.where(
            nearest < len(model.languages), cosines.max(axis=1).clip(0, 1), 0.0
        )
        languages = pa.array([*model.languages.tolist(), UNDETERMINED_LANGUAGE]).take(
            nearest
        )
        rejected = scores < np.append(model.least_cosines, np.inf)[nearest]
        return pa.StructArray.from_arrays(
            [languages, scores, rejected], ["language", "score", "rejected"]
        )

    return apply_text_udf(
        text, predict_batch, "language string, score double, rejected boolean"
    )


def _count_letter_ngrams(
    texts: ArrowColumn, ngram_sizes: tuple[int, ...], bits: int
) -> SparseRows:
    """Count each text's character n-grams after lowercasing, padding and collapsing non-letter runs to one space."""
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in to_utf8_bytes(texts)
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    offsets = lengths_to_offsets(list(map(len, padded)))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = segment_sums(is_letter, offsets) > 0
    normalized = (
        np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]
        .tobytes()
        .decode("utf-32-le")
    )
    normalized_offsets = lengths_to_offsets(segment_sums(keep_mask, offsets))
    return count_hashed_ngrams(
        [normalized[start:end] for start, end in pairwise(normalized_offsets)],
        ngram_sizes,
        bits,
    )


def _to_normalized_tfidf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    weights = (1 + np.log(counts.values.astype(np.float32))) * idf[counts.columns]
    norms = np.sqrt(segment_sums(weights * weights, counts.offsets)).astype(np.float32)
    return replace(counts, values=weights / np.repeat(norms, np.diff(counts.offsets)))


def _cosine_similarities(vectors: SparseRows, centroids: np.ndarray) -> np.ndarray:
    row_slices = (slice(start, end) for start, end in pairwise(vectors.offsets))
    return np.array(
        [
            vectors.values[row] @ centroids.take(vectors.columns[row], axis=0)
            for row in row_slices
        ]
    )


def _compute_idf(labelled: DataFrame, settings: LanguageSettings) -> np.ndarray:
    counts = labelled.select("text").mapInArrow(
        partial(_count_document_frequencies, settings), "ngram long, documents long"
    )
    counts = (
        counts.groupBy("ngram").agg(F.sum("documents").alias("documents")).toArrow()
    )
    doc_freqs = np.bincount(
        counts["ngram"].to_numpy(),
        counts["documents"].to_numpy(),
        (1 << settings.bits) + 1,
    )
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _count_document_frequencies(
    settings: LanguageSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequency per n-gram. The index after the last n-gram holds its document count."""
    doc_freqs = np.zeros((1 << settings.bits) + 1, np.int64)
    for batch in batches:
        doc_freqs[-1] += len(batch)
        for chunk in iter_text_chunks(batch["text"]):
            ngram_indices = _count_letter_ngrams(
                batch["text"][chunk], settings.ngram_sizes, settings.bits
            ).columns
            doc_freqs += np.bincount(ngram_indices, minlength=len(doc_freqs))
    yield pa.record_batch(
        {"ngram": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
    )


def _fit_centroids(
    sample: pa.Table, idf: np.ndarray, settings: LanguageSettings
) -> pa.Table:
    """Fit centroids to one language's sample using spherical k-means with random-partition initialization."""
    vectors = _to_normalized_tfidf(
        _count_letter_ngrams(
            sample.sort_by("key")["text"], settings.ngram_sizes, settings.bits
        ),
        idf,
    )
    vectors = replace(vectors, offsets=np.unique(vectors.offsets))
    row_indices = offsets_to_parent_indices(vectors.offsets)
    assignments = (
        np.random.default_rng(settings.seed).permutation(len(vectors.offsets) - 1)
        % settings.centroids
    )
    centroids = np.zeros((0, len(idf)), np.float32)
    cluster_sizes = np.zeros(0)
    for _ in range(settings.iterations if len(assignments) else 0):
        _, assignments, cluster_sizes = np.unique(
            assignments, return_inverse=True, return_counts=True
        )
        sums = np.bincount(
            assignments[row_indices] * len(idf) + vectors.columns,
            vectors.values,
            len(cluster_sizes) * len(idf),
        )
        sums = sums.reshape(len(cluster_sizes), len(idf)).astype(np.float32)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = _cosine_similarities(vectors, centroids.T.copy()).argmax(axis=1)
    centroids = centroids[
        cluster_sizes
        >= min(
            settings.least_cluster_share * len(assignments),
            cluster_sizes.max(initial=0),
        )
    ]
    centroid_ids = np.arange(len(centroids))
    packed = pack_lists(centroids.ravel(), np.arange(len(centroids) + 1) * len(idf))
    return pa.table(
        {
            "label": sample["label"].take(centroid_ids * 0),
            "number": centroid_ids,
            "centroid": packed,
        }
    )
