"""Language identification using a nearest-centroid classifier on character n-gram TF-IDF vectors.

Each language has several centroids, fitted with spherical k-means, so that it can cover dissimilar
writing styles. Texts that are too far from their nearest centroid are rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from landsieve.llm.tasks import PerWorker, batch_function, offsets, text_or_empty
from landsieve.runtime import materialize

UNDETERMINED = "und"

# N-grams of up to LONGEST_NGRAM characters are hashed to 16-bit feature indices.
LONGEST_NGRAM, N_FEATURES = 4, 2**16
HASH_FACTOR = np.uint32(0x9E3779B1)
CHARACTERS_PER_STEP = 2**20
CLUSTERING_PASSES = 10
# Limits the size of the model, which is collected to the driver and broadcast.
MAX_CENTROIDS = 1024

VECTOR_SCHEMA = "struct<features: array<int>, weights: array<float>>"
PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean>"


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier with one ``centroids`` column per entry of ``languages``.

    Short texts have few n-grams and thus a low cosine similarity to every centroid, so the *normalized
    similarity* divides it by the maximum achievable with the same number of distinct n-grams.
    ``usual`` holds, per centroid, the median normalized similarity of its language's training sample.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    usual: np.ndarray

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, n_centroids: int = 4, sample_size: int = 1000
    ) -> LanguageModel:
        """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

        Document frequencies are computed over all remaining rows. Each language's centroids are fitted
        on at most ``sample_size`` of its distinct texts, sampled by hash.
        """
        spark = labelled_docs.sparkSession
        texts = labelled_docs.filter("lang IS NOT NULL").select(
            "lang", text_or_empty().alias("text")
        )
        texts = texts.filter(col("text").rlike(r"\p{L}"))
        idf = _compute_idf(texts)
        vectorizer = PerWorker(spark, _Vectorizer, idf)

        def vectorize(batch: pa.Array) -> pa.Array:
            arrow_type = pa.struct(
                {"features": pa.list_(pa.int32()), "weights": pa.list_(pa.float32())}
            )
            return pa.array(
                [vectorizer.get().vector(text) for text in batch.to_pylist()],
                arrow_type,
            )

        def cluster(vectors: pa.Table) -> pa.Table:
            return _fit_centroids(vectors.sort_by("lot"), n_centroids)

        # Materialize the vectors so that each task needs only one Python worker.
        sample = _sample_per_language(texts, sample_size, MAX_CENTROIDS // n_centroids)
        clusters = (
            materialize(
                sample.select(
                    "lang",
                    "lot",
                    batch_function(vectorize, VECTOR_SCHEMA)("text").alias("vector"),
                )
            )
            .groupBy("lang")
            .applyInArrow(cluster, "lang string, centroid binary, usual double")
            .toArrow()
            .sort_by([("lang", "ascending"), ("centroid", "ascending")])
        )
        centroids = np.frombuffer(
            b"".join(clusters["centroid"].to_pylist()), np.float32
        ).reshape(-1, N_FEATURES)
        return cls(
            clusters["lang"].to_pylist(),
            idf,
            centroids.T.copy(),
            clusters["usual"].to_numpy(),
        )

    def identify(self, docs: DataFrame, reject_below: float = 0.25) -> DataFrame:
        """Return each row's ``doc_id``, ``lang_pred``, full-text cosine similarity ``score``, and ``rejected`` flag.

        A text is rejected if its normalized similarity is below ``reject_below`` times the training median.
        It is still assigned the nearest language, with ties broken alphabetically. Text that is null or has
        no letters is labelled ``und`` with score 0 and rejected. An empty model labels every text ``und``
        but rejects only those that are null or have no letters. Duplicate rows are preserved.
        """
        return docs.select(
            "doc_id", self._prediction(docs, reject_below).alias("found")
        ).select("doc_id", "found.*")

    def accepted(self, docs: DataFrame, reject_below: float = 0.25) -> DataFrame:
        """Return the rows that are not rejected."""
        return docs.filter(~self._prediction(docs, reject_below)["rejected"])

    def _prediction(self, docs: DataFrame, reject_below: float) -> Column:
        classifier_args = (
            self.languages,
            self.idf,
            self.centroids,
            reject_below * self.usual,
        )
        classifier = PerWorker(docs.sparkSession, _Classifier, *classifier_args)

        def nearest_centroid(texts: pa.Array) -> pa.Array:
            arrow_type = pa.struct(
                {
                    "lang_pred": pa.string(),
                    "score": pa.float64(),
                    "rejected": pa.bool_(),
                }
            )
            return pa.array(
                list(map(classifier.get().predict, texts.to_pylist())), arrow_type
            )

        return batch_function(nearest_centroid, PREDICTION_SCHEMA)(text_or_empty())


class _Vectorizer:
    """Converts texts to sparse vectors, ignoring case and collapsing word separators to a single space."""

    OTHER, MARK, LETTER = range(3)

    def __init__(self, idf: np.ndarray | None = None) -> None:
        self._idf = idf
        self._kinds = np.full(sys.maxunicode + 1, self.OTHER, np.uint8)
        all_chars = (
            np.arange(len(self._kinds), dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        for match in regex.finditer(r"(\p{L}+)|\p{M}+", all_chars):
            self._kinds[match.start() : match.end()] = (
                self.LETTER if match[1] else self.MARK
            )

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's feature indices and their counts. Both are empty if the text has no letters."""
        if len(text) <= CHARACTERS_PER_STEP:
            return np.unique(self._features(text), return_counts=True)
        chunks = (
            text[start : start + CHARACTERS_PER_STEP]
            for start in range(0, len(text), CHARACTERS_PER_STEP)
        )
        counts = sum(
            np.bincount(self._features(chunk), minlength=N_FEATURES) for chunk in chunks
        )
        return np.flatnonzero(counts).astype(np.int32), counts[counts > 0]

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return features and L2-normalized TF-IDF weights. Square-root TF keeps repeated lines from dominating."""
        features, counts = self.counts(text)
        weights = np.sqrt(counts, dtype=np.float32) * self._idf[features]
        return features, weights / np.linalg.norm(weights)

    def _features(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        char_classes = self._kinds.take(code_points)
        if char_classes.max() < self.LETTER:
            return np.zeros(0, np.int32)
        in_word = char_classes > self.OTHER
        code_points = np.where(in_word, code_points, ord(" "))[
            in_word | np.append(True, in_word[:-1])
        ]
        hashes = [code_points * HASH_FACTOR]
        for length in range(1, LONGEST_NGRAM):
            hashes.append((hashes[-1][:-1] ^ code_points[length:]) * HASH_FACTOR)
        return (np.concatenate(hashes) >> 16).view(np.int32)


class _Classifier:
    def __init__(
        self,
        languages: list[str],
        idf: np.ndarray,
        centroids: np.ndarray,
        least: np.ndarray,
    ) -> None:
        self._languages = languages
        self._vectorizer = _Vectorizer(idf)
        self._centroids = centroids
        self._least_cosine = _cosine_upper_bounds(centroids) * least.astype(np.float32)

    def predict(self, text: str) -> tuple[str, float, bool]:
        features, weights = self._vectorizer.vector(text)
        if not len(features) or not self._languages:
            return UNDETERMINED, 0.0, not len(features)
        cosines = weights @ self._centroids.take(features, axis=0)
        nearest = cosines.argmax()
        rejected = cosines[nearest] < self._least_cosine[len(features) - 1, nearest]
        return (
            self._languages[nearest],
            min(1.0, float(cosines[nearest])),
            bool(rejected),
        )


def _cosine_upper_bounds(centroids: np.ndarray) -> np.ndarray:
    """Return a matrix whose row k is the maximum cosine similarity of a vector with k + 1 features to each centroid."""
    return np.sqrt(np.cumsum(np.sort(centroids**2, axis=0)[::-1], axis=0))


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature."""
    count_partition = partial(
        _count_features, PerWorker(texts.sparkSession, _Vectorizer)
    )
    totals = (
        texts.select("text")
        .mapInArrow(count_partition, "feature bigint, n bigint")
        .groupBy("feature")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(N_FEATURES + 1)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _count_features(
    vectorizer: PerWorker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency in a partition. One extra feature holds the document count."""
    counts = np.zeros(N_FEATURES + 1, np.int64)
    for batch in batches:
        counts[-1] += len(batch)
        for text in batch["text"]:
            counts[vectorizer.get().counts(text.as_py())[0]] += 1
    yield pa.record_batch({"feature": np.flatnonzero(counts), "n": counts[counts > 0]})


def _sample_per_language(texts: DataFrame, size: int, max_languages: int) -> DataFrame:
    """Sample 1 to ``size`` distinct texts per language, filtering out nearly all others before the shuffle."""
    hashed_texts = texts.withColumn("lot", expr("xxhash64(text) / pow(2, 64) + 0.5"))
    thresholds = materialize(
        hashed_texts.groupBy("lang").agg(
            expr(f"min(lot) + {size} / approx_count_distinct(lot) AS quota")
        )
    )
    if thresholds.count() > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    return (
        hashed_texts.join(broadcast(thresholds), "lang")
        .filter("lot <= quota")
        .distinct()
        .selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY lot) AS place")
        .filter(f"place <= {size}")
    )


def _fit_centroids(sample: pa.Table, n_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's sample, initialized from its first texts."""
    features, weights = sample["vector"].combine_chunks().flatten()
    row_offsets = np.unique(offsets(features))
    sizes, features, weights = (
        np.diff(row_offsets),
        features.values.to_numpy(),
        weights.values.to_numpy(),
    )
    assignments = np.arange(len(sizes)).clip(max=n_centroids - 1)
    for _ in range(CLUSTERING_PASSES):
        clusters, assignments = np.unique(assignments, return_inverse=True)
        flat_idx = np.repeat(assignments * N_FEATURES, sizes) + features
        centroids = (
            np.bincount(flat_idx, weights, len(clusters) * N_FEATURES)
            .reshape(-1, N_FEATURES)
            .astype(np.float32)
        )
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        cosines = np.array(
            [
                np.add.reduceat(centroid[features] * weights, row_offsets[:-1])
                for centroid in centroids
            ]
        )
        assignments = cosines.argmax(axis=0)
    normalized_similarity = (
        cosines.max(axis=0) / _cosine_upper_bounds(centroids.T)[sizes - 1, assignments]
    )
    return pa.table(
        {
            "lang": sample["lang"][: len(centroids)],
            "centroid": [centroid.tobytes() for centroid in centroids],
            "usual": np.full(
                len(centroids), np.median(normalized_similarity), np.float64
            ),
        }
    )
