"""Text quality scoring using compression dictionaries trained on high- and low-quality text."""

import base64
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tillwise.execution import spread
from tillwise.frames import semi_join
from tillwise.llm.columns import text_or_empty
from tillwise.llm.words import iter_text_blocks, to_list
from tillwise.sources import files
from tillwise.tasks import make_arrow_udf
from tillwise.workspace import materialize

SAMPLE_ROWS_PER_LABEL = 1_500
MAX_SAMPLE_TEXT_BYTES = 32_768
DICTIONARY_BYTES = 65_536
COMPRESSION_LEVEL = 3
# Compress in short frames; otherwise a long text matches against itself, not the dictionary.
FRAME_BYTES = 512
# Additive smoothing, so that a byte or two cannot dominate the score of a very short text.
_SMOOTHING_BYTES = 64
_NUM_FOLDS = 2
_MODEL_FILE = "compression_classifier.json"

# Compression dictionaries for (low-quality, high-quality) text.
DictionaryPair = tuple[bytes, bytes]


@dataclass(frozen=True)
class CompressionClassifier:
    """Logistic regression on the per-byte savings of the high- over the low-quality dictionary.

    Highly repetitive text compresses well with any dictionary, leaving no difference to measure.
    A second feature therefore measures how far its compression ratio falls below ``usual_ratio``.
    """

    folds: tuple[DictionaryPair, ...]
    usual_ratio: float
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        key: str = "doc_id",
        text: str = "text",
        rows_per_label: int = SAMPLE_ROWS_PER_LABEL,
        max_text_bytes: int = MAX_SAMPLE_TEXT_BYTES,
    ) -> "CompressionClassifier":
        """Train on the documents whose ``key`` has a ``label`` of 0 or 1 in ``labels``.

        Samples the ``rows_per_label`` keys with the lowest hash per class, then drops texts that
        are empty or over ``max_text_bytes``. Samples are weighted by the class counts over all
        labelled documents. Null keys, other labels and keys with conflicting labels are ignored,
        and duplicate keys count once. If either class has fewer than two texts, the model predicts
        the prior probability of label 1.
        """
        docs = docs.select(
            col(key).alias("key"), col(text).cast("string").alias("text")
        )
        labelled = (
            labels.where(col(label).isin(0, 1))
            .groupBy(col(key).alias("key"))
            .agg(F.min(label).cast("int").alias("label"), F.max(label).alias("highest"))
            .where("label = highest")
        )
        labelled = materialize(
            semi_join(labelled.drop("highest"), "key", docs), "labelled"
        )
        counts = dict(labelled.groupBy("label").count().collect())
        sampled_keys = [
            labelled.where(col("label") == value)
            .orderBy(xxhash64("key"))
            .limit(rows_per_label)
            for value in (0, 1)
        ]
        sample = (
            docs.join(broadcast(reduce(DataFrame.union, sampled_keys)), "key")
            .where(octet_length("text").between(1, max_text_bytes))
            .groupBy("key", "label")
            .agg(F.min("text").cast("binary").alias("text"))
            .toArrow()
        )
        examples = set(zip(to_list(sample["text"]), sample["label"].to_pylist()))
        texts = [
            sorted(text for text, target in examples if target == value)
            for value in (0, 1)
        ]
        return cls.from_texts(*texts, counts=[counts.get(value, 0) for value in (0, 1)])

    @classmethod
    def from_texts(
        cls,
        negatives: Sequence[bytes],
        positives: Sequence[bytes],
        counts: Sequence[int],
    ) -> "CompressionClassifier":
        """Train dictionaries on each of two folds and fit the model on out-of-fold features."""
        if min(len(negatives), len(positives)) < _NUM_FOLDS:
            return cls(
                (), 1.0, (float(np.log((counts[1] + 1) / (counts[0] + 1))), 0.0, 0.0)
            )
        folds = list(zip(_split_folds(negatives), _split_folds(positives)))
        dictionaries = tuple(
            (_train_dictionary(neg), _train_dictionary(pos)) for neg, pos in folds
        )
        sizes = [
            _CompressionScorer([dictionary_pair]).sizes(held_out[label])
            for label in (0, 1)
            for held_out, dictionary_pair in zip(folds, reversed(dictionaries))
        ]
        sizes = np.concatenate(sizes)
        is_positive = np.arange(len(negatives) + len(positives)) >= len(negatives)
        median_ratio = float(np.median(_compression_ratios(sizes[is_positive])))
        weights = np.where(
            is_positive, counts[1] / len(positives), counts[0] / len(negatives)
        )
        coefficients = _fit_logistic(
            _build_features(sizes, median_ratio), is_positive, weights / weights.mean()
        )
        return cls(dictionaries, median_ratio, tuple(coefficients.tolist()))

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add an ``output`` column with the probability of label 1, based only on the full text.

        Null and empty texts score 0, and identical texts get the same score. All rows are kept,
        including duplicates, and an existing ``output`` column is replaced.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            scorer = _CompressionScorer(model.folds)
            for texts in iter_text_blocks(batches):
                sizes = scorer.sizes(to_list(texts))
                scores = _sigmoid(
                    (_build_features(sizes, model.usual_ratio) * model.weights).sum(
                        axis=1
                    )
                )
                yield pa.array(np.where(sizes[:, 0] > 0, scores, 0.0))

        # Marked non-deterministic only so that a filter on the score does not re-evaluate the UDF.
        score_udf = make_arrow_udf(score_batches, "double").asNondeterministic()
        return spread(docs).withColumn(output, score_udf(text_or_empty(text)))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to ``model_dir``, which must not already contain one."""
        folds = [
            [base64.b64encode(dictionary).decode() for dictionary in fold]
            for fold in self.folds
        ]
        content = {
            "folds": folds,
            "usual_ratio": self.usual_ratio,
            "weights": self.weights,
        }
        files.write_atomically(
            spark, model_dir, _MODEL_FILE, json.dumps(content).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "CompressionClassifier":
        content = json.loads(
            files.read_bytes(spark, files.join(model_dir, _MODEL_FILE))
        )
        folds = tuple(tuple(map(base64.b64decode, fold)) for fold in content["folds"])
        return cls(folds, content["usual_ratio"], tuple(content["weights"]))


class _CompressionScorer:
    """Measures the compressed size of texts with each pair of dictionaries."""

    def __init__(self, folds: Sequence[DictionaryPair]) -> None:
        self._sides = [
            [_make_compressor(fold[label]) for fold in folds] for label in (0, 1)
        ]
        self._overhead = len(_make_compressor(b"").compress(b""))

    def sizes(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's length and mean compressed sizes with label 0 and 1 dictionaries."""
        sizes = np.zeros((len(texts), 3))
        for row, text in zip(sizes, texts):
            frames = _split_frames(text)
            row[:] = len(text), *(
                self._mean_size(frames, compressors) for compressors in self._sides
            )
        return sizes

    def _mean_size(self, frames: list[bytes], compressors: list) -> float:
        sizes = [
            sum(map(len, map(compressor.compress, frames)))
            for compressor in compressors
        ]
        return sum(sizes) / len(sizes) - self._overhead * len(frames) if sizes else 0.0


def _split_frames(text: bytes) -> list[bytes]:
    count = -(-len(text) // FRAME_BYTES)
    return [
        text[len(text) * n // count : len(text) * (n + 1) // count]
        for n in range(count)
    ]


def _split_folds(texts: Sequence[bytes]) -> tuple[list[bytes], list[bytes]]:
    """Split texts into two folds, usually keeping near-duplicates together to limit leakage."""
    ordered = sorted(
        texts, key=lambda text: (crc32(max(text.split() or [b""], key=len)), text)
    )
    return ordered[: len(ordered) // 2], ordered[len(ordered) // 2 :]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    frames = [frame for text in texts for frame in _split_frames(text)]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, frames, k=64, d=6, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Training fails with too few frames, so fall back to a raw content dictionary.
        return b"\n".join(texts)[-DICTIONARY_BYTES:]
    return dictionary.as_bytes()


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )


def _compression_ratios(sizes: np.ndarray) -> np.ndarray:
    return (sizes[:, 1:].min(axis=1) + _SMOOTHING_BYTES) / (
        sizes[:, 0] + _SMOOTHING_BYTES
    )


def _build_features(sizes: np.ndarray, median_ratio: float) -> np.ndarray:
    """Build features: intercept, percent savings (arcsinh-scaled for long tails) and repetition."""
    length, negative_size, positive_size = sizes.T
    savings = np.arcsinh(
        100 * (negative_size - positive_size) / (length + _SMOOTHING_BYTES)
    )
    repetition = np.maximum(np.log(median_ratio / _compression_ratios(sizes)), 0.0)
    return np.column_stack([np.ones(len(sizes)), savings, repetition])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression using Newton's method.

    A small ridge penalty keeps the coefficients finite on linearly separable data.
    """
    coefficients = np.zeros(features.shape[1])
    ridge = 0.05 * np.eye(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - targets)) + ridge @ coefficients
        hessian = (features.T * weights * probs * (1 - probs)) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients
