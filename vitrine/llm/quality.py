"""Which documents are worth training on: counted rules first, then a model of labelled quality.

The model is a logistic regression on hashed n-grams of words and characters.
A text's value is the sum, over the kinds of n-gram, of the average weight of
its n-grams of that kind, so it doesn't depend on the text's length. A second
regression on texts that the first has not seen turns the value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.word_hashes import Words, gram_hashes, mix, split_words, text_chunks

LABELLED_TEXTS = 6000
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_QUALITY = 0.5
REPEATED_WINDOW = 3
BUCKET_BITS = 16
WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (1, 2, 3)
FEATURE_BYTES = 1 << 18
# Averages are small numbers; this brings them to a size that the penalty on weights suits.
_SCALE = 30.0
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_BLANKS = b" \t\n\v\f\r"


@dataclass
class QualityModel:
    """A weight per bucket of n-grams, and the value of a text without any."""

    weights: np.ndarray
    offset: float


def _grams(data: np.ndarray, offsets: np.ndarray, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram, its occurrences' buckets and documents, in the documents' order."""
    shift = np.uint64(64 - BUCKET_BITS)
    for width in WORD_GRAMS:
        hashes, first = gram_hashes(words, width)
        yield mix(hashes + np.uint64(width)) >> shift, words.docs[first]
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    ends = np.cumsum((data & 0xC0) != 0x80)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(np.append(0, ends)[offsets]))
    for width in CHARACTER_GRAMS:
        count = len(codes) - width + 1
        if count > 0:
            total = np.full(count, width, dtype=np.uint64)
            for k in range(width):
                total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + count]
            inside = owner[:count] == owner[width - 1:]
            yield (total[inside] * np.uint64(0xD6E8FEB86659FD93)) >> shift, owner[:count][inside]


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's buckets in ascending order, with their parts of its n-grams."""
    documents = len(offsets) - 1
    keys, shares = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
    for buckets, docs in _grams(data, offsets, split_words(data, offsets)):
        found, counts = np.unique((docs.astype(np.int64) << BUCKET_BITS) + buckets.astype(np.int64), return_counts=True)
        keys.append(found)
        shares.append(_SCALE * counts / np.bincount(docs, minlength=documents)[found >> BUCKET_BITS])
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    shares = np.bincount(place, np.concatenate(shares), minlength=len(found))
    edges = np.searchsorted(found, np.arange(documents + 1) << BUCKET_BITS)
    for first, last in zip(edges[:-1], edges[1:]):
        yield found[first:last] & ((1 << BUCKET_BITS) - 1), shares[first:last]


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(2), FEATURE_BYTES):
            found, here = list(_features(data, offsets)), batch.slice(first, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays(
                [here.column(0), here.column(1), pa.array([b for b, _ in found], pa.list_(pa.int32())),
                 pa.array([s for _, s in found], pa.list_(pa.float64()))], names=["calibrates", "label", "buckets", "shares"])


@F.udf(VectorUDT())
def _vector(buckets, shares):
    return SparseVector(1 << BUCKET_BITS, buckets, shares)


def train_quality(docs: DataFrame, labels: DataFrame, most: int = LABELLED_TEXTS) -> QualityModel | None:
    """Fit on at most ``most`` labelled texts, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good texts and 0 for poor ones. Rows with a NULL in either are
    left out, and an id labelled both ways counts as poor. One text in five only calibrates. Without texts of both
    kinds in both parts there is no model.
    """
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min("quality").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(
        (F.pmod(F.xxhash64("doc_id", F.lit("calibrates")), F.lit(5)) == 0).alias("calibrates"), "label",
        F.coalesce("text", F.lit("")).alias("text"))
    featured = (chosen.mapInArrow(_featured, "calibrates boolean, label double, buckets array<int>, shares array<double>")
                .select("calibrates", "label", _vector("buckets", "shares").alias("features")).persist())
    try:
        kinds = {tuple(r) for r in featured.select("calibrates", "label").distinct().collect()}
        if len(kinds) < 4:
            return None
        regression = LogisticRegression(regParam=1e-4, standardization=False, maxIter=30)
        fitted = regression.fit(featured.where("not calibrates").select("label", "features"))
        value = F.udf(lambda v: SparseVector(1, [0], [float(v[1])]), VectorUDT())
        values = fitted.transform(featured.where("calibrates")).select("label", value("rawPrediction").alias("features"))
        curve = LogisticRegression(regParam=1e-3, standardization=False).fit(values)
    finally:
        featured.unpersist()
    slope = float(curve.coefficients[0])
    return QualityModel((slope * _SCALE * fitted.coefficients.toArray()).astype(np.float32),
                        slope * fitted.intercept + curve.intercept)


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(marks))[offsets])


def _repeated_words(words: Words, documents: int) -> np.ndarray:
    """Words of each document within a window of three that occurs in it more than once."""
    grams, first = gram_hashes(words, REPEATED_WINDOW)
    grams = grams ^ mix(words.docs[first].astype(np.uint64) + np.uint64(1))
    order = np.sort(grams)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    covered = np.zeros(len(words.docs), dtype=bool)
    if len(twice):
        again = first[twice[np.minimum(np.searchsorted(twice, grams), len(twice) - 1)] == grams]
        for k in range(REPEATED_WINDOW):
            covered[again + k] = True
    return np.bincount(words.docs[covered], minlength=documents)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def _measure(texts: pa.Array, model: QualityModel | None) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines, repeated words and quality of every text."""
    parts = []
    for _, data, offsets in text_chunks(texts):
        documents = len(offsets) - 1
        words = split_words(data, offsets)
        blank = np.isin(data, np.frombuffer(_BLANKS, dtype=np.uint8))
        value = np.zeros(documents)
        if model:
            value += model.offset
            for buckets, docs in _grams(data, offsets, words):
                value += (np.bincount(docs, model.weights[buckets.astype(np.int64)], minlength=documents)
                          / np.maximum(1, np.bincount(docs, minlength=documents)))
        text = data.tobytes()
        parts.append([np.bincount(words.docs, minlength=documents), _per_text(~blank & ((data & 0xC0) != 0x80), offsets),
                      _per_text(_SYMBOLS[data], offsets),
                      np.array([_repeated_lines(text[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]),
                      _repeated_words(words, documents),
                      1 / (1 + np.exp(-np.clip(value, -500, 500))) if model else np.ones(documents)])
    return [np.concatenate(column) for column in zip(*parts)] if parts else [np.zeros(0)] * 6


def rate_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, the counts of every whole text, its ``quality``, and what follows from the thresholds.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of their words in repeated windows.
    ``kept`` needs the model's probability of being good to reach a half as well; without a model, the counts alone
    decide. NULL texts are rated like empty ones, every row is rated by itself, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *found, quality = _measure(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c.astype(np.int64)) for c in found), pa.array(quality.astype(float))],
                names=["doc_id", *counts, "quality"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rated = docs.select("doc_id", "text").mapInArrow(
        rate, f"doc_id {id_type}, {', '.join(f'{c} long' for c in counts)}, quality double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return rated.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= LEAST_QUALITY))
