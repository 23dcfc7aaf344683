"""Text-quality classifier with learned subword embeddings.

Words and their character n-grams are hashed into a fixed table of vectors. A
text is the mean of its vectors; a softmax layer turns it into class
probabilities. Vectors and layer are trained together by stochastic gradient
descent in numpy on a bounded sample of labelled texts. As the score depends on
a text only through a mean, each table row is reduced to one number before all
documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.word_hashes import byte_ranges, slices, span_hashes, text_bytes, word_spans

TABLE_BITS = 18
NGRAMS = (3, 5)
#: Labelled texts that the model learns from at most, chosen by a hash of their ids.
TRAINING_ROWS = 6_000


@dataclass(frozen=True)
class QualityModel:
    """A reduced model: what each table row adds to the log-odds of the positive class, and the bias."""

    odds: np.ndarray
    bias: float


def feature_rows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table rows of the words of a column of texts, of words that repeat the one before, and of n-grams.

    Each kind comes with the bounds of the texts among its rows. n-grams are
    runs of bytes within a word. Empty texts have no rows.
    """
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    shift = np.uint64(64 - TABLE_BITS)
    words = span_hashes(data, starts, ends, lower=False)
    yield (words >> shift).astype(np.int32), bounds
    again = np.r_[False, words[1:] == words[:-1]][: len(words)]
    again[bounds[bounds < len(words)]] = False  # the word before belongs to another text
    again = np.flatnonzero(again)
    yield np.zeros(len(again), np.int32), np.searchsorted(again, bounds)
    inside = byte_ranges(starts, ends)
    last = np.repeat(ends, ends - starts)
    for n in NGRAMS:
        at = inside[inside + n <= last]
        yield (span_hashes(data, at, at + n, lower=False) >> shift).astype(np.int32), np.searchsorted(at, offsets)


def _sums(texts: pa.Array, per_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the rows' numbers and number of rows, for each text."""
    total, n = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for rows, bounds in feature_rows(texts):
        sums = np.zeros(len(rows) + 1)
        np.cumsum(per_row[rows], out=sums[1:])
        total += np.diff(sums[bounds])
        n += np.diff(bounds)
    return total, n


def train(texts: pa.Array, labels: np.ndarray, width: int = 16, epochs: int = 6, batch: int = 32, rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Fit vectors and softmax layer to labels 0 and 1 by stochastic gradient descent with per-row step sizes.

    Without labelled texts every text gets a probability of a half.
    """
    if not len(labels):
        return QualityModel(np.zeros(1 << TABLE_BITS), 0.0)
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 0.1, (1 << TABLE_BITS, width))
    layer, bias = draw.normal(0, 0.3, (width, 2)), np.zeros(2)
    seen = np.full(1 << TABLE_BITS, 1e-8)
    layer_seen, share = np.full((width, 2), 1e-8), labels.mean()
    bias[:] = np.log([max(1 - share, 1e-3), max(share, 1e-3)])
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = draw.permutation(len(labels))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            parts = list(feature_rows(texts.take(pa.array(chosen))))
            rows = np.concatenate([r for r, _ in parts])
            owner = np.concatenate([np.repeat(np.arange(len(chosen)), np.diff(b)) for _, b in parts])
            n = np.maximum(np.bincount(owner, minlength=len(chosen)), 1)
            used, place = np.unique(rows, return_inverse=True)
            counts = np.bincount(owner * len(used) + place, minlength=len(chosen) * len(used)).reshape(len(chosen), -1) / n[:, None]
            means = counts @ vectors[used]
            logits = means @ layer + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(chosen)), labels[chosen].astype(int)] -= 1
            slope = counts.T @ (chance @ layer.T)
            seen[used] += (slope**2).mean(1)
            vectors[used] -= step * slope / np.sqrt(seen[used])[:, None]
            down = means.T @ chance
            layer_seen += down**2
            layer -= step * down / np.sqrt(layer_seen)
            bias -= 0.1 * step * chance.mean(0)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def score(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability of the positive class for each text; an empty one has that of the bias alone."""
    total, n = _sums(texts, model.odds)
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + model.bias, -500, 500)))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most ``rows`` labelled documents outside the held-out fifth (crc32 of the id divisible by 5).

    Rows without a label of 0 or 1 are left out.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & ~_is_held_out()).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").toArrow()
    return train(sample.column("text").combine_chunks(), sample.column("quality").to_numpy().astype(int))


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Quality score of every document by a model trained on ``labels`` (doc_id, quality).

    Returns doc_id, held_out (kept from training), score (probability of label
    1) and predicted (1 from ``least`` on). Only texts are scored; null and empty
    ones get the score of the model's bias. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_quality_model(docs, labels))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(score(batch.column("text"), model.value))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, score double")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
