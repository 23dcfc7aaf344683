"""A log-bilinear language model trained by noise-contrastive estimation.

The next token is predicted in two steps. A neural model gives the probability
of its outcome: one of the most frequent words, or a class of words that share
their last bytes. Within a class, words have their smoothed share of the
training counts, and one share is left for unseen words, so the probabilities of
all tokens add up to one.

The more words the corpus has, the more of them have an outcome of their own.

The outcome's score is the product of its vector with a weighted sum of the
vectors of the tokens before it, plus a bias. Replicas train in numpy where the
documents are, each text once, and are averaged by Spark after every round.
Scoring normalises over all outcomes with batched matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.word_hashes import slices, span_hashes, text_bytes, word_spans
from tillwise.operators.storage import checkpoint

#: Words with an outcome of their own at least. Their number grows with the fourth root of the
#: vocabulary, as the time for each token grows with it.
FREQUENT = 128
_PER_FOURTH_ROOT = 5
CLASSES = 256
CONTEXT = 4
WIDTH = 16
NOISE = 48
#: Words whose counts every worker holds at most; counts of rarer words are joined.
SHARED_WORDS = 1_000_000
_END = np.uint64(1)
#: Parts of a hundred documents that each round of training takes.
_ROUNDS = ((0, 10), (10, 40), (40, 100))


@dataclass(frozen=True)
class Counts:
    """Training counts: all tokens, distinct tokens, the frequent words, class totals and common words."""

    total: int
    distinct: int
    frequent: np.ndarray
    class_totals: np.ndarray
    class_words: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    outcome_counts: np.ndarray

    @property
    def own_outcomes(self) -> int:
        """Outcomes that stand for one word; those of the classes come after them."""
        return len(self.outcome_counts) - CLASSES


def is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 1


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token, A-Z as a-z, an end after each text; and the bounds of the texts."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, lower=True)
    tails = span_hashes(data, np.maximum(starts, ends - 3), ends, lower=True)
    kinds = (tails % np.uint64(CLASSES)).astype(np.int32)
    return np.insert(words, bounds[1:], _END), np.insert(kinds, bounds[1:], 0), bounds + np.arange(len(bounds))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, kinds, counts = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int64)
    for batch in slices(batches, 2_000):
        new, new_kinds, _ = tokens(batch.column("text"))
        words, first, place = np.unique(np.concatenate([words, new]), return_index=True, return_inverse=True)
        kinds = np.concatenate([kinds, new_kinds])[first]
        counts = np.bincount(place, np.concatenate([counts, np.ones(len(new), np.int64)]), len(words)).astype(np.int64)
    for at in range(0, len(words), 100_000):
        part = slice(at, at + 100_000)
        yield pa.RecordBatch.from_arrays([pa.array(words[part].view(np.int64)), pa.array(kinds[part]), pa.array(counts[part])], ["word", "kind", "n"])


def count_tokens(docs: DataFrame) -> DataFrame:
    """(word, kind, n) for every distinct token of all texts."""
    found = docs.select("text").mapInArrow(_count, "word long, kind int, n long")
    return found.groupBy("word").agg(F.first("kind").alias("kind"), F.sum("n").alias("n"))


def _gather(vocabulary: DataFrame) -> Counts:
    """What every worker needs of the counts: ``SHARED_WORDS`` and two numbers per outcome at most."""
    all_of = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    own = max(FREQUENT, int(_PER_FOURTH_ROOT * all_of.words**0.25))
    top = vocabulary.orderBy(F.desc("n"), "word").limit(own).toPandas()
    totals, words, outcomes = np.zeros(CLASSES), np.zeros(CLASSES), np.zeros(own + CLASSES)
    outcomes[: len(top)] = top.n
    for r in vocabulary.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        totals[r.kind], words[r.kind] = r.n, r.words
    np.subtract.at(totals, top.kind.to_numpy(int), top.n.to_numpy(float))
    np.subtract.at(words, top.kind.to_numpy(int), 1)
    outcomes[own:] = totals
    level = F.floor(4 * F.log2("n"))
    least, held = 1 << 62, 0
    for r in vocabulary.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("level")).collect():
        held += r.words
        if held > SHARED_WORDS:
            break
        least = r.n
    common = vocabulary.filter(F.col("n") >= least).select("word", "n").toArrow()
    names, counts = common.column("word").to_numpy().view(np.uint64), common.column("n").to_numpy()
    order = np.argsort(names)
    return Counts(all_of.n, all_of.words, top.word.to_numpy(np.int64).view(np.uint64), totals, words, names[order], counts[order], outcomes)


def _find(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in an ascending array, and whether it is there."""
    at = np.minimum(np.searchsorted(among, values), max(len(among) - 1, 0))
    return at, (among[at] == values) if len(among) else np.zeros(len(values), bool)


def _outcomes(words: np.ndarray, kinds: np.ndarray, counts: Counts) -> np.ndarray:
    order = np.argsort(counts.frequent)
    at, is_there = _find(words, counts.frequent[order])
    return np.where(is_there, order[at] if len(order) else 0, counts.own_outcomes + kinds)


def _contexts(outcomes: np.ndarray, bounds: np.ndarray, start: int) -> np.ndarray:
    """The outcomes before each token, nearest first; ``start`` stands for the text's start."""
    place = np.arange(len(outcomes)) - np.repeat(bounds[:-1], np.diff(bounds))
    before = np.full((len(outcomes), CONTEXT), start, np.int64)
    for k in range(CONTEXT):
        before[k + 1 :, k] = outcomes[: len(outcomes) - k - 1] if k + 1 < len(outcomes) else 0
        before[place <= k, k] = start
    return before


def new_model(counts: Counts) -> dict[str, np.ndarray]:
    """Random small vectors; the biases, last in each target, make it a unigram model at first."""
    draw = np.random.default_rng(7)
    share = (counts.outcome_counts + 0.5) / (counts.outcome_counts.sum() + 0.5 * len(counts.outcome_counts))
    return {
        "context": draw.normal(0, 0.3, (len(share) + 1, WIDTH)).astype(np.float32),
        "weight": np.full((CONTEXT, WIDTH), 1 / CONTEXT, np.float32),
        "target": np.column_stack([draw.normal(0, 0.1, (len(share), WIDTH)), np.log(share)]).astype(np.float32),
    }


def _add_rows(size: int, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of the values that belong to each row."""
    width = values.shape[1]
    cells = (rows[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, values.ravel(), size * width).reshape(size, width).astype(np.float32)


def train_replica(model: dict[str, np.ndarray], batches: Iterator[tuple[np.ndarray, np.ndarray]], noise: np.ndarray, rate: float, seed: int) -> int:
    """Improve ``model`` in place by noise-contrastive estimation; returns the number of tokens seen.

    Each step tells the tokens of one batch from noise tokens drawn with the
    probabilities ``noise`` and shared by the batch.
    """
    draw = np.random.default_rng(seed)
    squares = {k: np.full(v.shape, 1.0, np.float32) for k, v in model.items()}
    log_noise = np.log(NOISE * noise).astype(np.float32)
    chances = np.cumsum(noise)
    seen = 0
    for outcomes, before in batches:
        for at in range(0, len(outcomes), 1024):
            real, context = outcomes[at : at + 1024], before[at : at + 1024]
            false = np.minimum(np.searchsorted(chances, draw.random(NOISE)), len(noise) - 1)
            vectors = model["context"].take(context, 0)
            ahead = np.ones((len(real), WIDTH + 1), np.float32)
            ahead[:, :WIDTH] = np.einsum("bkd,kd->bd", vectors, model["weight"])
            own, others = model["target"].take(real, 0), model["target"][false]
            up = -1 / (1 + np.exp(np.clip(np.einsum("bd,bd->b", ahead, own) - log_noise[real], -30, 30)))
            down = 1 / (1 + np.exp(-np.clip(ahead @ others.T - log_noise[false], -30, 30)))
            slope = (up[:, None] * own + down @ others)[:, :WIDTH]
            steps = {
                "target": _add_rows(len(noise), np.concatenate([real, false]), np.concatenate([up[:, None] * ahead, down.T @ ahead])),
                "weight": np.einsum("bkd,bd->kd", vectors, slope),
                "context": _add_rows(len(noise) + 1, context.ravel(), (slope[:, None, :] * model["weight"]).reshape(-1, WIDTH)),
            }
            for name, step in steps.items():
                squares[name] += step * step
                model[name] -= rate * step / np.sqrt(squares[name])
            seen += len(real)
    return seen


def _train_round(docs: DataFrame, model: dict[str, np.ndarray], counts, rate: float) -> dict[str, np.ndarray]:
    """Train a replica on each partition, and average them weighted by their tokens."""
    noise = (counts.value.outcome_counts + 0.5) / (counts.value.outcome_counts + 0.5).sum()
    sizes = [v.size for v in model.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {k: v.copy() for k, v in model.items()}

        def prepared():
            for batch in slices(batches):
                words, kinds, bounds = tokens(batch.column("text"))
                outcomes = _outcomes(words, kinds, counts.value)
                order = np.random.default_rng(len(words)).permutation(len(words))
                yield outcomes[order], _contexts(outcomes, bounds, len(noise))[order]

        if seen := train_replica(own, prepared(), noise, rate, 11):
            flat = np.concatenate([v.ravel() for v in own.values()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), float(seen)))], ["at", "value", "seen"])

    replicas = docs.select("text").mapInArrow(run, "at long, value double, seen double")
    mean = replicas.groupBy("at").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas()  # a row per parameter
    if mean.empty:
        return model
    flat = np.zeros(sum(sizes), np.float32)
    flat[mean["at"]] = mean["value"]
    return {k: part.reshape(v.shape) for (k, v), part in zip(model.items(), np.split(flat, np.cumsum(sizes)[:-1]))}


def outcome_log10(model: dict[str, np.ndarray], outcomes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Normalised log10 probability of each outcome after its context."""
    out = np.zeros(len(outcomes))
    table = np.einsum("vd,kd->kvd", model["context"], model["weight"])
    target = model["target"].T.copy()
    ones = np.ones(len(model["target"]), np.float32)
    for at in range(0, len(outcomes), 512):
        real, context = outcomes[at : at + 512], before[at : at + 512]
        ahead = np.ones((len(real), WIDTH + 1), np.float32)
        ahead[:, :WIDTH] = sum(table[k].take(context[:, k], 0) for k in range(CONTEXT))
        scores = ahead @ target
        if scores.max() > 60:  # single precision ends at e to the 88
            scores -= scores.max(1, keepdims=True)
        own = scores[np.arange(len(real)), real].astype(np.float64)
        out[at : at + 512] = own - np.log((np.exp(scores, out=scores) @ ones).astype(np.float64))
    return out / np.log(10)


def _score(counts, model: dict[str, np.ndarray]):
    """Per text its sums over tokens; tokens whose counts are not at hand are listed with their numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = counts.value
        base = np.log10(known.total + 0.5 * (known.distinct + 1))
        in_class = np.log10(known.class_totals + 0.5 * (known.class_words + 1))
        for batch in slices(batches):
            words, kinds, bounds = tokens(batch.column("text"))
            outcomes = _outcomes(words, kinds, known)
            at, there = _find(words, known.words)
            share = np.where(there, np.log10((known.counts[at] if len(known.counts) else 0) + 0.5), 0.0)
            rare_class = outcomes >= known.own_outcomes
            scores = outcome_log10(model, outcomes, _contexts(outcomes, bounds, len(known.outcome_counts))) + np.where(rare_class, share - in_class[kinds], 0)
            sums = [np.add.reduceat(x, bounds[:-1]) for x in (there.astype(np.int64), share - base, scores)]
            rare = [np.unique(words[a:b][~there[a:b]].view(np.int64), return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
            lists = [[{"word": w, "times": t} for w, t in zip(ws.tolist(), ts.tolist())] for ws, ts in rare]
            kind = pa.list_(pa.struct([("word", pa.int64()), ("times", pa.int64())]))
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds)), *map(pa.array, sums), pa.array(lists, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    return run


def language_scores(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text, by a unigram model and by the log-bilinear model.

    Both learn from the texts outside the held-out fifth (crc32 of doc_id is 1
    modulo 5). Returns doc_id, held_out, n_tokens (words and one end), n_known
    (tokens seen in training), train_tokens, base_score and score. A null or
    empty text is its end token. Other columns are ignored, rows with the same
    doc_id stay apart, and an empty table gives an empty one.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    learned = docs.filter(~is_held_out())
    vocabulary = checkpoint(count_tokens(learned))
    counts = spark.sparkContext.broadcast(_gather(vocabulary))
    model = new_model(counts.value)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(100))
    for round_, (low, high) in enumerate(_ROUNDS):
        model = _train_round(learned.filter((part >= low) & (part < high)), model, counts, 0.2 / (1 + round_))

    kind = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word:long,times:long>>"
    rows = checkpoint(docs.mapInArrow(_score(counts, model), kind).withColumn("row", F.monotonically_increasing_id()))
    listed = rows.select("row", F.inline("rare")).join(vocabulary.select("word", "n"), "word", "left")
    known = F.coalesce("n", F.lit(0))
    late = listed.groupBy("row").agg(
        F.sum(F.when(known > 0, F.col("times")).otherwise(0)).alias("late_known"), F.sum(F.col("times") * F.log10(known + 0.5)).alias("late_share")
    )
    return rows.join(late, "row", "left").select(
        "doc_id",
        is_held_out().alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("late_known", F.lit(0))).alias("n_known"),
        F.lit(counts.value.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("late_share", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("late_share", F.lit(0.0))).alias("score"),
    )
