"""Stretches of text that repeat a sequence of words at least three times in a row.

A run of period q is a stretch whose words q apart are identical, as long as it
goes on. Runs are sought at several scales. At one scale every position is named
by the hash of the ``gram`` words from it, and each window keeps the position of
its smallest name. Inside a run the windows one period apart choose positions one
period apart, so the next position with an equal name gives away the period, and
the pair is extended both ways to the whole run. Grams are at least as long as the
period sought, which keeps equal names within one period apart. Periods up to
``SHORT`` are scanned for directly, by comparing the words with those q before.

The texts of a batch are searched side by side in numpy, with a mark of its own
between two texts. Equal words are equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.word_hashes import mix, slices, word_hashes

#: The least number of words in a run, and of its periods.
LEAST_WORDS, LEAST_TIMES = 24, 3
SHORT = 8
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class _Stretches:
    """Hashes of any stretches of a sequence of words, from prefix sums."""

    def __init__(self, words: np.ndarray):
        up, self.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(words), b)]) for b in (_BASE, _INVERSE))
        self.total = np.r_[np.uint64(0), np.cumsum(words * up[:-1])]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.total[ends] - self.total[starts]) * self.down[starts]

    def shared_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on (a < b), by doubling and halving steps."""
        return self._shared(b, len(self.total) - 1 - b, lambda n: (a + n, b + n), lambda at, step: (at, at + step))

    def shared_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b`` (a < b)."""
        return self._shared(a, a, lambda n: (a - n, b - n), lambda at, step: (at - step, at))

    def _shared(self, like, most, moved, stretch) -> np.ndarray:
        found = np.zeros(len(like), np.int64)
        step = 1 << max(0, int(most.max(initial=0)).bit_length() - 1)
        while step:
            fits = np.flatnonzero(found + step <= most)
            a, b = (x[fits] for x in moved(found))
            found[fits[self.hashes(*stretch(a, step)) == self.hashes(*stretch(b, step))]] += step
            step >>= 1
        return found


def _short_runs(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches whose words ``period`` apart are identical."""
    breaks = np.r_[-1, np.flatnonzero(words[period:] != words[:-period]), max(0, len(words) - period)]
    long = np.flatnonzero(np.diff(breaks) > max(LEAST_WORDS, LEAST_TIMES * period) - period)
    return breaks[long] + 1, breaks[long + 1] + period


def _window_minima(names: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest name of some window; of equal names the first counts."""
    low = np.uint64((1 << len(names).bit_length()) - 1)
    least = (names & ~low) | np.arange(len(names), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    places = (least & low).astype(np.int64)
    return places[np.r_[True, places[1:] != places[:-1]]]


def _seeds(stretches: _Stretches, n: int, shorter: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions that a run with a period above ``shorter`` and up to ``gram`` must have: (position, distance)."""
    width = 2 * shorter + 3 - gram  # so that three periods hold two such windows one period apart
    if n < gram + width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(n - gram + 1)
    names = mix(stretches.hashes(at, at + gram))
    places = _window_minima(names, width)
    places = places[np.argsort(names[places], kind="stable")]
    distance = np.diff(places)
    near = (names[places[1:]] == names[places[:-1]]) & (distance > shorter) & (distance <= gram)
    return places[:-1][near], distance[near]


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in a sequence of word hashes, by start and period.

    ``longest`` is the length of the longest text in it, which bounds the periods.
    """
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(SHORT, len(words) - 1) + 1):
        starts, ends = _short_runs(words, period)
        found.append(np.stack([starts, ends, np.full(len(starts), period)], 1))
    shorter = SHORT
    stretches = _Stretches(words) if longest > LEAST_TIMES * SHORT else None
    while LEAST_TIMES * (shorter + 1) <= longest:
        gram = shorter * 3 // 2
        a, period = _seeds(stretches, len(words), shorter, gram)
        starts = a - stretches.shared_before(a, a + period)
        ends = a + period + stretches.shared_after(a, a + period)
        long = ends - starts >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        found.append(np.unique(np.stack([starts, ends, period], 1)[long], axis=0))
        shorter = gram
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)][: len(runs)]]  # the smallest period of a stretch is its own
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]


def text_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of each text: (start, length, period), start as a word number, and the bounds of each text's runs.

    Texts are searched in groups of similar length, so short ones take no part
    in the scales that only long ones need.
    """
    words, bounds = word_hashes(texts, lower=False)
    n_words = np.diff(bounds)
    scale = np.where(n_words < LEAST_WORDS, 0, np.ceil(np.log2(np.maximum(n_words, 1))).astype(int))
    parts = []
    for s in np.unique(scale[scale > 0]).tolist():
        rows = np.flatnonzero(scale == s)
        marks = mix(np.arange(1, len(rows) + 1, dtype=np.uint64) ^ _BASE)
        joined = np.concatenate([x for row, m in zip(rows.tolist(), range(len(rows))) for x in (words[bounds[row] : bounds[row + 1]], marks[m : m + 1])])
        begins = np.r_[0, np.cumsum(n_words[rows] + 1)]
        start, length, period = find_runs(joined, int(n_words[rows].max()))
        which = np.searchsorted(begins, start, "right") - 1
        parts.append(np.stack([rows[which], start - begins[which], length, period], 1))
    runs = np.concatenate([*parts, np.zeros((0, 4), np.int64)])
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    return runs[:, 1], runs[:, 2], runs[:, 3], np.searchsorted(runs[:, 0], np.arange(len(n_words) + 1))


def _collapsed(text: bytes, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> bytes:
    """The words of a text joined by single spaces, each run cut to its first period."""
    words = text.split()
    if len(start):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, start + period, 1)
        np.add.at(steps, start + length, -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
    return b" ".join(words)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch.column("text").cast(pa.large_string()).fill_null("")
        start, length, period, bounds = text_runs(texts)
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
        cuts = zip(texts.cast(pa.large_binary()).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist())
        collapsed = pa.array([_collapsed(t, start[a:b], length[a:b], period[a:b]) for t, a, b in cuts], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), collapsed], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text, and the text with each run cut to its first period.

    A run has at least ``LEAST_WORDS`` words and ``LEAST_TIMES`` times its smallest
    period, and cannot be extended. Returns doc_id, runs (array of start, length
    and period in words, by start and period) and collapsed (the words kept,
    joined by single spaces). Null, empty and wordless texts have no runs and
    collapse to nothing. Repeated rows and ids are each searched; other columns
    are ignored; an empty table gives an empty one.
    """
    return docs.select("doc_id", "text").mapInArrow(_search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def _more_repeated(a: Column, b: Column) -> Column:
    """Order of runs: most repetitions first, then the smallest start and period."""
    left, right = a["length"] * b["period"], b["length"] * a["period"]
    place = lambda r: F.struct(r["start"], r["period"])
    return F.when((left > right) | ((left == right) & (place(a) < place(b))), -1).when((left == right) & (place(a) == place(b)), 0).otherwise(1)


def run_digests(found: DataFrame) -> DataFrame:
    """Per document of ``periodic_runs``: n_runs, the most repeated run, and digests of all runs and of the collapsed text."""
    best = F.get(F.array_sort("runs", _more_repeated), F.lit(0))
    line = lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.array_join(F.transform("runs", line), "").alias("lines"), "collapsed")
    return rows.select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
