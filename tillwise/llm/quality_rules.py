"""Text-quality rules combined by weak supervision.

Each rule looks at one trait of a text and votes that it is good or poor, or
abstains. No rule decides alone: expectation-maximisation over the vote
patterns of all documents estimates how often each rule votes which way on good
and on poor texts, and a text is kept if its posterior probability of being
good is high enough. Only counts per vote pattern reach the driver; their
number is bounded by 3 to the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.word_hashes import slices, span_hashes, text_bytes, windows, word_spans
from tillwise.operators.storage import checkpoint

SYMBOLS = b"#*$%&|<>"
GOOD, POOR, ABSTAIN = 1, 2, 0

#: Rule: (trait, good up to, poor from). It abstains between the two; a rule with
#: a negative bound for good texts only ever finds fault.
RULES = (
    ("symbols_per_word", -1, 0.10),
    ("share_upper_case", -1, 0.25),
    ("share_repeated_words", -1, 0.20),
    ("share_repeated_lines", -1, 0.30),
    ("share_top_word", -1, 0.20),
    ("share_echoed_words", -1, 0.20),
    ("exclaimed_per_word", -1, 0.10),
    ("words_without_letters", -1, 0.15),
    ("letters_per_word", -1, 14.0),
    ("share_cluttered_words", 0.05, 0.25),
)
#: A finding of fault is taken to be right at least this often, which keeps the two classes from trading places.
LEAST_ACCURACY = 0.7
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _member(values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_IS_SYMBOL = _member(SYMBOLS)
_IS_UPPER = _member(bytes(range(65, 91)))
_IS_LETTER = _member(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
_ENDS_PHRASE = _member(b".,;:?!").astype(np.int64)
_IS_CHAR = ~_member(bytes([*range(128, 192), *range(9, 14), 32]))


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def measure(texts: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """Counts and traits of each text; all are 0 for a null or wordless one."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, lower=False)
    rolled = windows(words, window)
    n_words = np.diff(bounds)
    repeated, top, dup_lines, lines = (np.zeros(len(n_words), np.int64) for _ in range(4))
    raw = data.tobytes()
    for i, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if hi > lo:
            top[i] = np.unique(words[lo:hi], return_counts=True)[1].max()
        if hi - lo > window:
            _, which, times = np.unique(rolled[lo : hi - window + 1], return_inverse=True, return_counts=True)
            found = np.flatnonzero(times[which] > 1)
            steps = np.zeros(hi - lo + 1, np.int64)
            np.add.at(steps, found, 1)
            np.add.at(steps, found + window, -1)
            repeated[i] = (np.cumsum(steps) > 0).sum()
        held = [x for x in raw[offsets[i] : offsets[i + 1]].split(b"\n") if x.strip(b" \t\n\v\f\r")]
        lines[i], dup_lines[i] = len(held), len(held) - len(set(held))
    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_IS_LETTER[data], out=letters[1:])
    n_letters = letters[ends] - letters[starts]
    cluttered = ends - starts - n_letters > _ENDS_PHRASE[data[ends - 1]]
    echoed = np.zeros(len(words), bool)
    echoed[1:] = words[1:] == words[:-1]
    exclaimed = data[ends - 1] == ord("!")
    per_word = np.maximum(n_words, 1)
    chars = _sums(_IS_CHAR[data], offsets)
    symbols = _sums(_IS_SYMBOL[data], offsets)
    return {
        "n_words": n_words,
        "word_chars": chars,
        "n_symbols": symbols,
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated,
        "symbols_per_word": symbols / per_word,
        "share_upper_case": _sums(_IS_UPPER[data], offsets) / np.maximum(_sums(_IS_LETTER[data], offsets), 1),
        "share_repeated_words": repeated / per_word,
        "share_repeated_lines": dup_lines / np.maximum(lines, 1),
        "share_top_word": np.where(n_words >= 20, top / per_word, 0.15),
        "share_echoed_words": _sums(echoed, bounds) / per_word,
        "exclaimed_per_word": _sums(exclaimed, bounds) / per_word,
        "words_without_letters": _sums(n_letters == 0, bounds) / per_word,
        "letters_per_word": chars / per_word,
        "share_cluttered_words": np.where(n_words > 0, _sums(cluttered, bounds) / per_word, 1.0),
    }


def vote(traits: dict[str, np.ndarray]) -> np.ndarray:
    """The votes of all rules on each text as one number, a digit of base 3 for each rule."""
    code = np.zeros(len(traits["n_words"]), np.int64)
    for trait, good, poor in RULES:
        x = traits[trait]
        code = code * 3 + np.where(x <= good, GOOD, np.where(x >= poor, POOR, ABSTAIN))
    return code


def pattern_posteriors(codes: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Posterior probability of a good text for each vote pattern.

    Expectation-maximisation over two classes in which rules vote
    independently. It starts from texts with any vote against them as poor. One
    imagined vote each way keeps rates off 0 and 1.
    """
    digits = np.stack([codes // 3**k % 3 for k in range(len(RULES))], 1)
    good = np.where((digits == POOR).any(1), 0.1, 0.95)
    votes = np.stack([digits == v for v in range(3)], 2).astype(float)
    for _ in range(steps if len(codes) else 0):
        weights = np.stack([good * counts, (1 - good) * counts])
        rates = np.einsum("cp,prv->crv", weights, votes)
        false = np.maximum(0, rates[0, :, POOR] - (1 - LEAST_ACCURACY) * rates[:, :, POOR].sum(0))
        rates[0, :, POOR] -= false
        rates[1, :, POOR] += false
        rates += 1
        rates /= rates.sum(2, keepdims=True)
        prior = (weights.sum(1) + 1) / (counts.sum() + 2)
        scores = np.log(prior)[:, None] + np.einsum("crv,prv->cp", np.log(rates), votes)
        good = 1 / (1 + np.exp(np.clip(scores[1] - scores[0], -500, 500)))
    return good


def _rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        traits = measure(batch.column("text"))
        columns = [batch.column("doc_id").cast(pa.int64()), *(pa.array(traits[c]) for c in COUNTS), pa.array(vote(traits))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "votes"])


def _posterior_table(votes: DataFrame) -> dict[int, float]:
    seen = votes.groupBy("votes").agg(F.count("*").alias("n")).toPandas()
    codes = seen.votes.to_numpy(np.int64)
    return dict(zip(codes.tolist(), pattern_posteriors(codes, seen.n.to_numpy(float)).tolist()))


def _base_failed(n_words, n_repeat_words):
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def quality_verdicts(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Counts, base rule, posterior and verdict for each document.

    Returns doc_id, the five counts, base_failed (under 20 words, or over 30 %
    of them in repeated 8-word windows), posterior (probability that the text
    is good) and kept. Null, empty and wordless texts have counts of 0 and fail
    the base rule. Other columns are ignored; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    counts = ", ".join(f"{c} long" for c in COUNTS)
    rated = checkpoint(docs.select("doc_id", "text").mapInArrow(_rate, f"doc_id long, {counts}, votes long"))
    table = [(k, v) for k, v in _posterior_table(rated).items()]
    posteriors = F.broadcast(spark.createDataFrame(table, "votes long, posterior double"))  # at most 3 ** rules rows
    failed = _base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return rated.join(posteriors, "votes").select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("posterior") >= least)).alias("kept"), "posterior"
    )


def keep_good_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    The rules are measured again where the rows are, which is cheaper than
    sending every text through a join.
    """
    rated = docs.select(F.lit(0).alias("doc_id"), "text").mapInArrow(_rate, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", votes long")
    posteriors = _posterior_table(rated)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            traits = measure(batch.column("text"))
            good = np.array([posteriors.get(v, 0.0) >= least for v in vote(traits).tolist()], bool)
            yield batch.filter(pa.array(good & ~_base_failed(traits["n_words"], traits["n_repeat_words"])))

    return docs.mapInArrow(keep, docs.schema)
