"""Periodic runs in made-up texts, against a comparison of all words at all distances."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa

from tillwise.llm.periodic_runs import periodic_runs, run_digests, text_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def periodic_text(rng: random.Random) -> str:
    words: list[str] = []
    distinct = rng.choice([1, 2, 3, 5, 50])
    for _ in range(rng.randint(0, 6)):
        unit = [str(rng.randrange(distinct)) for _ in range(rng.choice([1, 2, 7, 8, 9, 11, 12, 13, 18, 19, 27, 28, 41, rng.randint(1, 130)]))]
        words += unit * rng.randint(1, 5) + unit[: rng.randint(0, len(unit))]
        words += [str(rng.randrange(1000)) for _ in range(rng.choice([0, 0, 1, 30]))]
    return " ".join(words)


def test_runs_match_a_search_at_all_distances():
    rng = random.Random(7)
    for _ in range(12):
        texts = [periodic_text(rng) for _ in range(25)]
        start, length, period, bounds = text_runs(pa.array([*texts, None, ""]))
        runs = list(zip(start.tolist(), length.tolist(), period.tolist()))
        assert [runs[a:b] for a, b in zip(bounds, bounds[1:])] == [*(all_runs(t.split()) for t in texts), [], []]


def test_digests_describe_runs_and_what_is_left(spark):
    unit = [f"w{i}" for i in range(10)]
    texts = [None, "", "\n \t", "a b", "  ".join(["z", *unit * 4, "z"]), "é\x1f " * 30, "x " * 100_000, "a b " * 24 + "q " * 24]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate([*texts, texts[4]])], "doc_id long, text string, runs string, start int")
    rows = sorted(run_digests(periodic_runs(docs)).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [r.n_runs for r in rows] == [0, 0, 0, 0, 1, 1, 1, 2, 1]
    assert tuple(rows[0])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert tuple(rows[4])[1:] == (1, 1, 40, 10, 4000, digest("1,40,10\n"), digest(" ".join(["z", *unit, "z"])))
    assert tuple(rows[8])[1:] == tuple(rows[4])[1:]
    assert (rows[7].start, rows[7].runs_sha256, rows[7].collapsed_sha256) == (0, digest("0,24,1\n24,24,1\n"), digest("a b q"))
    assert periodic_runs(docs.limit(0)).count() == 0
