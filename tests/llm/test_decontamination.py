"""Benchmark passages in made-up texts, against a comparison of every window."""

from __future__ import annotations

import hashlib
import random
import re

from tillwise.llm.decontamination import contamination_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def expected(text: str | None, items: list[tuple]) -> tuple:
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        passage = words_of(passage)
        width = min(10, len(passage))
        for window in {tuple(passage[i : i + width]) for i in range(len(passage) - width + 1)} if passage else ():
            for at in range(len(words) - width + 1):
                if tuple(words[at : at + width]) == window:
                    hit.update(range(at, at + width))
                    found.add("" if item is None else str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_report_matches_a_comparison_of_every_window(spark):
    rng = random.Random(3)
    vocabulary = ["the", "The", "of", "a", "b", "É", "é", "İ", "x1", "中文"]
    some = lambda n: rng.choice([" ", ", ", "\n", "_"]).join(rng.choices(vocabulary, k=n))
    items = [(i, some(rng.choice([3, 9, 10, 11, 25]))) for i in range(20)] + [(3, some(12)), (None, some(10)), (50, None), (51, "!?"), (52, "x1"), (10, "x1 x1")]
    texts = [None, "", "...", "x1", some(5000), *(some(rng.randint(1, 60)) for _ in range(60))]
    texts += [f"{some(20)} {rng.choice(items)[1]} {some(3)} {rng.choice(items)[1]}".upper() for _ in range(40)]
    rows = [(i, t, "clash", 1, "clash") for i, t in enumerate(texts)] + [(None, texts[8], "", 0, ""), (9, texts[70], "", 0, ""), (9, texts[70], "", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, term string, position int, item string")
    found = contamination_report(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((str(r.doc_id), *r[1:6]) for r in found) == sorted((str(r[0]), *expected(r[1], items)) for r in rows)


def test_reworded_passages_match_by_proximity(spark):
    words = [f"w{i}" for i in range(10)]
    changed = [*words[:4], "new", *words[5:]]
    docs = spark.createDataFrame(enumerate([" ".join(words), " ".join(changed), " ".join(changed[:4] + words[:4]), " ".join(reversed(words)), "w4 " * 5]), "doc_id long, text string")
    found = contamination_report(docs, spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.contaminated, r.n_near_items) for r in found) == [(0, True, 0), (1, False, 1), (2, False, 0), (3, False, 0), (4, False, 0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination_report(docs.limit(0), items).count() == 0
    assert contamination_report(docs, items.limit(0)).first()[:3] == (1, 2, 0)
