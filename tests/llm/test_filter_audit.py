"""Filter audit on small made-up texts, against a plain count of every order."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from tillwise.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, lang string, part string, mask int, content string, quality int"


def fails(text: str, letter: str, copy: bool) -> bool:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": copy,
    }[letter]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    long = " ".join(f"w{i}" for i in range(200))
    texts = [long, long, f"{long} #", "A b", "A b", None, "", "a " * 300, f"É{long}", f"{long}\x1f|", long.upper(), "x" * 50_000, long]
    return [(i, t, [None, "", "en"][i % 3], "clash", 9, "clash", 7) for i, t in enumerate(texts)]


def test_every_order_is_counted(spark, texts):
    quality = {0: (1, 0), 2: (1, 1), 3: (0, 1), 12: (1, None)}
    labels = spark.createDataFrame([(i, *q) for i, q in quality.items()], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r for r in audit_filters(spark.createDataFrame(texts, DOCS), labels).collect()}
    assert len(found) == 2 * 120 * 5
    docs, seen = [], set()
    for i, text, lang, *_ in texts:
        docs.append((lang or "", {c for c in "ABCDE" if fails(text or "", c, (text or "") in seen)}, *quality.get(i, (0, 0))))
        seen.add(text or "")
    for part in ("", "en"):
        held = [d for d in docs if d[0] == part]
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                before = set(order[: step - 1])
                gone = [d for d in held if letter in d[1] and not d[1] & before]
                row = found[part, "".join(order), step]
                assert row.kept == sum(not d[1] & (before | {letter}) for d in held)
                assert (row.removed, row.good_lost, row.toxic_lost) == (len(gone), sum(d[2] == 1 for d in gone), sum(d[3] == 1 for d in gone))
                assert row.redundant == sum(letter in d[1] and bool(d[1] & before) for d in held)
                assert row.unique_fails == sum(d[1] == {letter} for d in held)


def test_removals_over_all_orders_add_up(spark, texts):
    rows = audit_filters(spark.createDataFrame(texts, DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect()
    for part in ("", "en"):
        totals: dict[str, int] = {}
        for r in rows:
            if r.part == part:
                totals[r.filter_order[r.step - 1]] = totals.get(r.filter_order[r.step - 1], 0) + r.removed
        assert {(r.filter_order[r.step - 1], r.shapley) for r in rows if r.part == part} == set(totals.items())


def test_rows_without_an_id_keep_one_of_each_text(spark):
    docs = spark.createDataFrame([(None, "same", "en"), (None, "same", "en"), (4, "same", "en"), (4, "same", "en")], "doc_id long, text string, lang string")
    rows = audit_filters(docs, spark.createDataFrame([(None, 1, 1)], "doc_id long, quality int, toxic int")).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed, r.good_lost) for r in rows] == [(1, 3, 0)]
    empty = audit_filters(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert empty.count() == 0
