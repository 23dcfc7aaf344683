"""Held-out accuracy of the quality classifier on small made-up texts."""

from __future__ import annotations

import random
import zlib

from tillwise.llm.quality_classifier import quality_scores

DOCS = "doc_id long, text string, quality string, score string"


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(3)
    vocabulary = {1: "careful report measured river bridge season".split(), 0: "click win prize bonus cheap offer".split()}
    shared = "the of and to in with".split()
    truth = {i: i % 2 for i in range(400)}
    rows = [(i, " ".join(rng.choices(vocabulary[label] + shared, k=30)), "clash", "clash") for i, label in truth.items()]
    odd = [(1000, None, None, None), (1001, "", None, None), (1002, "prize " * 20_000, None, None)]
    labels = spark.createDataFrame([*truth.items(), (1000, None), (5000, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_scores(spark.createDataFrame(rows + odd, DOCS), labels).collect()}

    assert found.keys() == {*truth, 1000, 1001, 1002}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    held_out = [i for i in truth if found[i].held_out]
    assert sum((found[i].score >= 0.5) == truth[i] for i in held_out) >= 0.95 * len(held_out) > 0
    assert found[1000].score == found[1001].score
    assert found[1002].predicted == 0


def test_without_labels_every_text_gets_a_half(spark):
    docs = spark.createDataFrame([(1, "some text", "", ""), (2, None, "", "")], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality_scores(docs, labels).collect()] == [0.5, 0.5]
