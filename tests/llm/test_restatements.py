"""Corpus operators on small made-up texts against slow and plain versions of the same computation."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillwise.llm.language_model import language_scores
from tillwise.llm.mixing import mix_sources
from tillwise.llm.quality_classifier import NGRAMS, TABLE_BITS, QualityModel, score
from tillwise.llm.sentence_pieces import PieceVocabulary, encode_batch
from tillwise.llm.word_hashes import span_hashes


def every_cut(pieces: dict, raw: bytes) -> dict[tuple[int, ...], float]:
    """All ways to cut ``raw`` into pieces, with their scores."""
    if not raw:
        return {(): 0.0}
    heads = [(k, *pieces[raw[:k]]) for k in range(1, len(raw) + 1) if raw[:k] in pieces]
    return {(piece, *ids): own + rest for k, piece, own in heads for ids, rest in every_cut(pieces, raw[k:]).items()}


def test_the_best_segmentations_are_those_of_a_full_search():
    vocabulary = PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["the", "a bc", "  x", "é!", "to be", "aaaaaa", "中", "\n1", "I", "hello it", None, ""]
    ids, bounds, scores, others = encode_batch(vocabulary, pa.array(texts), 3)
    for i, text in enumerate(texts):
        if not text:
            assert bounds[i] == bounds[i + 1] and others[i] == []
            continue
        cuts = every_cut(vocabulary.pieces, f" {text}".encode())
        best = ids[bounds[i] : bounds[i + 1]].tolist()
        ways, found = [tuple(best)], [scores[i]]
        for other in others[i]:
            changed = list(best)
            for edit in sorted(other["edits"], key=lambda e: -e["at"]):
                changed[edit["at"] : edit["at"] + edit["cut"]] = edit["ids"]
            ways.append(tuple(changed))
            found.append(other["score"])
        assert len(set(ways)) == len(ways) == min(3, len(cuts))
        assert found == pytest.approx([cuts[way] for way in ways])
        assert found == pytest.approx(sorted(cuts.values(), reverse=True)[:3])


def test_unigram_scores_match_a_plain_count(spark):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(["a", "B", "b", "cc", "é", f"w{i}"], k=rng.randint(1, 30))) for i in range(80)} | {80: None, 81: "", 82: " \n"}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in texts.items()}
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(t for i in texts if i not in held_out for t in tokens[i])
    total, share = counts.total(), counts.total() + 0.5 * (len(counts) + 1)
    found = language_scores(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held_out, len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / share) for t in own))


def test_context_improves_held_out_scores(spark):
    texts = [(i, " ".join(["ping", "pong"] * 30)) for i in range(300)]
    found = language_scores(spark.createDataFrame(texts, "doc_id long, text string")).filter("held_out").collect()
    assert found and all(r.score > r.base_score for r in found)


def test_copies_match_a_plain_inversion(spark):
    table = spark.range(900).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 100, "rare").otherwise("big").alias("source"))
    rates = {"rare": 0.75 * 900 / 100, "big": 0.25 * 900 / 800}
    draw = F.pmod(F.xxhash64(F.lit(3), "doc_id", F.lit(1)), F.lit(1 << 52)) / float(1 << 52)
    want = {}
    for r in table.select("doc_id", "source", draw.alias("draw")).collect():
        n, chance = 0, math.exp(-rates[r.source])
        below = chance
        while below <= r.draw:
            n += 1
            chance *= rates[r.source] / n
            below += chance
        want[r.doc_id] = n
    found = Counter(r.doc_id for r in mix_sources(table, {"rare": 3.0, "big": 1.0}, seed=3).collect())
    assert found == Counter({i: n for i, n in want.items() if n})


def test_quality_scores_match_a_plain_mean():
    odds = np.random.default_rng(1).normal(size=1 << TABLE_BITS)

    def row(part: bytes) -> int:
        return int(span_hashes(np.frombuffer(part, np.uint8), np.array([0]), np.array([len(part)]), lower=False)[0] >> np.uint64(64 - TABLE_BITS))

    texts = ["one two two", "two three", None, "", "three", "three ééé a", "a a a a", "a"]
    found = score(pa.array(texts), QualityModel(odds, 0.3))
    for text, chance in zip(texts, found):
        words = [w.encode() for w in (text or "").split()]
        rows = [row(w) for w in words] + [0 for a, b in zip(words, words[1:]) if a == b]
        rows += [row(w[k : k + n]) for w in words for n in NGRAMS for k in range(len(w) - n + 1)]
        assert chance == pytest.approx(1 / (1 + math.exp(-(sum(odds[rows]) / max(1, len(rows)) + 0.3))))
