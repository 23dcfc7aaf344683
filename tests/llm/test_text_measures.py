"""Token ids, rule counts and batch sizes of made-up texts, against plain restatements."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwise.llm.quality_rules import measure
from tillwise.llm.token_files import TextEncoder
from tillwise.llm.word_hashes import slices

PIECES = ["BELEDİYESİ.", "İ", "I", "ı", "é", "É,", "ß;", "中文。", "\U0001f600", "don't", "a.b", "...", "x1!", "#tag", "é.", "ﬁn?", " ", "\n", "\t", " ", "_", "A"]


def made_up(rng: random.Random, n: int) -> list[str]:
    return ["".join(p + rng.choice(["", " ", "  "]) for p in rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(n)]


def test_ids_equal_those_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = made_up(random.Random(4), 400)
    whole = [np.array(e.ids, "<u2").tobytes() for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert TextEncoder(path, "<u2").encode(texts) == whole


def test_rule_counts_match_a_plain_count():
    rng = random.Random(6)
    texts = [None, *made_up(rng, 60), *("\n".join(" ".join(rng.choices("abc", k=9)) for _ in range(rng.randint(1, 12))) for _ in range(60)), "#$ " * 500]
    found = measure(pa.array(texts))
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(int(found[c][i]) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_slices_are_bounded_by_rows_and_bytes():
    texts = ["x" * n for n in [10] * 1200 + [400_000] * 5 + [3_000_000] + [0] * 3] + [None]
    batch = pa.record_batch([pa.array(texts)], ["text"])
    parts = [part.column("text").to_pylist() for part in slices(iter([batch]))]
    assert [t for part in parts for t in part] == texts
    assert all(len(part) <= 500 and (len(part) == 1 or sum(len(t or "") for t in part) <= 1 << 20) for part in parts)
    assert list(slices(iter([batch.slice(0, 0)]))) == []
