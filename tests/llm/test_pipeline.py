"""All stages of the corpus pipeline on a small made-up table."""

from __future__ import annotations

import os
import random
import tempfile

import corpus_pipeline
from tillwise.llm.sentence_pieces import PieceVocabulary


def test_stages_follow_each_other(spark, scratch):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    good = [" ".join(word() for _ in range(80)) + f" write to u{i}@example.org today." for i in range(40)]
    poor = [" ".join(word() + "###" for _ in range(80)) for _ in range(8)]
    texts = [*good, *(t + " more" for t in good[:5]), *good[:5], *poor, None, ""]
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), "kept") for i, t in enumerate(texts)]
    folder = tempfile.mkdtemp(dir=scratch)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row_key string")
    docs.write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder).collect()

    vocabulary = PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = {r.doc_id: vocabulary.decode(r.ids) for r in found}
    assert decoded and all(text == good[i].replace(f"u{i}@example.org", "[EMAIL]") for i, text in decoded.items())

    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row_key"]
    left = docs.collect()
    assert sorted(r.doc_id for r in left) == list(range(40))
    assert all(r.row_key == "kept" and r.n_chars == len(r.text) for r in left)
    assert corpus_pipeline.run(spark, folder).count() == len(found)


def test_an_empty_table_stays_empty(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
