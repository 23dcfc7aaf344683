"""Benchmark passages in training texts, found through a positional inverted index.

The index holds a posting (term, document, position) for each occurrence of a
benchmark term in the training texts. Every benchmark item is cut into phrases of
consecutive words. A phrase is looked up from its rarest terms: the two shortest
posting lists, each moved back by the term's offset in the phrase, are intersected,
and what they share is compared with the lists of all other terms. A phrase whose
terms all stand in place is an exact match; one that has most of them within a few
words of their places is a match by proximity.

A word is a run of digits, letters and characters beyond ASCII; letters A-Z count
as a-z. Equal terms and phrases are equal 64-bit hashes. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.storage import checkpoint, scratch_path

#: All ASCII characters but digits and letters end a word. They are listed one by
#: one, as regular expressions match listed characters many times faster than ranges.
_WORD = "[^" + "".join(rf"\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
#: Tables of up to this many short rows are sent to all executors; larger ones are joined by a shuffle.
_SMALL = 1_000_000


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def _term(word: Column) -> Column:
    lowered = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(F.when(F.lower(word) == word, word).otherwise(lowered))


def _sent_if_small(stored: DataFrame) -> DataFrame:
    return F.broadcast(stored) if stored.count() <= _SMALL else stored


def benchmark_phrases(benchmark: DataFrame, width: int = 10) -> DataFrame:
    """(item, phrase, terms) for every run of ``width`` words of each item; a shorter item is one phrase.

    ``item`` is the item_id as text, empty for null. Items without words have no phrases.
    """
    terms = F.transform(_words(F.col("text")), _term)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), terms.alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - width + 1))
    cut = items.select("item", F.explode(F.transform(starts, lambda at: F.slice("words", at, F.lit(width)))).alias("terms"))
    return cut.select("item", F.xxhash64("terms").alias("phrase"), "terms").dropDuplicates(["item", "phrase"])


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc, position) of the given terms in all texts, written to the shared checkpoint folder.

    ``doc`` stands for a row's doc_id and text together, see ``document_key``.
    """
    placed = docs.select(document_key().alias("doc"), F.posexplode(_words(F.col("text"))).alias("position", "word"))
    held = placed.select(_term(F.col("word")).alias("term"), "doc", "position").join(_sent_if_small(terms), "term", "left_semi")
    path = scratch_path(docs.sparkSession, "positional-index")
    held.write.parquet(path)
    return docs.sparkSession.read.schema("term long, doc long, position int").parquet(path)


def document_key() -> Column:
    """A key by which rows that share a doc_id, or have none, are still told apart unless they are equal."""
    return F.xxhash64("doc_id", "text")


def phrase_matches(index: DataFrame, phrases: DataFrame, slack: int = 2, least_share: float = 0.8) -> DataFrame:
    """Where phrases (phrase, terms) stand in the indexed texts: (phrase, doc, start, length, exact).

    Without ``exact``, the two rarest terms stand as far apart as in the phrase,
    and at least ``least_share`` of all terms within ``slack`` words of their places.
    A passage whose rare words were changed shows only in its other phrases.
    """
    uses = checkpoint(index.groupBy("term").agg(F.count("*").alias("uses")))
    words = phrases.select("phrase", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
    rarest = Window.partitionBy("phrase").orderBy(F.coalesce("uses", F.lit(0)), "offset")
    words = checkpoint(words.join(uses, "term", "left").withColumn("rank", F.row_number().over(rarest)))

    first = words.where("rank <= 2").select("term", "phrase", "length", "offset", "rank")
    lists = index.join(_sent_if_small(first), "term").where("position >= offset")
    shared = lists.groupBy("phrase", "length", "doc", (F.col("position") - F.col("offset")).alias("start")).agg(F.bit_or("rank").alias("ranks"))
    shared = checkpoint(shared.where("ranks = if(length = 1, 1, 3)").drop("ranks"))

    near = index.join(_sent_if_small(checkpoint(shared.select("doc").distinct())), "doc", "left_semi")
    places = shared.join(_sent_if_small(words.select("phrase", "offset", "term")), "phrase")
    places = places.withColumn("moved", F.explode(F.sequence(F.lit(-slack), F.lit(slack)))).withColumn("position", F.expr("start + offset + moved"))
    held = places.join(near, ["doc", "position", "term"]).groupBy("phrase", "doc", "start", "length", "offset").agg(F.min(F.abs("moved")).alias("moved"))
    counted = held.groupBy("phrase", "doc", "start", "length").agg(F.count("*").alias("held"), F.count_if(F.col("moved") == 0).alias("placed"))
    exact = F.col("placed") == F.col("length")
    return counted.where(F.col("held") >= F.col("length") * least_share).select("phrase", "doc", "start", "length", exact.alias("exact"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """How much of each text stands in the benchmark.

    A word is hit if it lies in an exact match of a phrase. Returns, one row per
    row of ``docs``: doc_id, n_words, n_hit, n_items (items with an exact match),
    items_sha256 (their ids as sorted text, comma-joined), contaminated (n_hit > 0)
    and n_near_items (further items matched by proximity only). Null and empty
    texts have no words. Benchmark rows that share an item_id are one item. Other
    columns are ignored; an empty table on either side is fine.
    """
    items = checkpoint(benchmark_phrases(benchmark, width))
    phrases = items.select("phrase", "terms").dropDuplicates(["phrase"])
    terms = checkpoint(phrases.select(F.explode("terms").alias("term")).distinct())
    matches = checkpoint(phrase_matches(positional_index(docs, terms), phrases))

    spans = matches.where("exact").groupBy("doc", "start").agg(F.max(F.expr("start + length")).alias("end"))
    before = Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = spans.select("doc", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("doc").agg(F.sum("fresh").alias("n_hit"))

    found = matches.groupBy("doc", "phrase").agg(F.max("exact").alias("exact")).join(_sent_if_small(items.select("phrase", "item")), "phrase")
    found = found.groupBy("doc", "item").agg(F.max("exact").alias("exact")).groupBy("doc").agg(
        F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item")))).alias("items"), F.count_if(~F.col("exact")).alias("n_near_items")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    read = docs.select("doc_id", document_key().alias("doc"), count(F.regexp_count("text", F.lit(_WORD))).alias("n_words"))
    return read.join(hits, "doc", "left").join(found, "doc", "left").select(
        "doc_id", "n_words", count(F.col("n_hit")).alias("n_hit"), count(F.array_size("items")).alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (count(F.col("n_hit")) > 0).alias("contaminated"), count(F.col("n_near_items")).alias("n_near_items"),
    )
