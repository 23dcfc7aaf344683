"""Personal data in texts: fixed patterns first, then identifiers learned from their contexts.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and checked (ranges, Luhn sum, digit counts), as are tokens, passwords and
keys by what names them. They seed a bootstrap: a mention is such a match, or else a group of numbers or a word with a digit or
an @, and its lexical patterns are the words before and after it. Patterns and mentions form a graph
that Spark scores in turns; a mention becomes an ``id`` span when one of the
patterns around it is held almost only by known identifiers. Everything is built from
SQL functions. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.storage import checkpoint

#: Patterns in order of precedence at the same start. Loops are possessive, so
#: a long run of digits or dots neither backtracks nor exhausts the stack. An
#: address is only tried where a run of its characters starts or a match ended.
#: Characters are listed one by one where patterns look at every character, as
#: regular expressions match listed ones many times faster than ranges.
_HOST = ascii_letters + digits + "-"
_USER = "._%+" + _HOST
PATTERNS = {
    "email": rf"(?:\G|(?<![{_USER}]))[{_USER}]++@[{_HOST}]++(?:\.[{_HOST}]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A value given to something that is named like a credential.
_SECRET_NAME = "token|secret|password|passwd|api[_-]?key|access[_-]?key"
_SECRET = rf"(?<![\w+/-])(?=[\w+/-]{{16}})(?i)(?<=(?:{_SECRET_NAME})[\"']?\s{{0,3}}[=:]\s{{0,3}}[\"']?)[\w+/=-]++"
KINDS = (*PATTERNS, "secret", "id")
#: What may be an identifier of no fixed pattern: numbers in groups set apart by
#: single blanks, or any word with a digit or an @.
_GROUP = r"[(+]?+[0-9][0-9()-]*+"
_SPACE = r" \t\n\x0B\f\r"
_START = rf"(?<![^{_SPACE}])"
_CANDIDATE = rf"{_START}{_GROUP}(?: {_GROUP}(?=[^\s\p{{L}}\p{{N}}]*+(?!\S)))++|{_START}[^{_SPACE}{digits}@]*+[{digits}@][^{_SPACE}]*+"
#: Stands for a character of a known span: neither space nor part of a word.
_HIDDEN = "\ue000"
#: What separates words.
_NO_WORD = "[" + "".join(rf"\x{c:02X}" for c in range(256) if not (chr(c).isalnum() or chr(c) == "_")) + rf"\u2000-\u206F\u3000-\u303F{_HIDDEN}]+"
_WORD = "[^" + _NO_WORD[1:]
_PARTS = "array<struct<gap:string,start:int,end:int,found:string>>"
_FOUND = "array<struct<start:int,rank:int,end:int,found:string,left:string,right:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their positions and the text before each: array of (gap, start, end, found).

    A last element without a match stands for the rest of the text. Positions
    are sums over all earlier parts. They are added up in blocks of about the
    square root of their number, as an array that grows costs its length each time.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def add(state: Column, part: Column) -> Column:
        start = state["end"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(part["gap"].alias("gap"), start.alias("start"), end.alias("end"), part["found"].alias("found"))
        return F.struct(end.alias("end"), F.concat(state["parts"], F.array(span)).alias("parts"))

    def join(state: Column, block: Column) -> Column:
        moved = F.struct(state["end"].alias("by"), block["parts"].alias("parts"))
        return F.struct((state["end"] + block["end"]).alias("end"), F.concat(state["blocks"], F.array(moved)).alias("blocks"))

    def blocks_of(parts: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(parts))).cast("int")
        start = F.struct(F.lit(0).alias("end"), F.array().cast(_PARTS).alias("parts"))
        return F.transform(F.sequence(F.lit(0), F.size(parts) - 1, size), lambda at: F.aggregate(F.slice(parts, at + 1, size), start, add))

    def shift(block: Column) -> Column:
        move = lambda p: F.struct(p["gap"].alias("gap"), (p["start"] + block["by"]).alias("start"), (p["end"] + block["by"]).alias("end"), p["found"].alias("found"))
        return F.transform(block["parts"], move)

    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<struct<by:int,parts:{_PARTS}>>").alias("blocks"))
    # the outer array of one element gives the parts a name, so that they are found once
    joined = F.transform(F.array(parts), lambda held: F.aggregate(blocks_of(held), start, join)["blocks"])
    return F.flatten(F.transform(F.element_at(joined, 1), shift))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _NO_WORD), lambda w: w != "")


def _spans(text: Column, pattern: str, kind: str, is_valid: Callable[[Column], Column], near: bool) -> Column:
    """Matches that pass ``is_valid``, as ``_FOUND``; with ``near``, each has the words before and after it."""

    def of(parts: Column) -> Column:
        def span(m: Column, i: Column) -> Column:
            if near:
                first = lambda near: F.regexp_extract(near, _WORD, 0)
                after = F.get(parts, i + 1)
                before = F.concat(F.coalesce(F.get(parts, i - 1)["found"], F.lit("")), m["gap"])
                left = F.lower(F.reverse(first(F.reverse(before))))
                right = F.lower(first(F.concat(after["gap"], F.coalesce(after["found"], F.lit("")))))
            else:
                left = right = F.lit(None).cast("string")
            found = (m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"), m["found"].alias("found"))
            return F.when(m["found"].isNotNull() & is_valid(m["found"]), F.struct(*found, left.alias("left"), right.alias("right")))

        return F.filter(F.transform(parts, span), lambda m: m.isNotNull())

    return F.element_at(F.transform(F.array(_matches(text, pattern)), of), 1)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(places, F.lit(0), lambda a, d: a + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _is_valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")).between(0, 3) & (F.right(p, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(found)).between(12, 19) & _passes_luhn(_digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def base_spans(text: Column, near: bool = False) -> Column:
    """Checked pattern matches, ordered by start and kind: array of (start, rank, end, found, left, right).

    ``rank`` indexes ``KINDS``; ``left`` and ``right`` are the words around a match if ``near`` is set.
    """
    none = F.array().cast(_FOUND)
    has = {"email": text.contains("@")}
    checked = lambda k: _spans(text, PATTERNS[k], k, lambda found: _is_valid(k, found), near)
    return F.array_sort(F.concat(*(F.when(has.get(k, text.rlike("[0123456789]")), checked(k)).otherwise(none) for k in PATTERNS)))


def secret_spans(text: Column, near: bool = False) -> Column:
    """Values of tokens, passwords and keys: at least 16 characters with digits and letters."""
    mixed = lambda found: found.rlike("[0-9]") & found.rlike("[A-Za-z]")
    assigned = text.contains("=") | text.contains(":")
    named = assigned & F.lower(text).rlike(f"(?:{_SECRET_NAME})[\"']?\\s{{0,3}}[=:]")
    return F.when(named, _spans(text, _SECRET, "secret", mixed, near)).otherwise(F.array().cast(_FOUND))


def _replaced(text: Column, spans: Column, write: Callable[[Column, Column], Column]) -> Column:
    """``text`` with each span replaced by ``write(span, start)``.

    Where spans overlap, the later one starts where the earlier one ends. Spans
    are taken in blocks, each with its own piece of the text, as finding a
    position takes as long as the text before it.
    """
    size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(spans))).cast("int"))

    def written(piece: Column, begin: Column, block: Column) -> Column:
        def cut(state: Column, s: Column) -> Column:
            start = F.greatest(s["start"], state["end"])
            gap = F.substr(piece, state["end"] - begin + 1, start - state["end"])
            return F.when(s["end"] <= state["end"], state).otherwise(F.struct(s["end"].alias("end"), F.concat(state["text"], gap, write(s, start)).alias("text")))

        return F.aggregate(block, F.struct(begin.alias("end"), F.lit("").alias("text")), cut)["text"]

    def add(state: Column, at: Column) -> Column:
        block = F.slice(spans, at + 1, size)
        end = F.greatest(state["end"], F.array_max(F.transform(block, lambda s: s["end"])))
        piece = F.array(F.substr(text, state["end"] + 1, end - state["end"]))
        return F.struct(end.alias("end"), F.concat(state["texts"], F.transform(piece, lambda p: written(p, state["end"], block))).alias("texts"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("texts"))
    whole = lambda state: F.concat(F.array_join(state["texts"], ""), F.substr(text, state["end"] + 1))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(F.sequence(F.lit(0), F.size(spans) - 1, size), start, add, whole))


def _candidates(text: Column, known: Column) -> Column:
    """Possible identifiers outside the known spans, without punctuation around them, as ``_FOUND``."""
    hidden = _replaced(text, known, lambda s, start: F.repeat(F.lit(_HIDDEN), s["end"] - start))

    def trim(m: Column) -> Column:
        # a bracket stays if a group of digits in brackets begins a number
        body = F.regexp_replace(m["found"], r"^(?:(?!\([0-9]++\)[ -]?[0-9])[^\p{L}\p{N}+])++", "")
        start = m["end"] - F.length(body)
        found = F.regexp_replace(body, r"(?<![^\p{L}\p{N}])[^\p{L}\p{N}]++$", "")
        return F.struct(start.alias("start"), m["rank"].alias("rank"), (start + F.length(found)).alias("end"), found.alias("found"), m["left"].alias("left"), m["right"].alias("right"))

    apart = lambda found: ~found.contains(_HIDDEN)
    return F.filter(F.transform(_spans(hidden, _CANDIDATE, "id", apart, near=True), trim), lambda m: m["found"] != "")


def _telling_patterns(edges: DataFrame, texts: DataFrame, least_seeds: int) -> DataFrame:
    """(pattern, clearness) of the contexts that hold at least ``least_seeds`` known identifiers.

    Clearness is the share of a pattern's instances beyond those that chance
    (three standard deviations above its mean) puts beside so common a word:
    1 for a word that only occurs beside mentions, 0 for an article.
    """
    words = texts.select(F.explode(_words(F.col("text"))).alias("word")).groupBy(F.xxhash64("word").alias("word")).agg(F.count("*").alias("uses"))
    words = checkpoint(words)
    all_uses = words.agg(F.sum("uses")).first()[0] or 0
    all_mentions = edges.agg(F.sum("times") / 2).first()[0] or 0
    usual = max(all_uses - all_mentions, 1) / max(all_mentions, 1)
    patterns = edges.groupBy("pattern", "word").agg(F.sum("times").alias("times"), F.count("*").alias("instances"), F.count_if("known").alias("seeds"))
    chance = F.greatest(F.lit(0), F.col("uses") - F.col("times")) / usual
    patterns = patterns.filter(F.col("seeds") >= least_seeds).join(words, "word")
    return checkpoint(patterns.select("pattern", (1 - (chance + 3 * F.sqrt(chance)) / F.col("instances")).alias("clearness")).filter("clearness > 0"))


def _learned(mentions: DataFrame, texts: DataFrame, least_score: float, least_seeds: int, rounds: int) -> DataFrame:
    """The unknown mentions that are identifiers: (row, start, end, found).

    A pattern is a word before or after mentions of any shape. Its confidence is
    the mean score of its distinct instances, with one imagined instance of
    score 0, times its clearness. An instance's score is the confidence of its
    surest pattern; known identifiers keep a score of 1. After the last round
    each mention is judged by its own surest pattern, and the share of known
    identifiers among mentions of its shape takes away up to half of the
    remaining doubt. What is an identifier in half of its places is one in all,
    so a number such as 3 is not taken everywhere for one place.
    """
    shape = F.regexp_replace(F.regexp_replace("found", "[0-9]+", "9"), r"\p{L}+", "a")
    mentions = mentions.withColumn("instance", F.xxhash64("found")).withColumn("shape", F.xxhash64(shape))
    sides = F.explode(F.array(F.struct(F.lit("before").alias("side"), F.col("left").alias("word")), F.struct(F.lit("after").alias("side"), F.col("right").alias("word"))))
    placed = mentions.withColumn("context", sides).filter("context.word <> ''").withColumn("pattern", F.xxhash64("context"))
    edges = placed.groupBy("instance", "shape", "pattern", F.xxhash64("context.word").alias("word")).agg(F.max("known").alias("known"), F.count("*").alias("times"))
    edges = checkpoint(edges)
    shapes = edges.groupBy("shape").agg((F.count_if("known") / (F.count("*") + 1)).alias("likeness"))
    telling = checkpoint(edges.join(_telling_patterns(edges, texts, least_seeds), "pattern"))
    scores = telling.filter("not known").select("instance", F.lit(0.0).alias("score")).distinct()
    for _ in range(rounds):
        held = telling.join(scores, "instance", "left").withColumn("score", F.when(F.col("known"), 1.0).otherwise(F.coalesce("score", F.lit(0.0))))
        patterns = held.groupBy("pattern").agg((F.max("clearness") * F.sum("score") / (F.count("*") + 1)).alias("confidence"))
        scores = telling.filter("not known").join(patterns, "pattern").groupBy("instance").agg(F.max("confidence").alias("score"))
    place = ["row", "start", "end", "found"]
    judged = placed.filter("not known").join(patterns, "pattern").groupBy(*place, "instance", "shape").agg(F.max("confidence").alias("score")).join(shapes, "shape")
    sure = checkpoint(judged.filter(F.col("score") + (1 - F.col("score")) * F.col("likeness") / 2 >= least_score).select(*place, "instance"))
    unknown = mentions.filter("not known")
    mostly = unknown.groupBy("instance").agg(F.count("*").alias("places")).join(sure.groupBy("instance").agg(F.count("*").alias("sure")), "instance").filter("2 * sure >= places")
    return sure.select(place).union(unknown.join(mostly, "instance", "left_semi").select(place)).distinct()


def _row_key() -> Column:
    """Tells rows that share a doc_id, or have none, apart by their text. Equal rows have equal spans."""
    return F.struct(F.xxhash64("doc_id", "text").alias("row"), F.hash("text").alias("text"))


def private_spans(docs: DataFrame, least_score: float = 0.8, least_seeds: int = 5, rounds: int = 3) -> DataFrame:
    """Spans of personal data in each document.

    Returns doc_id, key (of the row, see ``_row_key``), base (pattern matches),
    secrets (credentials) and learned (``id`` spans that overlap none of them),
    arrays of (start, rank, end, found, left, right). Null and empty texts have
    none. Rows with the same doc_id are kept apart. Other columns are ignored;
    an empty table gives an empty one.
    """
    found = docs.select("doc_id", _row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    found = found.withColumn("base", base_spans(text, near=True)).withColumn("secrets", secret_spans(text, near=True))
    found = found.withColumn("known", F.array_sort(F.concat("base", "secrets")))
    unknown = F.when(text.rlike("[0123456789@]"), _candidates(text, F.col("known"))).otherwise(F.array().cast(_FOUND))
    rows = checkpoint(found.select("doc_id", "key", "base", "secrets", unknown.alias("unknown"), F.monotonically_increasing_id().alias("row")))
    listed = rows.select("row", F.inline(F.concat("base", "secrets", "unknown"))).withColumn("known", F.col("rank") < KINDS.index("id")).drop("rank")
    new = _learned(listed, docs.select("text"), least_score, least_seeds, rounds)
    no_word = F.lit(None).cast("string")
    span = F.struct("start", F.lit(KINDS.index("id")).alias("rank"), "end", "found", no_word.alias("left"), no_word.alias("right"))
    new = new.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("learned"))
    none = F.array().cast(_FOUND)
    return rows.join(new, "row", "left").select("doc_id", "key", "base", "secrets", F.coalesce("learned", none).alias("learned"))


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1)
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["end"].cast("string"))))


def private_data_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the written pattern matches), spans, n_id, n_secret."""
    found = private_spans(docs)
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id",
        *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(PATTERNS)),
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.array_sort(F.concat("base", "secrets", "learned"))).alias("spans"),
        F.size("learned").cast("long").alias("n_id"),
        F.size("secrets").cast("long").alias("n_secret"),
    )


def redact_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``[EMAIL]``.

    All columns stay; texts without spans, nulls included, stay as they are.
    Where spans overlap, the earlier one is replaced as a whole and the later
    one from where it ends. Rows that share a doc_id are masked each by the
    spans of its own text.
    """
    learned = private_spans(docs).filter(F.size("learned") > 0).dropDuplicates(["key"]).select("key", "learned")
    rows = docs.select(F.struct("*").alias("row"), _row_key().alias("key")).join(learned, "key", "left")
    text = F.col("row.text")
    whole_text = F.coalesce(text, F.lit(""))
    spans = F.array_sort(F.concat(base_spans(whole_text), secret_spans(whole_text), F.coalesce("learned", F.array().cast(_FOUND))))
    label = lambda s: F.element_at(F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS)), s["rank"] + 1)
    whole = _replaced(text, spans, lambda s, start: label(s))
    return rows.select(*(whole.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
