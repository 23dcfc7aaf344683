"""What each quality filter removes in every order in which the filters may run.

Which filters a text fails does not depend on their order, so the texts are read
once and counted by the set of filters they fail: a cell per set, at most 2^n. A
recursive query then extends every order by each filter not used yet, carries the
bits of the filters applied so far, and meets each cell at every step.
"""

from __future__ import annotations

from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters are listed one by one, as ranges take many times longer to match.
_WORD = r"[^\x20\x09\x0A\x0B\x0C\x0D]+"

#: One row per order of some filters and cell, with the bits of the filters before
#: the last one. ``applied`` ends with the last one's bit, which is ``own``.
_STEPS = """
WITH RECURSIVE steps (prefix, step, applied, own, mask) AS (
    SELECT CAST('' AS STRING), 0, 0, 0, mask FROM {cells}
    UNION ALL
    SELECT concat(prefix, letter), step + 1, applied | bit, bit, mask
    FROM steps JOIN {filters} ON applied & bit = 0
)
SELECT prefix, step, mask,
    mask & applied = 0 AS kept,
    mask & own <> 0 AND mask & (applied ^ own) = 0 AS removed,
    mask & own <> 0 AND mask & (applied ^ own) <> 0 AS redundant,
    mask = own AS alone
FROM steps WHERE step > 0
"""


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions that depend on a text alone, by letter.

    A: under 200 words; B: fewer distinct words than half of all words; C: over
    3 % capital letters A-Z; D: holds one of ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.regexp_replace(text, f"[{ascii_uppercase}]+", ""))
    return {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _bits(conditions: dict[str, Column]) -> Column:
    """The failed conditions as one number, a bit for each in order."""
    return sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(conditions.values())), F.lit(0)).cast("int")


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by language (``part``) and by the filters they fail (``mask``).

    Bits 1 to 8 stand for A to D of ``text_filters``, and 16 for E: a copy of a
    text with a smaller doc_id. Of rows without an id, or that share one, a text
    keeps a single row. Returns part, mask, docs, good (labelled quality 1) and
    toxic (labelled toxic 1). Null texts count as empty, and null languages as
    the empty string; documents without a label count as neither.

    Copies fail the same filters but for E, so they are counted by text, part
    and label before they are shuffled, and no group of copies fills a task.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.md5(text).alias("content"), _bits(text_filters(text)).alias("mask"))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    is_one = lambda c: F.coalesce(F.col(c) == 1, F.lit(False)).alias(c)
    marked = read.join(marks, "doc_id", "left").select("doc_id", "part", "content", "mask", is_one("quality"), is_one("toxic"))
    copies = marked.groupBy("content", "part", "mask", "quality", "toxic").agg(F.count("*").alias("docs"), F.min("doc_id").alias("first_id"))
    of_text = Window.partitionBy("content").orderBy(F.col("first_id").asc_nulls_last(), "part", "quality", "toxic")
    is_first = (F.row_number().over(of_text) == 1).cast("long")
    split = copies.withColumn("first", is_first).select(
        "part", "quality", "toxic",
        F.inline(F.array(
            F.struct(F.col("mask").alias("mask"), F.col("first").alias("docs")),
            F.struct((F.col("mask") + 16).alias("mask"), (F.col("docs") - F.col("first")).alias("docs")),
        )),
    )
    count = lambda flag: F.sum(F.when(F.col(flag), F.col("docs")).otherwise(0))
    return split.where("docs > 0").groupBy("part", "mask").agg(F.sum("docs").alias("docs"), count("quality").alias("good"), count("toxic").alias("toxic"))


def order_effects(cells: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """What each step of every order of the filters does to each part.

    ``cells`` is what ``failure_cells`` returns; ``letters`` names the bits of
    its masks from the lowest. Returns part, filter_order, step (from 1; its
    filter is that letter), kept, removed, redundant (fails the filter but went
    before), unique_fails (fails this filter only), good_lost, toxic_lost and
    shapley (what the filter removes, summed over all orders). Every part has a
    row for each order and step; without cells there are none.
    """
    spark = cells.sparkSession
    filters = F.broadcast(spark.createDataFrame([(letter, 1 << k) for k, letter in enumerate(letters)], "letter string, bit int"))
    masks = spark.range(1 << len(letters)).select(F.col("id").cast("int").alias("mask"))
    steps = spark.sql(_STEPS, cells=masks, filters=filters)
    count = lambda flag, of="docs": F.coalesce(F.sum(F.when(F.col(flag), F.col(of))), F.lit(0)).cast("long")
    by_prefix = steps.join(cells, "mask").groupBy("part", "prefix", "step").agg(
        count("kept").alias("kept"), count("removed").alias("removed"), count("redundant").alias("redundant"),
        count("alone").alias("unique_fails"), count("removed", "good").alias("good_lost"), count("removed", "toxic").alias("toxic_lost"),
    )
    orders = steps.where(F.col("step") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    cuts = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("at"))
    cuts = cuts.select("filter_order", F.substring("filter_order", F.lit(1), F.col("at")).alias("prefix"))
    of_filter = Window.partitionBy("part", F.right("prefix", F.lit(1)))
    rows = by_prefix.join(F.broadcast(cuts), "prefix")
    return rows.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(of_filter).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``order_effects`` of the five filters on ``docs`` (doc_id, text, lang); other columns are ignored."""
    return order_effects(failure_cells(docs, labels))
