"""Mix document sources to target weights by Poisson replication."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.storage import checkpoint

#: Largest mean of a single draw; e to the minus this is still an exact double.
MOST_MEAN = 500.0
#: Sources up to this number are looked up where the documents are.
MOST_BROADCAST = 10_000


def _draw(seed: int, *columns: str):
    """A number in [0, 1) that depends on nothing but the seed and the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, total: float | None = None) -> DataFrame:
    """(source, rate): how often a document of each source is to appear on average.

    A source's expected share of the output is its weight over the weights of
    the sources present. Without ``weights`` all sources weigh the same; with
    them, sources that are not named weigh nothing. ``total`` is the expected
    number of output documents, by default the number of input documents. A
    null source is a source of its own, named "".
    """
    if weights is not None and any(not math.isfinite(w) or w < 0 for w in weights.values()):
        raise ValueError("weights must be finite and not negative")
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.lit(1.0))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        weighed = sizes.join(given, "source", "left").fillna(0.0, ["weight"])
    sums = weighed.agg(F.sum("weight").alias("weights"), F.sum("n").alias("all"))
    wanted = F.lit(total) if total is not None else F.col("all")
    rate = F.when(F.col("weights") > 0, F.col("weight") / F.col("weights") * wanted / F.col("n")).otherwise(0.0)
    return weighed.crossJoin(F.broadcast(sums)).select("source", rate.alias("rate"))  # sums is one row


def _distribution(rate):
    """Values of the Poisson distribution function at 0, 1, 2, ... until nothing is left in double precision."""
    first = F.exp(-rate)
    start = F.struct(first.alias("p"), first.alias("below"), F.array(first).alias("all"))

    def step(a, k):
        p = a["p"] * rate / k
        return F.struct(p.alias("p"), (a["below"] + p).alias("below"), F.concat(a["all"], F.array(a["below"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")), start, step)["all"]


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, total: float | None = None, seed: int = 0) -> DataFrame:
    """Repeat or drop documents so that each source gets its share, then shuffle all of them.

    Every document draws its number of copies from a Poisson distribution whose
    mean is its source's repetition rate (see ``repetition_rates``): a hash of
    seed and doc_id, read as a number in [0, 1), is looked up in the
    distribution function. A rerun or a retried task so gives the same copies,
    and rows with the same doc_id get the same number. A rate above
    ``MOST_MEAN`` is the sum of several draws with smaller means.

    Copies are whole rows with the columns of ``docs``, in any number and of
    any name. They are dealt over partitions and ordered within them by a hash
    of doc_id and copy, so neither a large source nor a much repeated document
    gathers in one place. An empty table gives an empty one.
    """
    rates = repetition_rates(docs, weights, total)
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / MOST_MEAN)).cast("int")
    rates = checkpoint(rates.select("source", parts.alias("draws"), _distribution(F.col("rate") / parts).alias("below")))
    if rates.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        rates = F.broadcast(rates)  # else Spark joins by source and splits a large one
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.coalesce("source", F.lit("")).alias("source")).join(rates, "source")
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")),
        F.lit(0),
        lambda n, k: n + F.size(F.filter("below", lambda b: b <= _draw(seed, F.col("doc_id"), k))),
    )
    repeated = rows.withColumn("copies", copies).filter("copies > 0").select("row", "doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    place = F.xxhash64(F.lit(seed), F.lit("place"), "doc_id", "copy")
    dealt = repeated.select("row", place.alias("place")).repartition("place").sortWithinPartitions("place")
    return dealt.select("row.*")
