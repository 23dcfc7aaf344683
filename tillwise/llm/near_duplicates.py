"""Exact n-gram Jaccard self-join of whole texts by T-occurrence search.

Two documents link when their sets of word shingles reach a Jaccard threshold.
With A the larger set, that takes at least T = ceil(threshold * |A|) common
shingles, so of A's inverted lists the longest ones may be set aside and only
the short ones merged (DivideSkip). The search runs in two levels:

1. Across the cluster, each distinct set sends only its shortest lists' entries,
   so many that any linked pair meets at least ``MEETINGS`` times. Lists are
   merged by a shuffle and the meetings of a pair counted. Lists longer than
   ``LONG_LIST`` tie their members together instead of writing out pairs.
   Documents that may be linked end up in one cell.
2. In each cell the full sets are searched: short lists are merged into counts,
   the survivors are probed by binary search in the long ones, and documents
   reaching the required overlap are linked. Cells above ``CELL_SHINGLES`` are
   split into blocks that meet pairwise.

List lengths come from a fixed-size table of counters over all documents. They
only decide the order of the lists; whatever they are, no link is lost. Equal
shingles are equal 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import smallest_reachable
from tillwise.llm.word_hashes import mix, shingle_sets, slices
from tillwise.operators.storage import checkpoint

MEETINGS = 3
LONG_LIST = 32
CELL_SHINGLES = 4_000_000
COUNTER_BITS = 22
_BLOCK_BITS = 16


def _set_key(shingles: np.ndarray) -> np.uint64:
    """One value for a set, whatever its order."""
    return mix(np.array([mix(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))], np.uint64))[0]


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _describe(width: int):
    """Per document its set's size and key; then per task the counters of its distinct sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        counts = np.zeros(1 << COUNTER_BITS, np.int32)
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            ids = batch.column("doc_id").cast(pa.int64())
            lone = mix(ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64) + np.uint64(1))
            keys = [_set_key(s) if len(s) else k for s, k in zip(sets, lone)]
            fresh = [s for s, k in zip(sets, keys) if int(k) not in seen and not seen.add(int(k))]
            if fresh:
                counts += np.bincount(_counter(np.concatenate(fresh)), minlength=len(counts)).astype(np.int32)
            sizes = pa.array([len(s) for s in sets], pa.int64())
            none = pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())
            yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(np.array(keys, np.uint64).view(np.int64)), *none], ["doc_id", "n_shingles", "set_key", "block", "counts"])
        blocks = counts.clip(max=65_535).astype(np.uint16).reshape(-1, 1 << _BLOCK_BITS)
        held = [k for k in range(len(blocks)) if blocks[k].any()]
        gone = [pa.nulls(len(held), pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([*gone, pa.array(held, pa.int32()), pa.array([blocks[k].tobytes() for k in held], pa.binary())], ["doc_id", "n_shingles", "set_key", "block", "counts"])

    return run


def _add_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counters of each block that this task holds; keep their length class, one byte each."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
            sums.setdefault(block, np.zeros(1 << _BLOCK_BITS, np.int64))
            sums[block] += np.frombuffer(counts, np.uint16)
    classes = [(8 * np.log2(1 + s)).clip(max=255).astype(np.uint8).tobytes() for s in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(classes, pa.binary())], ["block", "counts"])


def _short_lists(width: int, percent: int, lengths):
    """The entries that each distinct set sends: its shingles of the shortest lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        table = lengths.value
        for batch in slices(batches):
            shingles, keys, sizes = [], [], []
            for s in shingle_sets(batch.column("text"), width):
                if len(s) <= MEETINGS or (key := int(_set_key(s))) in seen:
                    continue  # smaller sets link with equal ones only
                seen.add(key)
                sent = len(s) - -(-percent * len(s) // 100) + MEETINGS
                shingles.append(s[np.argsort(table[_counter(s)], kind="stable")[:sent]])
                keys.append(np.full(len(shingles[-1]), key, np.uint64))
                sizes.append(np.full(len(shingles[-1]), len(s), np.int32))
            if shingles:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(t)) for x, t in ((shingles, np.int64), (keys, np.int64), (sizes, np.int32))], ["shingle", "set_key", "size"])

    return run


def _meetings(percent: int):
    """Pairs that meet in the lists of one task, with the number of meetings. Input is sorted by shingle and set.

    Members of a long list are tied to its first member, which counts as enough meetings.
    """

    def pairs(shingle: np.ndarray, key: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
        lengths = np.diff(np.r_[starts, len(shingle)])
        long = np.repeat(lengths > LONG_LIST, lengths)
        first = np.repeat(starts, lengths)
        a, b, n = [key[first[long]]], [key[long]], [np.full(long.sum(), MEETINGS)]
        for step in range(1, LONG_LIST):
            i = np.flatnonzero((shingle[step:] == shingle[:-step]) & ~long[step:])
            if not len(i):
                break
            small, large = np.minimum(size[i], size[i + step]).astype(np.int64), np.maximum(size[i], size[i + step])
            i = i[100 * small >= percent * large]
            a.append(key[i]), b.append(key[i + step]), n.append(np.ones(len(i), np.int64))
        met = np.stack([np.concatenate(a), np.concatenate(b)], 1)
        met, times = met[met[:, 0] != met[:, 1]], np.concatenate(n)[met[:, 0] != met[:, 1]]
        met.sort(axis=1)
        order = np.lexsort((met[:, 1], met[:, 0]))
        met, times = met[order], times[order]
        heads = np.flatnonzero(np.r_[True, (met[1:] != met[:-1]).any(1)]) if len(met) else np.zeros(0, np.int64)
        times = np.add.reduceat(times, heads) if len(met) else times
        return pa.RecordBatch.from_arrays([pa.array(met[heads, 0]), pa.array(met[heads, 1]), pa.array(times.astype(np.int64))], ["u", "v", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            now = [batch.column(c).to_numpy() for c in ("shingle", "set_key", "size")]
            now = now if held is None else [np.concatenate(x) for x in zip(held, now)]
            if not len(now[0]):
                continue
            new = np.r_[True, (now[0][1:] != now[0][:-1]) | (now[1][1:] != now[1][:-1])]  # a set sent by several tasks
            now = [x[new] for x in now]
            last = int(np.searchsorted(now[0], now[0][-1]))
            if last:
                yield pairs(*(x[:last] for x in now))
            held = [x[last:] for x in now]
            if len(held[0]) > 100 * LONG_LIST:  # tie what is there; the first members stand for the list
                yield pairs(*held)
                held = [np.r_[x[: LONG_LIST + 1], x[-1:]] for x in held]
        if held is not None and len(held[0]):
            yield pairs(*held)

    return run


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the given sets as all pairs with a Jaccard index of percent / 100 or more would.

    Breadth first: each set searches the sets not reached so far. Its longest
    lists are set aside, the others merged into counts, and sets with enough
    of these are probed in the long lists.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    shingles = np.concatenate([*sets, np.zeros(0, np.uint64)])
    order = np.argsort(shingles, kind="stable")
    owners = np.repeat(np.arange(len(sets)), sizes)[order]
    shingles = shingles[order]
    heads = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]]) if len(shingles) else np.zeros(0, np.int64)
    keys, ends = shingles[heads], np.r_[heads[1:], len(shingles)]
    unreached = sizes > 0
    links = []

    def search(q: int) -> np.ndarray:
        lists = np.searchsorted(keys, sets[q])
        lengths = ends[lists] - heads[lists]
        need = -(-percent * int(sizes[q]) // 100)
        aside = min(need - 1, int(need / (1 + math.log2(1 + lengths.max()))))
        lists = lists[np.argsort(lengths, kind="stable")]
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
        common = np.bincount(np.concatenate([owners[heads[k] : ends[k]] for k in short]), minlength=len(sets))
        found = np.flatnonzero((common >= need - aside) & unreached)
        common = common[found]
        for k in long:
            if not len(found):
                break
            held = owners[heads[k] : ends[k]]
            at = np.searchsorted(held, found)
            common += held[np.minimum(at, len(held) - 1)] == found
        return found[100 * common >= percent * (sizes[q] + sizes[found] - common)]

    for start in range(len(sets)):
        if not unreached[start]:
            continue
        unreached[start] = False
        frontier = [start]
        while frontier and unreached.any():
            q = frontier.pop()
            for m in search(q).tolist():
                unreached[m] = False
                links.append((q, m))
                frontier.append(m)
    return links


def _search_cell(width: int, percent: int):
    def run(cell: pa.Table) -> pa.Table:
        ids = cell.column("doc_id").to_pylist()
        sets = [s for chunk in cell.column("text").chunks for s in shingle_sets(chunk, width)]
        links = linked_pairs(sets, percent)
        return pa.table({"u": pa.array([ids[a] for a, _ in links], pa.int64()), "v": pa.array([ids[b] for _, b in links], pa.int64())})

    return run


def _only_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents that may be among ``ids``: a bit table of fixed size keeps most others out of the shuffle."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24))
    word, bit = F.shiftright(slot, 6), F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) as int))")
    bits = ids.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    near = docs.select("doc_id", "text", word.alias("word"), bit.alias("bit")).join(F.broadcast(bits), "word")
    return near.filter(F.col("bits").bitwiseAND(F.col("bit")) != 0).select("doc_id", "text")


def _spread(info: DataFrame, found: DataFrame) -> DataFrame:
    """``info`` joined to ``found`` by set_key. Sets with over a thousandth of all rows, of which
    there are under a thousand, are sent to their copies, so that no task has to take all of these.
    """
    rows = found.agg(F.sum("copies")).first()[0] or 0
    frequent = F.broadcast(found.where(F.col("copies") * 1000 > rows))
    rest = info.join(frequent, "set_key", "left_anti").join(found, "set_key")
    return info.join(frequent, "set_key").unionByName(rest)


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard index of percent / 100 or more.

    ``docs`` has doc_id (integer) and text; other columns are ignored. Returns
    doc_id, n_shingles (size of the set) and component_id (the smallest doc_id
    reachable over links, itself included), one row per input row. Letters A-Z
    count as a-z. A text shorter than ``width`` words is one shingle. Null,
    empty and wordless texts have no shingles and link with nothing.
    """
    if percent <= 75:
        raise ValueError("percent must be above 75: below, sets of three shingles could link with larger ones")
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    told = checkpoint(docs.mapInArrow(_describe(width), "doc_id long, n_shingles long, set_key long, block int, counts binary"))
    info = told.filter("block is null").select("doc_id", "n_shingles", "set_key")
    counters = told.filter("block is not null").select("block", "counts").repartition("block")
    lengths = np.zeros((1 << (COUNTER_BITS - _BLOCK_BITS), 1 << _BLOCK_BITS), np.uint8)
    for row in counters.mapInArrow(_add_counters, "block int, counts binary").toLocalIterator():
        lengths[row.block] = np.frombuffer(row.counts, np.uint8)
    shared = spark.sparkContext.broadcast(lengths.ravel())

    classes = info.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size"), F.count("*").alias("copies"))
    entries = docs.mapInArrow(_short_lists(width, percent, shared), "shingle long, set_key long, size int")
    lists = entries.repartition("shingle").sortWithinPartitions("shingle", "set_key")
    met = lists.mapInArrow(_meetings(percent), "u long, v long, n long").groupBy("u", "v").agg(F.sum("n").alias("n"))
    cells = checkpoint(smallest_reachable(met.filter(F.col("n") >= MEETINGS)).join(classes, F.col("node") == F.col("set_key")).select("component", F.col("first_id").alias("doc_id"), "size"))

    blocks = cells.groupBy("component").agg(F.ceil(F.sum("size") / CELL_SHINGLES).cast("int").alias("blocks"))
    placed = cells.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("doc_id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    texts = _only_with_ids(docs, cells).join(placed, "doc_id")
    links = texts.groupBy("component", "i", "j").applyInArrow(_search_cell(width, percent), "u long, v long")

    groups = smallest_reachable(links).withColumnRenamed("node", "first_id")
    found = classes.select("set_key", "first_id", "copies").join(groups, "first_id", "left")
    found = checkpoint(found.select("set_key", F.coalesce("component", "first_id").alias("component_id"), "copies"))
    return _spread(info, found).select("doc_id", "n_shingles", "component_id")
