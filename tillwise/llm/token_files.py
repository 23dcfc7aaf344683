"""Token ids of documents in flat binary files.

A set of files is a folder with ``tokens-NNNNN.bin`` (ids of consecutive
documents as little-endian unsigned integers, 16 bits wide if the vocabulary
fits, else 32), ``offsets-NNNNN.bin`` (one 64-bit offset per document within its
file, and the end) and ``ids-NNNNN.bin`` (document ids, 64 bits). Files follow
each other in order; the position of a file's first token in the whole is the
sum of the lengths before it. Readers map the files into memory, so a document
is a slice.

The folder may lie in any store that pyarrow's file systems reach, and all
executors must reach it. A file is written under a name of its task attempt and
then renamed, so a repeated task replaces it by the same bytes.
"""

from __future__ import annotations

import itertools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.operators.storage import scratch_path

_CACHED_PIECES = 1_000_000
_CLOSING = ".,;:!?#$%&*"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


class TextEncoder:
    """Encodes whole texts piece by piece, with the ids that the tokenizer gives for the whole.

    The tokenizer must drop spaces, ignore the case of letters, and never join
    letters with the punctuation after them. Then what stands between two spaces
    is encoded by itself, closing punctuation apart from the word. Pieces recur,
    and their ids are kept for up to ``_CACHED_PIECES`` of them.
    """

    def __init__(self, path: str, dtype: str):
        self.tokenizer, self.dtype = Tokenizer.from_file(path), np.dtype(dtype)
        probe = "Ab cde, Fgh"
        apart = [t.id for w in ("ab", "cde", ",", "fgh") for t in self.tokenizer.model.tokenize(w)]
        if self.tokenizer.encode(probe, add_special_tokens=False).ids != apart:
            raise ValueError(f"{path} does not encode words one by one")
        self.known: dict[str, bytes] = {}

    def _add(self, pieces: list[str]) -> None:
        """Learn the ids of new pieces. ASCII letters need no normalising, so they go to the model directly."""
        model, plain, other = self.tokenizer.model, [], []
        for piece in pieces:
            (plain if piece.isascii() and piece.isalpha() else other).append(piece)
        ids = [[t.id for t in model.tokenize(piece.lower())] for piece in plain]
        ids += [found.ids for found in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        stored = np.fromiter(itertools.chain.from_iterable(ids), self.dtype).tobytes()
        ends = itertools.accumulate((len(i) * self.dtype.itemsize for i in ids), initial=0)
        self.known.update((piece, stored[a:b]) for piece, (a, b) in zip(plain + other, itertools.pairwise(ends)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as they are stored."""
        known = self.known
        if len(known) > _CACHED_PIECES:
            known.clear()
        pieces = [t.replace("\n", " ").split(" ") for t in texts]
        new = set(itertools.chain.from_iterable(pieces)).difference(known)
        split = {p: (w, p[len(w) :]) for p in new if (w := p.rstrip(_CLOSING)) != p and w[-1:].lower().isalpha()}
        self._add(list({q for p in new for q in split.get(p, (p,)) if q not in known}))
        known.update((p, known[word] + known[end]) for p, (word, end) in split.items())
        return [b"".join(map(known.__getitem__, p)) for p in pieces]


_encoders: dict[tuple[str, str], TextEncoder] = {}


def _encoder(path: str, dtype: str) -> TextEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark keeps all cores busy with tasks
    if (path, dtype) not in _encoders:
        _encoders[path, dtype] = TextEncoder(path, dtype)
    return _encoders[path, dtype]


def _write_part(folder: str, tokenizer_path: str, end_id: int, dtype: str):
    """Write the documents of one partition, which come in order, and report the file's size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        encoder, end = _encoder(tokenizer_path, dtype), np.array([end_id], dtype).tobytes()
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        ids, lengths = [], []
        made = f"{root}/tokens-{part:05d}.{attempt}"
        with store.open_output_stream(made) as out:
            for batch in batches:
                for start in range(0, batch.num_rows, 500):
                    some = batch.slice(start, 500)
                    ids.append(some.column("doc_id").to_numpy().astype("<i8"))
                    for tokens in encoder.encode(some.column("text").to_pylist()):
                        lengths.append((len(tokens) + len(end)) // len(end))
                        out.write(tokens + end)
        offsets = np.zeros(len(lengths) + 1, "<u8")
        np.cumsum(lengths, out=offsets[1:])
        for name, values in (("offsets", offsets), ("ids", np.concatenate([*ids, np.zeros(0, "<i8")]))):
            with store.open_output_stream(f"{root}/{name}-{part:05d}.{attempt}") as out:
                out.write(values.tobytes())
        for name in ("tokens", "offsets", "ids"):
            store.move(f"{root}/{name}-{part:05d}.{attempt}", f"{root}/{name}-{part:05d}.bin")
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([len(lengths)]), pa.array([int(offsets[-1])])], ["part", "docs", "tokens"])

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Encode all texts, in ascending order of doc_id, into a new ``folder``.

    Every document ends with ``end_id``; a null or empty text is that alone.
    Returns the files: part, docs, tokens and base, the number of tokens in all
    files before. This is one small row per partition. ``docs`` has doc_id and
    text; other columns are ignored, and rows with the same doc_id stay apart.
    """
    spark = docs.sparkSession
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    wide = max(Tokenizer.from_file(tokenizer_path).get_vocab_size() - 1, end_id) > 0xFFFF
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranged = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id").sortWithinPartitions("doc_id")
    write = _write_part(folder, tokenizer_path, end_id, "<u4" if wide else "<u2")
    parts = sorted(ranged.mapInArrow(write, "part long, docs long, tokens long").collect())
    bases = itertools.accumulate((p.tokens for p in parts), initial=0)
    table = [(p.part, p.docs, p.tokens, base, 4 if wide else 2) for p, base in zip(parts, bases)]
    return spark.createDataFrame(table, "part long, docs long, tokens long, base long, width int")


def _read_parts(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)

        def held(name: str, part: int, dtype: str) -> np.ndarray:
            path = f"{root}/{name}-{part:05d}.bin"
            if not store.get_file_info(path).size:
                return np.zeros(0, dtype)
            if isinstance(store, fs.LocalFileSystem):
                return np.memmap(path, dtype, "r")
            with store.open_input_file(path) as file:
                return np.frombuffer(file.read(), dtype)

        for batch in batches:
            for part, base, width in zip(*(batch.column(c).to_pylist() for c in ("part", "base", "width"))):
                tokens, offsets, ids = held("tokens", part, f"<u{width}"), held("offsets", part, "<u8").astype(np.int64), held("ids", part, "<i8")
                for at in range(0, len(ids), 10_000):
                    cuts = offsets[at : at + 10_001]
                    sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in itertools.pairwise(cuts.tolist())]
                    columns = [ids[at : at + 10_000], cuts[:-1] + base, np.diff(cuts), np.array(sums, np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.asarray(c)) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the files that ``write_token_files`` returned: where it lies and a checksum of its ids.

    Returns doc_id, start (tokens before it in the whole), n_tokens and
    ids_crc32 (crc32 of the ids as little-endian 32-bit integers).
    """
    spread = files.repartition(max(1, files.count()), "part")
    return spread.mapInArrow(_read_parts(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Write all texts to a new folder of token files in the shared checkpoint folder, and read them back."""
    folder = scratch_path(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, tokenizer_path, end_id), folder)
