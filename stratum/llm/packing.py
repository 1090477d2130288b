"""Packing tokenised documents into training sequences with a bounded number of open windows.

Each partition keeps a fixed number of open windows. What is left of a document
after its full sequences goes to the window that it fills best. When none has
room, the fullest is topped up with the document's next tokens and emitted. At
the end of a partition its open windows are laid end to end; what remains, less
than one sequence, is merged with the remainders of other partitions.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.texts import map_batches, parts, read_documents
from stratum.llm.word_tokens import read_definition, tokenizer_for
from stratum.session import job_dir

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64
# Partitions whose remainders, each shorter than one sequence, are merged in one task.
MERGED_PARTITIONS = 256

_PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
_REST = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()),
                            ("ids", pa.binary())]))

# A run of one document's tokens: (doc_id, start, doc_tokens, ids).
Run = tuple[int | None, int, int, np.ndarray]


class Packer:
    """Packs runs of tokens, given one after another, into numbered sequences."""

    def __init__(self, size: int, windows: int, first_sequence: int):
        self.size, self.windows, self.next = size, windows, first_sequence
        self.free: list[tuple[int, int]] = []  # (free tokens, key of the window), in order
        self.open: dict[int, list[Run]] = {}
        self.keys = 0

    def emit(self, runs: list[Run]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, doc_tokens, ids in runs:
            yield doc_id, start, len(ids), zlib.crc32(ids.tobytes()), doc_tokens, self.next, offset
            offset += len(ids)
        self.next += 1

    def add(self, run: Run) -> Iterator[tuple]:
        """Place a document; gives the pieces of the sequences that this completes."""
        doc_id, start, doc_tokens, ids = run
        while len(ids) >= self.size:
            yield from self.emit([(doc_id, start, doc_tokens, ids[:self.size])])
            start, ids = start + self.size, ids[self.size:]
        while len(ids):
            best = bisect_left(self.free, (len(ids), -1))
            if best < len(self.free):
                room, key = self.free.pop(best)
            elif len(self.free) < self.windows:
                room, key = self.size, self.keys
                self.open[key] = []
                self.keys += 1
            else:
                room, key = self.free.pop(0)
            taken = ids[:room].copy()  # else a short run keeps its whole document in memory
            self.open[key].append((doc_id, start, doc_tokens, taken))
            start, ids, room = start + len(taken), ids[room:], room - len(taken)
            if room:
                insort(self.free, (room, key))
            else:
                yield from self.emit(self.open.pop(key))

    def finish(self) -> tuple[list[tuple], list[Run]]:
        """Lay the open windows end to end: pieces of full sequences, and the runs that are left."""
        runs = [run for _, key in self.free for run in self.open[key]]
        self.free, self.open = [], {}
        return lay_out(runs, self.size, self.emit)


def lay_out(runs: list[Run], size: int, emit: Callable) -> tuple[list[tuple], list[Run]]:
    """Cut runs, laid end to end, into sequences of exactly ``size``; gives the rest as runs."""
    pieces, current, room = [], [], size
    for doc_id, start, doc_tokens, ids in runs:
        while len(ids):
            part = ids[:room]
            current.append((doc_id, start, doc_tokens, part))
            start, ids, room = start + len(part), ids[len(part):], room - len(part)
            if not room:
                pieces += emit(current)
                current, room = [], size
    return pieces, current


def pack_documents(docs: DataFrame, definition: str, end_id: int = 1, size: int = SEQUENCE_TOKENS,
                   windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack the tokens of every whole text, each followed by ``end_id``, into sequences of ``size``.

    ``definition`` is the text of a tokenizer file. Gives one row per piece:
    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``. All
    sequences are full but for the last tokens of each merged group, which are
    cut into sequences whose lengths are powers of two, so that none needs
    padding where lengths are rounded up to those.

    A null or empty text is the end id alone. Repeated rows are packed as often
    as they occur, a null id stays null, other columns are left out, and an
    empty table gives no rows. The pieces are written to the shared folder
    once, as they are read for the result and for the merge.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    columns = [f.split()[0] for f in _PIECE.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        tokenizer, packer = tokenizer_for(shared.value), Packer(size, windows, part << 32)

        def batch(pieces: list[tuple], rest: list[Run] | None = None) -> pa.RecordBatch:
            rows = len(pieces) + bool(rest)
            values = list(zip(*pieces, strict=True)) or [[]] * len(columns)
            arrays = [pa.array([*v, *[None] * bool(rest)], pa.int64()) for v in values]
            left = [None] * len(pieces) + ([[dict(doc_id=d, start=s, doc_tokens=n, ids=i.tobytes())
                                             for d, s, n, i in rest]] if rest else [])
            return pa.record_batch([*arrays, pa.array([part] * rows, pa.int64()), pa.array(left, _REST)],
                                   [*columns, "part", "rest"])

        for rows in parts(batches):
            pieces = []
            ids, bounds = tokenizer.encode_ended(rows.column(1), end_id)
            for doc_id, first, last in zip(rows.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                pieces += packer.add((doc_id, 0, last - first, ids[first:last]))
            yield batch(pieces)
        yield batch(*packer.finish())

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        packer = Packer(size, windows, (1 << 62) + (int(key[0]) << 32))
        runs = [(r["doc_id"], r["start"], r["doc_tokens"], np.frombuffer(r["ids"], "<u4"))
                for rest in rows.sort_values("part")["rest"] for r in rest]
        pieces, runs = lay_out(runs, size, packer.emit)
        left = sum(len(r[3]) for r in runs)
        while left:
            power = 1 << (left.bit_length() - 1)
            head, runs = lay_out(runs, power, packer.emit)
            pieces, left = pieces + head, left - power
        return pd.DataFrame(pieces, columns=columns).astype({"doc_id": "Int64"})

    path = job_dir(spark, "packing")
    map_batches(docs, ["doc_id", "text"], pack, f"{_PIECE}, part long, rest array<struct<"
                "doc_id:long,start:long,doc_tokens:long,ids:binary>>").write.parquet(path)
    packed = spark.read.parquet(path)
    merged = (packed.where("rest is not null").select("part", "rest")
              .groupBy(F.expr(f"part div {MERGED_PARTITIONS}")).applyInPandas(merge, _PIECE))
    return packed.where("rest is null").select(*columns).unionByName(merged)


def packed_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; see ``pack_documents``.

    The tokenizer defaults to the word-level one in the folder TOKENIZER_DIR.
    """
    return pack_with_file(read_documents(spark, root), tokenizer_file)


def pack_with_file(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``pack_documents`` with the definition read from a file on the driver."""
    return pack_documents(docs, read_definition(tokenizer_file))
