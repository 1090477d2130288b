"""Token ids as patched frame-of-reference blocks, in a file that can be read from any position.

A block holds 1024 ids less the smallest of them. A percentile of these chooses
the width in bits at which all are packed. What needs more bits keeps its upper
part in the block's exception list. A file is its blocks, then the index: where
each block begins and how it is packed, and the documents with their lengths.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

BLOCK = 1024
PERCENTILE = 95
LANES = 32
MAGIC = b"PFORIDS1"
_BLOCK_INDEX = np.dtype([("start", "<u8"), ("minimum", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "?"), ("tokens", "<u8")])


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """The lower ``width`` bits of rows of 1024 values: 32 lanes side by side, each a chain of 32-bit words."""
    lanes = (values & np.uint32((1 << width) - 1)).reshape(len(values), -1, LANES)
    words = np.zeros((len(values), width, LANES), "<u4")
    for i in range(BLOCK // LANES if width else 0):
        word, shift = divmod(i * width, 32)
        words[:, word] |= lanes[:, i] << np.uint32(shift)
        if shift + width > 32:
            words[:, word + 1] |= lanes[:, i] >> np.uint32(32 - shift)
    return words.reshape(len(values), -1)


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    """Inverse of ``pack``."""
    words, mask = words.reshape(len(words), width, LANES), np.uint32((1 << width) - 1)
    values = np.zeros((len(words), BLOCK // LANES, LANES), np.uint32)
    for i in range(BLOCK // LANES if width else 0):
        word, shift = divmod(i * width, 32)
        values[:, i] = words[:, word] >> np.uint32(shift)
        if shift + width > 32:
            values[:, i] |= words[:, word + 1] << np.uint32(32 - shift)
        values[:, i] &= mask
    return values.reshape(len(words), -1)


def bit_lengths(values: np.ndarray) -> np.ndarray:
    """Bits that each value below 2**32 needs."""
    return np.frexp(values.astype(np.float64))[1]


class TokenWriter:
    """Writes documents one batch after another; only the index and an unfinished block stay in memory."""

    def __init__(self, file: BinaryIO, percentile: float = PERCENTILE):
        self.file, self.percentile = file, percentile
        self.rest = np.empty(0, np.uint32)
        self.position = file.write(MAGIC)
        self.blocks: list[np.ndarray] = []
        self.documents: list[np.ndarray] = []

    def add(self, doc_ids: list[int | None], ids: np.ndarray, bounds: np.ndarray) -> None:
        """Add documents whose ids lie end to end in ``ids``, the k-th from ``bounds[k]`` to ``bounds[k + 1]``."""
        rows = np.zeros(len(doc_ids), _DOCUMENT)
        rows["doc_id"] = [i or 0 for i in doc_ids]
        rows["known"] = [i is not None for i in doc_ids]
        rows["tokens"] = np.diff(bounds)
        self.documents.append(rows)
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) // BLOCK * BLOCK
        self._write(ids[:whole].reshape(-1, BLOCK))
        self.rest = ids[whole:].copy()

    def _write(self, ids: np.ndarray) -> None:
        if not len(ids):
            return
        index = np.zeros(len(ids), _BLOCK_INDEX)
        index["minimum"] = ids.min(1)
        values = ids - index["minimum"][:, None]
        at = round((BLOCK - 1) * self.percentile / 100)
        index["width"] = bit_lengths(np.partition(values, at, axis=1)[:, at])
        over = values >> np.minimum(index["width"], 31).astype(np.uint32)[:, None]
        over[index["width"] == 32] = 0
        index["exceptions"] = (over > 0).sum(1)
        bodies: list[bytes] = [b""] * len(ids)
        for width in np.unique(index["width"]).tolist():
            of_width = np.flatnonzero(index["width"] == width)
            for k, words in zip(of_width.tolist(), pack(values[of_width], width), strict=True):
                places = np.flatnonzero(over[k])
                bodies[k] = words.tobytes() + places.astype("<u2").tobytes() + over[k][places].astype("<u4").tobytes()
        sizes = np.array([len(b) for b in bodies])
        index["start"] = self.position + np.cumsum(sizes) - sizes
        self.position += int(sizes.sum())
        self.file.write(b"".join(bodies))
        self.blocks.append(index)

    def finish(self) -> tuple[int, int]:
        """Write the last block, filled up with its first id, and the index. Gives the numbers of documents and ids."""
        if len(self.rest):
            self._write(np.pad(self.rest, (0, BLOCK - len(self.rest)), constant_values=self.rest[0])[None])
        documents = np.concatenate([np.empty(0, _DOCUMENT), *self.documents])
        blocks = np.concatenate([np.empty(0, _BLOCK_INDEX), *self.blocks])
        self.file.write(blocks.tobytes() + documents.tobytes())
        tokens = int(documents["tokens"].sum())
        tail = json.dumps({"index": self.position, "blocks": len(blocks), "documents": len(documents), "ids": tokens})
        self.file.write(tail.encode().ljust(120) + MAGIC)
        return len(documents), tokens


class TokenReader:
    """Reads ids from any position of a file by its index of blocks."""

    def __init__(self, file: BinaryIO):
        self.file = file
        size = file.seek(0, 2)
        tail = self._read(size - 128, 128) if size >= 128 else b""
        if tail[-len(MAGIC):] != MAGIC:
            raise ValueError("not a complete file of token blocks")
        tail = json.loads(tail[:-len(MAGIC)])
        self.end, self.ids = tail["index"], tail["ids"]
        index = self._read(self.end, size - 128 - self.end)
        cut = tail["blocks"] * _BLOCK_INDEX.itemsize
        self.blocks, self.documents = np.frombuffer(index[:cut], _BLOCK_INDEX), np.frombuffer(index[cut:], _DOCUMENT)

    def _read(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids at the positions from ``start`` up to ``stop``, reading only the blocks that hold them."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, (stop - 1) // BLOCK + 1
        index = self.blocks[first:last]
        begin = int(index["start"][0])
        data = self._read(begin, (int(self.blocks["start"][last]) if last < len(self.blocks) else self.end) - begin)
        values = np.empty((len(index), BLOCK), np.uint32)
        starts, sizes = (index["start"] - begin).astype(np.int64), index["width"].astype(np.int64) * 4 * LANES
        for width in np.unique(index["width"]).tolist():
            of_width = np.flatnonzero(index["width"] == width)
            words = [np.frombuffer(data, "<u4", width * LANES, starts[k]) for k in of_width]
            values[of_width] = unpack(np.array(words).reshape(len(words), -1), width)
        for k in np.flatnonzero(index["exceptions"]).tolist():
            n, at = int(index["exceptions"][k]), int(starts[k] + sizes[k])
            places = np.frombuffer(data, "<u2", n, at)
            values[k, places] |= np.frombuffer(data, "<u4", n, at + 2 * n) << np.uint32(index["width"][k])
        values += index["minimum"][:, None]
        return values.ravel()[start - first * BLOCK:stop - first * BLOCK]

    def read_documents(self, max_ids: int = 1_000_000) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
        """All documents in runs of about ``max_ids`` ids: their ids, the tokens end to end, and their bounds."""
        ends = np.cumsum(self.documents["tokens"].astype(np.int64))
        first = 0
        while first < len(ends):
            begin = int(ends[first - 1]) if first else 0
            last = max(int(np.searchsorted(ends, begin + max_ids, "right")), first + 1)
            rows = self.documents[first:last]
            doc_ids = [i if known else None for i, known in zip(rows["doc_id"].tolist(), rows["known"].tolist(), strict=True)]
            yield doc_ids, self.tokens(begin, int(ends[last - 1])), np.append(begin, ends[first:last]) - begin
            first = last
