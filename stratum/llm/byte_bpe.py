"""Byte-level byte-pair encoding and decoding in linear time.

Merging pairs by rank gives a token sequence in which every two neighbours are
compatible: merging the bytes of the two alone gives back the same two tokens.
The converse holds as well, so a sequence of compatible neighbours is the
encoding. The encoder therefore takes the longest vocabulary entry at each
position (an Aho-Corasick automaton over bytes written as Latin-1 characters),
checks neighbours against a memo, and steps back to shorter entries where two
don't fit. A position from which no entry fits is never tried again, which
bounds the work by the length of the text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stratum.llm.texts import map_batches, read_documents, slices

# The pattern that splits a text before encoding, as published with the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Entries that each memo holds at most; beyond it, results are worked out again.
MEMO_ENTRIES = 250_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Vocabulary of a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class BytePairEncoder:
    """Encodes texts to ids and ids to bytes for one vocabulary of ranks.

    The vocabulary must hold all 256 single bytes.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.names = {rank: name for name, rank in self.ids.items()}
        self.bytes = dict(zip(ranks.values(), ranks.keys(), strict=True))
        self.pieces = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for name, rank in self.ids.items():
            self.automaton.add_word(name, rank)
        self.automaton.make_automaton()
        self._fits: dict[tuple[int | None, int], bool] = {}
        self._ends: dict[int, list | None] = {}
        self._starts: dict[int, list | None] = {}
        self._shorter: dict[int, int | None] = {}
        self._words: dict[str, bytes | None] = {}
        self._pieces: dict[str, bytes] = {}

    def merge(self, piece: str, parts_left: int = 1) -> list[int]:
        """Ids of a short piece by merging the pair of lowest rank until none or ``parts_left`` are left."""
        parts = list(piece)
        while len(parts) > parts_left:
            rank, at = min((self.ids.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 62:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ids[p] for p in parts]

    def _edge(self, token: int, last: int) -> list[tuple[str, int, int]]:
        """Parts that stand at one end of ``token`` while it is merged, ``last`` of -1 for its right end.

        Each comes with the rank at which it appears and that at which the next
        larger part takes it up.
        """
        edge, until = [], 1 << 62
        while True:
            name = self.names[token]
            edge.append((name, token if len(name) > 1 else -1, until))
            if len(name) == 1:
                return edge
            halves = self.merge(name, 2)
            token, until = halves[last], token

    def fits(self, left: int | None, right: int) -> bool:
        """Whether ``right`` may follow ``left``; with None, whether it may stand first.

        They don't fit if merging would join parts of both before each is whole.
        """
        if left is None:
            known = self.merge(self.names[right]) == [right]
        else:
            for token, edges, last in ((left, self._ends, -1), (right, self._starts, 0)):
                if token not in edges:
                    edges[token] = self._edge(token, last) if self.fits(None, token) else None
            ends, starts, rank = self._ends[left], self._starts[right], self.ids.get
            known = bool(ends and starts) and not any(
                rank(a + b, until_a) < until_a and rank(a + b) <= until_b and from_a < until_b and from_b < until_a
                for a, from_a, until_a in ends for b, from_b, until_b in starts)
        if len(self._fits) < 3 * MEMO_ENTRIES:
            self._fits[left, right] = known
        return known

    def shorter(self, token: int) -> int | None:
        """The longest entry that starts ``token`` and is shorter than it."""
        if token not in self._shorter:
            name = self.names[token]
            self._shorter[token] = next((self.ids[name[:n]] for n in range(len(name) - 1, 0, -1)
                                         if name[:n] in self.ids), None)
        return self._shorter[token]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one match of the split pattern, given as Latin-1 characters."""
        whole = self.ids.get(piece)
        if whole is not None:
            return [whole]
        known, names, size = self._fits, self.names, len(piece)
        out: list[int] = []
        closed: set[int] = set()
        at, before = 0, None
        longest = self.automaton.iter_long(piece)
        token = next(longest)[1]
        while True:
            end = at + len(names[token])
            fits = known.get((before, token)) if end not in closed else False
            if fits or fits is None and self.fits(before, token):
                out.append(token)
                at, before = end, token
                if at == size:
                    return out
                token = next(longest or self.automaton.iter_long(piece, at))[1]
                continue
            longest = None  # from here on the automaton's own walk no longer lines up
            while (less := self.shorter(token)) is None:
                closed.add(at)
                token = out.pop()
                at -= len(names[token])
                before = out[-1] if out else None
            token = less

    def _pack(self, text: str) -> bytes:
        return b"".join([self._pieces.get(p) or self._piece(p) for p in self.pieces.findall(text)])

    def _piece(self, piece: str) -> bytes:
        packed = array("I", self.encode_piece(piece.encode("utf-8", "replace").decode("latin-1"))).tobytes()
        if len(self._pieces) < MEMO_ENTRIES and len(piece) < 100:
            self._pieces[piece] = packed
        return packed

    def _word(self, word: str) -> bytes | None:
        """Packed ids of a space and ``word``; None where white space touches that space."""
        packed = None if not word or word[0].isspace() or word[-1].isspace() else self._pack(" " + word)
        if len(self._words) < MEMO_ENTRIES and len(word) < 100:
            self._words[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.

        A single space between other characters always starts a match of the
        split pattern, so what lies between such spaces is encoded apart and
        remembered. Texts with longer runs of white space are split as a whole.
        """
        first, *words = text.split(" ")
        if not first or first[-1].isspace():
            return self._pack(text)
        known = self._words
        packed = [known[w] if w in known else self._word(w) for w in words]
        return self._pack(text) if None in packed else self._pack(first) + b"".join(packed)

    def decode(self, ids: bytes) -> bytes:
        """Bytes of packed ids."""
        return b"".join(map(self.bytes.__getitem__, memoryview(ids).cast("I")))


_encoders: dict[str, BytePairEncoder] = {}


def encoder_for(data: bytes) -> BytePairEncoder:
    """One encoder per vocabulary and worker process."""
    key = hashlib.sha256(data).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = BytePairEncoder(read_ranks(data))
    return _encoders[key]


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id, ids binary`` (unsigned 32-bit, little-endian).

    A null text is encoded as the empty text, which has no ids. Rows, repeated
    ones and those with a null id included, stay one for one; other columns are
    left out. ``rank_file`` is read on the driver and has a fixed size.
    """
    with open(rank_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for (doc_ids,), texts in slices(batches):
            yield pa.record_batch([pa.array(doc_ids, pa.int64()),
                                   pa.array(map(encoder.encode, texts), pa.binary())], ["doc_id", "ids"])

    return map_batches(docs, ["doc_id", "text"], encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Bytes of encoded texts: ``doc_id, ids, decoded binary``. Null ids are read as none."""
    with open(rank_file, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                decoded = pa.array((encoder.decode(i or b"") for i in part.column(1).to_pylist()), pa.binary())
                yield pa.record_batch([*part.columns, decoded], ["doc_id", "ids", "decoded"])

    return map_batches(encoded, ["doc_id", "ids"], decode, "doc_id long, ids binary, decoded binary")


def document_token_digests(spark, root: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and of the decoded bytes for every document.

    The rank file defaults to the multilingual one in the folder TOKENIZER_DIR.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    done = decode_documents(encode_documents(read_documents(spark, root), rank_file), rank_file)
    return done.selectExpr("doc_id", "cast(octet_length(ids) div 4 as long) as n_tokens",
                           "sha2(ids, 256) as ids_sha256", "sha2(decoded, 256) as decoded_sha256")
