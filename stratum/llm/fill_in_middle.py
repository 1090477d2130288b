"""Fill-in-the-middle: texts cut in three, with the middle moved to the end.

Whole batches are turned at once. A scan of a batch's bytes finds where tokens
end, and so the cuts. Between cuts all bytes move by the same distance, so the
distances are written as differences at the cuts; their running sum gives each
byte its new place, to which numpy scatters it. Turning back gathers the bytes
from the places that the marks in the output tell.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.texts import map_batches, parts, read_documents, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
# Percentage of texts that are turned, and of these the share whose suffix comes first.
TURNED = 50
SUFFIX_FIRST = 80
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def token_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where tokens end: after each word, and after white space at the end of a text."""
    blank = _BLANK[data]
    ends = np.zeros(len(data), bool)
    ends[:-1] = ~blank[:-1] & blank[1:]
    ends[bounds[1:][np.diff(bounds) > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def places(size: int, starts: list[np.ndarray], shifts: list[np.ndarray]) -> np.ndarray:
    """New place of each of ``size`` bytes, where those from ``starts[i][k]`` on move by ``shifts[i][k]``.

    Segments of text k follow each other as ``starts[0][k]``, ``starts[1][k]``
    and so on, and may be empty.
    """
    kind = np.int32 if size < 2**30 else np.int64
    steps = np.zeros(size + 1, kind)
    order = np.stack(shifts, 1).ravel()
    np.add.at(steps, np.stack(starts, 1).ravel(), np.diff(order, prepend=0).astype(kind))
    moved = np.cumsum(steps[:-1], dtype=kind)
    moved += np.arange(size, dtype=kind)
    return moved


def draws(doc_ids: list[int | None], seed: int) -> np.ndarray:
    """Four numbers below 2**32 for each document, from the hash of seed and id."""
    digests = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids]
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def turn(doc_ids: list[int | None], texts: pa.Array, seed: int) -> list[pa.Array]:
    """``n, form, prefix_chars, middle_chars, output`` of a batch."""
    data, bounds = text_bytes(texts)
    begin, end = bounds[:-1], bounds[1:]
    ends = token_ends(data, bounds)
    before = np.searchsorted(ends, bounds, "right")
    n = np.diff(before)
    h = draws(doc_ids, seed)
    cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
    ends = np.append(ends, 0)  # for texts without tokens, whose cuts are all at their start
    first, second = (np.where(k > 0, ends[before[:-1] + k - 1], begin) for k in cuts.T)
    marked = np.zeros(len(n), bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= pc.fill_null(pc.match_substring(texts, mark.decode()), False).to_numpy(zero_copy_only=False)
    turned = (end > begin) & ~marked & (h[:, 2] % 100 < TURNED)
    suffix_first = turned & (h[:, 3] % 100 < SUFFIX_FIRST)

    sizes = end - begin + 3 * MARK * turned
    out_end = np.cumsum(sizes)
    out_begin = out_end - sizes
    prefix, middle, suffix = first - begin, second - first, end - second
    base = out_begin - begin
    to_prefix = base + np.where(suffix_first, 2 * MARK + suffix, MARK * turned)
    to_middle = base + np.where(turned, 3 * MARK + suffix, 0)
    to_suffix = base + np.where(suffix_first, MARK - prefix - middle, np.where(turned, 2 * MARK - middle, 0))
    out = np.empty(int(sizes.sum()), np.uint8)
    out[places(len(data), [begin, first, second], [to_prefix, to_middle, to_suffix])] = data
    for mark, at in ((PREFIX, begin + to_prefix), (MIDDLE, first + to_middle), (SUFFIX, second + to_suffix)):
        for k, byte in enumerate(mark):
            out[at[turned] - MARK + k] = byte
    whole = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # code points before each byte
    form = np.where(turned, np.where(suffix_first, "spm", "psm"), "plain")
    return [pa.array(n), pa.array(form.tolist(), pa.string()), pa.array(whole[first] - whole[begin], mask=~turned),
            pa.array(whole[second] - whole[first], mask=~turned), _strings(out, np.append(0, out_end))]


def turn_back(forms: pa.Array, outputs: pa.Array) -> pa.Array:
    """The texts from which ``turn`` made some outputs, told by these and their forms alone."""
    data, bounds = text_bytes(outputs)
    begin, end = bounds[:-1], bounds[1:]
    forms = np.array(forms.to_pylist(), object)
    turned = (forms == "psm") | (forms == "spm")
    at = {}
    for mark in (PREFIX, SUFFIX, MIDDLE):
        found = np.ones(max(len(data) - MARK + 1, 0), bool)
        for k, byte in enumerate(mark):
            found &= data[k:len(found) + k] == byte
        found = np.flatnonzero(found)
        text = np.searchsorted(bounds, found, "right") - 1
        ours = turned[text] & (found + MARK <= end[text])
        at[mark] = begin.copy()
        at[mark][text[ours]] = found[ours]
    spm = forms == "spm"
    one = np.where(turned, MARK, 0)
    prefix = at[PREFIX] + one
    prefix_end = np.where(spm, at[MIDDLE], at[SUFFIX])
    middle = at[MIDDLE] + one
    suffix = at[SUFFIX] + one
    suffix_end = np.where(spm, at[PREFIX], at[MIDDLE])
    sizes = [np.where(turned, prefix_end - prefix, end - begin), np.where(turned, end - middle, 0),
             np.where(turned, suffix_end - suffix, 0)]
    to_end = np.cumsum(sum(sizes))
    first = to_end - sum(sizes)
    second, third = first + sizes[0], first + sizes[0] + sizes[1]
    total = int(to_end[-1]) if len(to_end) else 0
    source = places(total, [first, second, third], [prefix - first, middle - second, suffix - third])
    return _strings(data[source], np.append(0, to_end))


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def fill_in_middle(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Turn about half of the texts so that a model learns to fill in their middle.

    Gives ``doc_id, n, form, prefix_chars, middle_chars, output``. ``n`` counts
    tokens, words with the white space before them. Two cuts between tokens are
    drawn by the hash of ``seed`` and ``doc_id``. Form ``psm`` is prefix, suffix
    and middle, each behind its mark; ``spm`` has the suffix first; ``plain`` is
    the text itself, always so if it is empty or holds a mark.

    A null text is the empty text. Rows stay one for one; repeated ones get equal
    outputs, and a null ``doc_id`` is drawn like an id without digits. Other
    columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            yield pa.record_batch([part.column(0).cast(pa.int64()), *turn(part.column(0).to_pylist(), part.column(1), seed)],
                                  ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return map_batches(docs, ["doc_id", "text"], run, _OUTPUT)


def restore_texts(turned: DataFrame) -> DataFrame:
    """Add ``restored``, the text behind each ``output``, to what ``fill_in_middle`` gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, text=5):
            yield pa.record_batch([*part.columns, turn_back(part.column(2), part.column(5))],
                                  [*part.schema.names, "restored"])

    return map_batches(turned, turned.columns, run, f"{_OUTPUT}, restored string")


def document_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """For every document its form and cuts, and digests of the turned text and of the one restored from it."""
    done = restore_texts(fill_in_middle(read_documents(spark, root)))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))
