"""Tokenised documents in binary files, in the order of their ids.

Documents are dealt out by ranges of ``doc_id``; each task writes one file of
token blocks. A table beside the files lists those that were written whole, so
what a failed or repeated attempt leaves is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.texts import map_batches, parts, read_documents
from stratum.llm.token_blocks import TokenReader, TokenWriter
from stratum.llm.word_tokens import read_definition, tokenizer_for
from stratum.session import job_dir

_LISTED = "part int, file string, documents long, tokens long"
_DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = 2) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to files in ``folder`` in order of ``doc_id``.

    ``folder`` is new and one that all executors reach, as a path or an address
    that Arrow can open. ``definition`` is the text of a tokenizer file.

    A null text is the empty text, which has only the end id. Rows stay one for
    one, repeated ones too; those with a null ``doc_id`` come first and rows
    that share a ``doc_id`` are ordered by their text's hash. Other columns are
    left out. Without documents there are no files.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, writer = tokenizer_for(shared.value), None
        for part in parts(batches):
            if writer is None:
                store, path = fs.FileSystem.from_uri(folder)
                store.create_dir(path)
                name = f"{uuid.uuid4().hex}.tokens"
                file = store.open_output_stream(f"{path}/{name}")
                writer = TokenWriter(file)
            ids, bounds = tokenizer.encode_ended(part.column(1), end_id)
            writer.add(part.column(0).to_pylist(), ids, bounds)
        if writer is not None:
            documents, tokens = writer.finish()
            file.close()
            row = {"part": TaskContext.get().partitionId(), "file": name, "documents": documents, "tokens": tokens}
            yield pa.RecordBatch.from_pylist([row], pa.schema(
                [("part", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    map_batches(ordered, ["doc_id", "text"], write, _LISTED).write.parquet(f"{folder}/listed")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned
    32-bit integers, little-endian. Each file is read by one task, run by run.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(f"{path}/{name}") as file:
                    for doc_ids, ids, bounds in TokenReader(file).read_documents():
                        packed = pa.Array.from_buffers(pa.large_binary(), len(doc_ids), [
                            None, pa.py_buffer(4 * bounds), pa.py_buffer(ids.astype("<u4"))])
                        yield pa.record_batch([
                            pa.array(doc_ids, pa.int64()), pa.array(start + bounds[:-1]), pa.array(bounds[1:] - bounds[:-1]),
                            packed.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                        start += int(bounds[-1])

    # One row per file: the running total is over few rows.
    listed = spark.read.schema(_LISTED).parquet(f"{folder}/listed")
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    files = listed.select("file", before.alias("start")).repartition(max(listed.count(), 1))
    return map_batches(files, ["file", "start"], read, _DOCUMENT)


def document_token_files(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents to token files, read them back, and give each document's place and the CRC-32 of its ids.

    The tokenizer defaults to the word-level one in the folder TOKENIZER_DIR.
    """
    folder = job_dir(spark, "token-files")
    write_token_files(read_documents(spark, root), folder, read_definition(tokenizer_file))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
