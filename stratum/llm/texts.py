"""Reading text tables and walking them in slices of bounded size inside tasks."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters of text that a task holds as Python strings at a time (one longer text still passes whole).
SLICE_CHARS = 4_000_000


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """``root/documents.parquet``, whole."""
    return spark.read.parquet(f"{root}/documents.parquet")


def with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Some columns of documents, with ``n_chars``, if it is among them, brought up to date with ``text``."""
    kind = docs.schema["n_chars"].dataType if "n_chars" in columns else None
    return docs.select(*[F.length("text").cast(kind).alias(c) if c == "n_chars" else c for c in columns])


def parts(batches: Iterator[pa.RecordBatch], text: int = 1, max_chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts add up to about ``max_chars``. Batches without rows give nothing."""
    for batch in batches:
        first, size = 0, 0
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        for i, n in enumerate(lengths):
            size += n
            if size >= max_chars or i == len(lengths) - 1:
                yield batch.slice(first, i + 1 - first)
                first, size = i + 1, 0


def slices(batches: Iterator[pa.RecordBatch], text: int = 1,
           max_chars: int = SLICE_CHARS) -> Iterator[tuple[list[list], list[str]]]:
    """``parts`` as Python values: the columns other than ``text`` as lists, then the texts with null read as empty."""
    for part in parts(batches, text, max_chars):
        yield ([c.to_pylist() for k, c in enumerate(part.columns) if k != text],
               [x or "" for x in part.column(text).to_pylist()])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, end to end, and where each begins and ends. Null is read as the empty text."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per Spark context, so that it needn't be installed there."""
    context = spark.sparkContext
    if getattr(context, "_stratum_shipped", False):
        return
    package = Path(__file__).resolve().parent.parent
    folder = tempfile.mkdtemp(prefix="stratum-package-")
    with zipfile.ZipFile(f"{folder}/stratum_package.zip", "w") as z:
        for path in sorted(package.rglob("*.py")):
            z.write(path, path.relative_to(package.parent))
    context.addPyFile(f"{folder}/stratum_package.zip")
    context._stratum_shipped = True


def map_batches(frame: DataFrame, columns: list[str], function: Callable, schema: str) -> DataFrame:
    """``function`` over the Arrow batches of some columns, run where the rows are."""
    ship_package(frame.sparkSession)
    return frame.select(*columns).mapInArrow(function, schema)
