"""Whitening vectors by Golub-Kahan-Lanczos bidiagonalisation of the centred table.

The table X of centred rows is never decomposed itself. Each step multiplies it by
a few vectors v and its transpose by the results u = Xv, row by row in the tasks;
only sums over all rows come back. New u and v are made orthogonal to all earlier
ones. A u is as long as the table and stays implicit, as X times a short vector.
In these two bases X is a small bidiagonal matrix, whose singular values and
vectors give the deviations and the principal components.

A step takes as many vectors as components are wanted, so the matrix is bidiagonal
in blocks of that size and components of equal variance are all found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.texts import map_batches
from stratum.session import job_dir

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
# Largest size of a whole-number entry; entries beyond it are cut to it.
LARGEST = 2**40
# Rows that are stored and multiplied together.
BLOCK_ROWS = 2_048
# Squared length, of that of the whole table, below which a direction is rounding noise.
NOISE = 1e-13
# Part of the largest deviation by which components may still be off.
SETTLED = 1e-14
_BLOCK = "ids binary, known binary, entries binary"
_WHITENED = "vec_id long, component int, deviation decimal(38,0), whitened double"


@dataclass
class Spread:
    """Mean and principal components of a table of vectors."""

    n: int
    sums: list[int]
    components: np.ndarray
    """One unit vector per row, by falling variance."""
    variances: np.ndarray
    explained: np.ndarray
    """Share of each variance in that of all dimensions."""


def store_blocks(vectors: DataFrame, folder: str) -> DataFrame:
    """Sound vectors as whole numbers, many rows to a block, in a table that every pass reads."""
    entry = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    sound = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(entry)
    width = sound.agg(F.max(F.size("embedding"))).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                ids, rows = batch.slice(first, BLOCK_ROWS).columns
                sizes = rows.value_lengths().to_numpy()
                whole = np.zeros((len(rows), width))
                whole[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy()
                whole = np.clip(np.floor(SCALE * whole), -LARGEST, LARGEST).astype("<i8") + OFFSET
                yield pa.record_batch([[ids.fill_null(0).to_numpy().astype("<i8").tobytes()],
                                       [ids.is_valid().to_numpy(zero_copy_only=False).tobytes()], [whole.tobytes()]],
                                      ["ids", "known", "entries"])

    map_batches(sound, ["vec_id", "embedding"], pack, _BLOCK).write.parquet(folder)
    return vectors.sparkSession.read.schema(_BLOCK).parquet(folder)


def _entries(known: bytes, entries: bytes) -> np.ndarray:
    return np.frombuffer(entries, "<i8").reshape(len(known), -1)


def _total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum over all blocks of the array that ``part`` makes of each one's entries, flattened."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for known, entries in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = part(_entries(known, entries)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "value"])

    sums = map_batches(blocks, ["known", "entries"], run, f"at int, value {kind}").groupBy("at").agg(F.sum("value"))
    return [value for _, value in sorted(map(tuple, sums.collect()))]  # one row per entry of the array


def centred(entries: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Entries less their mean over ``n`` rows; the whole part of the mean is taken off exactly."""
    whole = np.array([s // n for s in sums], np.int64)
    return (entries - whole) - np.array([s % n / n for s in sums])


def _orthogonal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors for what columns hold beside a basis and each other; columns of noise are left out."""
    scale = np.linalg.norm(new, axis=0).max(initial=0)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
    left, sizes, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, sizes > max(scale, 1e-300) * 1e-12]
    left = left - basis @ (basis.T @ left)
    return np.linalg.qr(left)[0] if left.size else left


def principal_components(blocks: DataFrame, wanted: int = COMPONENTS, seed: int = 5) -> Spread | None:
    """Mean, components and variances of stored blocks; None without a row.

    Gives at most ``wanted`` components, and fewer if the vectors differ in fewer
    directions.
    """
    sums = [int(s) for s in _total(blocks, lambda x: np.append(len(x), x.sum(0)), "long")]
    if not sums:
        return None
    n, sums = sums[0], sums[1:]
    width = len(sums)
    total = sum(_total(blocks, lambda x: (centred(x, n, sums) ** 2).sum(0), "double"))
    # Columns of v, of w, whose u is X times w, and of the transpose of X times each u.
    v, w, back = (np.empty((width, 0)) for _ in range(3))
    bidiagonal = np.empty((0, 0))
    new = _orthogonal(np.random.default_rng(seed).normal(size=(width, min(wanted, width))), v)
    while new.shape[1] and total > 0:
        k, earlier = new.shape[1], w.shape[1]

        def products(x: np.ndarray, new: np.ndarray = new, w: np.ndarray = w) -> np.ndarray:
            x = centred(x, n, sums)
            u = x @ new
            return np.concatenate([(x.T @ u).ravel(), (u.T @ u).ravel(), ((x @ w).T @ u).ravel()])

        found = np.array(_total(blocks, products, "double"))
        down, square, across = np.split(found, [width * k, width * k + k * k])
        down, square, across = down.reshape(width, k), square.reshape(k, k), across.reshape(earlier, k)
        # Make the new u orthogonal to the earlier ones and to each other.
        sizes, turn = np.linalg.eigh(square - across.T @ across)
        turn, sizes = turn[:, sizes > NOISE * total], np.sqrt(sizes[sizes > NOISE * total])
        w = np.hstack([w, (new - w @ across) @ turn / sizes])
        fresh = (down - back @ across) @ turn / sizes
        back = np.hstack([back, fresh])
        bidiagonal = np.block([[bidiagonal, across], [np.zeros((len(sizes), v.shape[1])), (turn * sizes).T]])
        v = np.hstack([v, new])
        new = _orthogonal(fresh, v)
        # How far the best components still are from themselves when multiplied by X and its transpose.
        left, deviations, _ = np.linalg.svd(bidiagonal)
        if (np.linalg.norm((new.T @ fresh) @ left[earlier:, :wanted], axis=0) <= SETTLED * deviations[0]).all():
            break
    if not bidiagonal.size:
        return Spread(n, sums, np.empty((0, width)), np.empty(0), np.empty(0))
    _, deviations, right = np.linalg.svd(bidiagonal)
    deviations = deviations[:wanted][deviations[:wanted] ** 2 > NOISE * total]
    components = right[:len(deviations)] @ v.T
    # Measured along each component, so that small variances are as precise as large ones.
    squares = np.array(_total(blocks, lambda x: ((centred(x, n, sums) @ components.T) ** 2).sum(0), "double"))
    return Spread(n, sums, components, squares / n, squares / total)


def whitened_rows(entries: np.ndarray, spread: Spread) -> np.ndarray:
    """Each row's place along each component, in deviations."""
    return centred(entries, spread.n, spread.sums) @ (spread.components / np.sqrt(spread.variances)[:, None]).T


def identity_error(blocks: DataFrame, spread: Spread) -> float:
    """Largest difference between the covariance of the whitened rows and the identity."""
    k = len(spread.variances)

    def part(x: np.ndarray) -> np.ndarray:
        y = whitened_rows(x, spread)
        return np.concatenate([y.sum(0), (y.T @ y).ravel()])

    found = np.array(_total(blocks, part, "double")) / spread.n
    mean, square = found[:k], found[k:].reshape(k, k)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(k)).max())


def exact_deviations(entries: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """For each row the sum over dimensions of (n * entry - sum) squared, without rounding."""
    off, rest = entries - np.array([s // n for s in sums], np.int64), [s % n for s in sums]
    if not off.size:
        return [0] * len(entries)
    if max(int(np.abs(off).max()), 1) ** 2 * len(rest) >= 2**62 or max(int(np.abs(off).max()), 1) * n * len(rest) >= 2**62:
        return [sum((n * a - b) ** 2 for a, b in zip(row, rest, strict=True)) for row in off.tolist()]
    squares, mixed, last = (off**2).sum(1).tolist(), (off @ np.array(rest, np.int64)).tolist(), sum(b * b for b in rest)
    return [n * n * a - 2 * n * b + last for a, b in zip(squares, mixed, strict=True)]


def whiten(vectors: DataFrame, wanted: int = COMPONENTS) -> DataFrame:
    """Place every vector along the principal components of all, in standard deviations.

    ``vectors`` has ``vec_id, embedding``. Entries are first turned into whole
    numbers, ``floor(1024 * entry) + 100000``, so that sums are exact. Gives one
    row per vector and component: ``vec_id, component`` (from 1, by falling
    variance), ``n`` (vectors), ``deviation`` (sum over dimensions of the squared
    distance, times n squared, of the vector from the mean), ``whitened``,
    ``explained`` (share in all variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity).

    Vectors that are null or hold null or non-finite entries are left out. Shorter
    vectors are filled up with zeros. Repeated rows count each; a null ``vec_id``
    stays null. Components without variance are left out, so equal vectors, like
    an empty table, give no rows. Other columns are left out.
    """
    spark = vectors.sparkSession
    blocks = store_blocks(vectors, job_dir(spark, "whitening"))
    spread = principal_components(blocks, wanted)
    error = identity_error(blocks, spread) if spread and len(spread.variances) else 0.0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, known, entries in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                x = _entries(known, entries)
                y, k = whitened_rows(x, spread), len(spread.variances)
                ids = pa.array(np.frombuffer(ids, "<i8"), mask=~np.frombuffer(known, bool))
                deviations = pa.array(exact_deviations(x, spread.n, spread.sums), pa.decimal128(38, 0))
                rows = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.record_batch([ids.take(rows), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                                       deviations.take(rows), pa.array(y.ravel())],
                                      ["vec_id", "component", "deviation", "whitened"])

    shares = spread.explained.tolist() if spread else []
    placed = map_batches(blocks.where(F.lit(bool(shares))), ["ids", "known", "entries"], place, _WHITENED)
    return placed.select("vec_id", "component", F.lit(spread.n if spread else 0).cast("long").alias("n"), "deviation", "whitened",
                         F.element_at(F.array(*map(F.lit, shares or [0.0])), F.col("component")).alias("explained"),
                         F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """``whiten`` over the whole table ``embeddings``; ``deviation`` as a long, null where it doesn't fit."""
    found = whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
