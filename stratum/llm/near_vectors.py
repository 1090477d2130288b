"""Near-duplicate vectors by an inverted multi-index.

Unit vectors are cut in half and each half has its own small codebook; a pair of
codewords is a cell of the product grid. A vector visits the cells in order of
how far it would have to move to get there, which the planes between codewords
tell for each half. It stops where a linked vector is found with less than the
probability that the target recall leaves over: of the whole distance between two
linked vectors only a part, by the number of dimensions, leads towards any one
cell. What it has met is then checked in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.texts import map_batches
from stratum.session import job_dir

MIN_COSINE = 0.98
# Least share of links that the visited cells hold, if what parts linked vectors has no preferred direction.
TARGET_RECALL = 0.9995
# Vectors that the codebooks are fitted to, about; they are chosen by hash.
FITTED = 10_000
# Vectors whose visits a task holds at a time.
VISITORS = 250
# Vectors of a cell, and visitors to it, that are compared at a time.
BLOCK = 1_000


def fit_codebook(points: np.ndarray, size: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Codewords by k-means: the means of what lies nearest to each."""
    words = np.unique(points, axis=0)
    words = words[np.random.default_rng(seed).permutation(len(words))[:size]]
    for _ in range(rounds):
        nearest = ((words**2).sum(1) - 2 * points @ words.T).argmin(1)
        count = np.bincount(nearest, minlength=len(words))
        total = np.zeros_like(words)
        np.add.at(total, nearest, points)
        words = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], words)
    return np.unique(words, axis=0)


def moves(points: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword of each point, and the least squared distance to move to be nearest to each other one."""
    squares = ((points[:, None, :] - words[None]) ** 2).sum(2)
    home = squares.argmin(1)
    apart = np.sqrt(((words[home][:, None, :] - words[None]) ** 2).sum(2))
    gap = (squares - squares.min(1)[:, None]) / np.maximum(2 * apart, 1e-12)
    return home, np.where(apart > 0, gap, 0) ** 2


def visits(vector_moves: tuple[np.ndarray, np.ndarray], reach: float) -> list[tuple[int, int]]:
    """Cells by rising distance, as the two sorted lists of codewords give them, up to ``reach``."""
    first, second = vector_moves
    order_a, order_b = first.argsort(kind="stable"), second.argsort(kind="stable")
    found = []
    for a in order_a:
        if first[a] + second[order_b[0]] > reach:
            break
        for b in order_b:
            if first[a] + second[b] > reach:
                break
            found.append((first[a] + second[b], int(a), int(b)))
    return [(a, b) for _, a, b in sorted(found)]


def reach_of(min_cosine: float, width: int, recall: float) -> float:
    """Squared distance towards a cell beyond which at most ``1 - recall`` of linked vectors of ``width`` entries lie.

    Towards two cells of the halves at once, a random direction's share of the
    squared distance is distributed like the sum of two squared normal values.
    """
    share = 1.0 if recall >= 1 else min(-2 * np.log(1 - recall) / width, 1.0)
    return (2 - 2 * min_cosine) * share + 1e-9


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, fitted: int = FITTED,
                   recall: float = TARGET_RECALL) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    ``vectors`` has ``vec_id, embedding, label``. Gives for every row ``vec_id,
    n_links`` (other rows linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable) and ``kept``. The codebooks are fitted to about
    ``fitted`` vectors chosen by hash; the index holds every vector. With a
    ``recall`` of 1 all cells are visited in which a link may lie at all.

    Vectors that are null, zero, or hold null, NaN or infinite components, and
    rows with a null label or ``vec_id``, link with nothing. Equal vectors are
    compared once. Vectors of different lengths never link. Other columns are
    left out.
    """
    spark, folder = vectors.sparkSession, job_dir(vectors.sparkSession, "near-vectors")
    whole = F.col("embedding").cast("array<double>")
    sound = (F.size("embedding") > 0) & F.forall(whole, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (
        F.exists(whole, lambda x: x != 0)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    marked = vectors.select("vec_id", "label", F.when(sound, whole).alias("vector")).withColumn(
        "mark", F.when(F.col("vector").isNotNull(), F.sha2(F.concat_ws(",", "label", F.to_json("vector")).cast("binary"), 256)))
    marked.write.parquet(f"{folder}/marked")
    marked = spark.read.parquet(f"{folder}/marked")
    distinct = marked.where("mark is not null").groupBy("mark").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    # Codebooks for the most common length; other lengths fall into cells by the same rule, cut or filled with zeros.
    total = distinct.count()
    chosen = F.pmod(F.xxhash64("mark"), F.lit(2**40)) < int(2**40 * min(fitted / max(total, 1), 1))
    sample = [r.vector for r in distinct.where(chosen).select("vector").toLocalIterator()]
    width = max((len(v) for v in sample), default=2)
    half, reach = max(width // 2, 1), reach_of(min_cosine, width, recall)
    unit = np.array([np.pad(np.array(v) / np.abs(v).max(), (0, width - len(v))) for v in sample]).reshape(-1, width)
    unit /= np.maximum(np.linalg.norm(unit, axis=1), 1e-300)[:, None]
    words = int(np.ceil(max(total, 1) ** 0.25)) + 1  # so cells grow like the root of the number of vectors
    books = (fit_codebook(unit[:, :half], words), fit_codebook(unit[:, half:], words)) if len(unit) else None

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, VISITORS):
                yield visit_some(*(c.to_pylist() for c in batch.slice(first, VISITORS).columns))

    def visit_some(ids: list, copies: list, labels: list, vectors: list) -> pa.RecordBatch:
        units = [np.array(v) / np.abs(v).max() for v in vectors]
        units = [v / np.linalg.norm(v) for v in units]
        padded = np.array([np.pad(v[:width], (0, max(width - len(v), 0))) for v in units])
        (home_a, to_a), (home_b, to_b) = moves(padded[:, :half], books[0]), moves(padded[:, half:], books[1])
        rows = []
        for k, v in enumerate(units):
            packed, home = v.tobytes(), (int(home_a[k]), int(home_b[k]))
            rows += [(f"{labels[k]}/{len(v)}/{a}/{b}", ids[k], copies[k], (a, b) == home, packed)
                     for a, b in visits((to_a[k], to_b[k]), reach)]
        types = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                               ["cell", "id", "copies", "home", "unit"])

    visitors = map_batches(distinct, ["id", "copies", "label", "vector"], visit,
                           "cell string, id long, copies long, home boolean, unit binary")
    visitors.write.parquet(f"{folder}/visitors")
    visitors = spark.read.parquet(f"{folder}/visitors")

    # A crowded cell is compared in blocks: every block of visitors with every block of those at home.
    crowds = visitors.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"),
                                          F.ceil(F.count_if("home") / BLOCK).alias("home_blocks")).where("home_blocks > 0")
    placed = visitors.join(crowds, "cell").withColumn("h", F.xxhash64("id"))
    asking = placed.select("cell", F.pmod("h", "blocks").alias("x"),
                           F.explode(F.sequence(F.lit(0), F.col("home_blocks") - 1)).alias("y"), "id", "copies",
                           F.lit(True).alias("asks"), "unit")
    at_home = placed.where("home").select("cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("x"),
                                          F.pmod("h", "home_blocks").alias("y"), "id", "copies",
                                          F.lit(False).alias("asks"), "unit")
    blocks = asking.union(at_home).select(F.xxhash64("cell", "x", "y").alias("block"), "id", "copies", "asks", "unit")
    blocks = blocks.repartition("block").sortWithinPartitions("block", "asks", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[0] != current:
                    found += _links(rows, min_cosine)
                    current, rows = row[0], []
                rows.append(row)
            yield _link_batch(found)
        yield _link_batch(_links(rows, min_cosine))

    map_batches(blocks, ["block", "id", "copies", "asks", "unit"], compare, "a long, b long, n long").write.parquet(
        f"{folder}/links")
    links = spark.read.schema("a long, b long, n long").parquet(f"{folder}/links")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    component = connected_components(links.where("b is not null").select("a", "b"))
    of_mark = (distinct.select("mark", "id", "copies").join(counts, "id", "left").join(component, "id", "left")
               .select("mark", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    found = marked.select("vec_id", "mark").join(of_mark, "mark", "left")
    component_id = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component_id.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component_id, F.lit(True)).alias("kept"))


def _link_batch(found: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([f[k] for f in found], pa.int64()) for k in range(3)], ["a", "b", "n"])


def _links(rows: list[tuple], min_cosine: float) -> list[tuple]:
    """Rows ``(asking, None, linked rows)`` and links ``(a, b, 0)`` that connect what is linked in a block."""
    home = [r for r in rows if not r[3]]
    asking = [r for r in rows if r[3]]
    if not home or not asking:
        return []
    a, b = (np.array([np.frombuffer(r[4]) for r in side]) for side in (asking, home))
    linked = a @ b.T >= min_cosine
    ids_a, ids_b = np.array([r[1] for r in asking]), np.array([r[1] for r in home])
    linked &= ids_a[:, None] != ids_b[None]
    totals = linked @ np.array([r[2] for r in home])
    out = [(int(i), None, int(n)) for i, n in zip(ids_a, totals, strict=True) if n]
    # Least node that each one reaches over the links of this block, asking vectors before those at home.
    n, label = len(ids_a), np.arange(len(ids_a) + len(ids_b))
    while True:
        at_a, at_b = label[:n], label[n:]
        at_b = np.minimum(at_b, np.where(linked, at_a[:, None], len(label)).min(0))
        at_a = np.minimum(at_a, np.where(linked, at_b[None], len(label)).min(1))
        new = np.concatenate([at_a, at_b])
        if (new == label).all():
            break
        label = new
    ids = np.concatenate([ids_a, ids_b])
    return out + [(int(i), int(j), 0) for i, j in zip(ids, ids[label], strict=True) if i != j]


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """``linked_vectors`` over the whole table ``embeddings``."""
    return linked_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
