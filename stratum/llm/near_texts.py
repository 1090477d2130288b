"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Every distinct set of shingles has minwise tokens: the smallest value of each of
several hash functions over the set. Two sets share a token with a probability
equal to their similarity. In each of several independent trees a set goes down
the branches named by chosen tokens. Nodes of few sets are compared exhaustively
on the full sets; larger ones branch on, each set taking a little more than one
branch on average, so that similar sets keep meeting.

A large node that keeps most of the sets of the node above holds sets alike, which
more branches wouldn't part. The sets of all such nodes, and of those still large
at the last level, meet by their rarest shingles instead: in an order from rare to
common, two similar sets share one of their first few. Sets that share a rare one are
compared exhaustively. Where very many share one, they are variants of the same
text: all are compared with the one nearest to what they have in common, and only
those that aren't connected with it are compared with the others. This misses nothing.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.texts import map_batches, read_documents, slices
from stratum.operators.joins import join_small
from stratum.session import job_dir

TOKENS = 32
TREES = 12
# Sets that a node may hold to be compared exhaustively.
NODE_SETS = 500
LEVELS = 8
# Columns of the membership matrix that are multiplied at a time.
_COLUMNS = 4096
# Counters, as a power of two, that tell rare shingles from common ones.
COUNTER_BITS = 18


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_FACTORS = _mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct runs of ``width`` words, A-Z in lower case.

    A text with fewer words is one run of them all; one without words has none.
    """
    words = [t.encode("utf-8", "replace").lower().split() for t in texts]
    flat = [w for ws in words for w in ws]
    if not flat:
        return [np.zeros(0, np.uint64) for _ in texts]
    codes, names = pd.factorize(np.array(flat, object))
    hashes = pd.util.hash_array(np.array([n.decode("latin-1") for n in names], object), categorize=False)[codes]
    sets, at = [], 0
    for ws in words:
        own = hashes[at:at + len(ws)]
        at += len(ws)
        runs = np.zeros(max(len(own) - width + 1, min(len(own), 1)), np.uint64)
        for k in range(min(width, len(own))):
            runs = _mix(runs + np.uint64(k + 1) + own[k:k + len(runs)])
        sets.append(np.unique(runs))
    return sets


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is connected with by links of at least ``percent`` similarity.

    Intersections come from the product of the membership matrix with itself,
    over the shingles that two sets or more hold.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    codes, values = pd.factorize(np.concatenate(sets))
    shared = np.bincount(codes, minlength=len(values)) > 1
    column = (np.cumsum(shared) - 1)[codes]
    keep = shared[codes]
    owner, column = owner[keep], column[keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for first in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        member = np.zeros((n, min(_COLUMNS, int(shared.sum()) - first)), np.float32)
        member[owner[a:b], column[a:b] - first] = 1
        common += member @ member.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        least = np.where(linked, label[None, :], n).min(1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def mark_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, mark`` (a digest of the whole set) and ``tokens`` of every document."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (doc_ids,), texts in slices(batches):
            sets = shingle_sets(texts, width)
            tokens = [(np.concatenate([(s[i:i + 20_000, None] * _FACTORS).min(0)[None] for i in range(0, len(s), 20_000)])
                       .min(0) >> np.uint64(32)).astype(np.int64).tolist() if len(s) else None for s in sets]
            yield pa.record_batch(
                [pa.array(doc_ids, pa.int64()), pa.array(map(len, sets), pa.int64()),
                 pa.array((hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets), pa.binary()),
                 pa.array(tokens, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "mark", "tokens"])

    return map_batches(docs, ["doc_id", "text"], mark, "doc_id long, n_shingles long, mark binary, tokens array<long>")


def candidate_groups(sets: DataFrame, folder: str, trees: int = TREES, similarity: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Small nodes, whose sets are to be compared, as rows ``node, id``, and each ``id`` of the crowded nodes once.

    ``sets`` has one row ``id, tokens`` per distinct set.
    """
    spark = sets.sparkSession

    def token(place: Column) -> Column:
        return F.element_at("tokens", (F.pmod(place, F.lit(TOKENS)) + 1).cast("int"))

    # The root branches on two tokens at once, which parts unrelated texts that share a phrase.
    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    rows = sets.withColumn("tree", tree).select(
        "id", F.xxhash64("tree", token(2 * F.col("tree")), token(2 * F.col("tree") + 1)).alias("node"),
        F.lit(None).cast("long").alias("above"))
    levels = []
    for level in range(1, LEVELS + 1):
        rows.write.parquet(f"{folder}/level-{level}")
        rows = spark.read.schema("id long, node long, above long").parquet(f"{folder}/level-{level}")
        sizes = rows.groupBy("node").agg(F.count("*").alias("n"), F.min("above").alias("above")).where("n > 1")
        alike = F.lit(level == LEVELS) | F.coalesce(F.col("n") >= similarity * F.col("above"), F.lit(False))
        kind = F.when(F.col("n") <= NODE_SETS, "small").when(alike, "crowded").otherwise("large")
        nodes = rows.select("id", "node").join(sizes.select("node", "n", kind.alias("kind")), "node")
        nodes.write.parquet(f"{folder}/nodes-{level}")
        nodes = spark.read.schema("node long, id long, n long, kind string").parquet(f"{folder}/nodes-{level}")
        levels.append(nodes)
        large = nodes.where("kind = 'large'")
        if large.isEmpty():
            break
        # One branch for all, and a second one at so many nodes that similar sets keep meeting.
        extra = F.pmod(F.xxhash64("node", F.lit("second")), F.lit(1000)) < int(1000 * (1 / similarity - 1))
        picks = F.when(extra, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
        rows = large.join(sets, "id").withColumn("pick", F.explode(picks)).select(
            "id", F.xxhash64("node", "pick", token(F.xxhash64("node", "pick"))).alias("node"), F.col("n").alias("above"))
    nodes = reduce(DataFrame.unionByName, levels)
    return nodes.where("kind = 'small'").select("node", "id"), nodes.where("kind = 'crowded'").select("id").distinct()


def distinct_groups(nodes: DataFrame) -> DataFrame:
    """Rows ``group, id`` of the nodes (rows ``node, id``) with two sets or more; of nodes with the same sets one stays."""
    return nodes.groupBy("node").agg(F.array_sort(F.collect_set("id")).alias("members")).where(
        F.size("members") > 1).select("members").distinct().select(
            F.xxhash64("members").alias("group"), F.explode("members").alias("id"))


def rarest_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as two similar sets need to share one of them.

    ``texts`` has rows ``id, text``. Gives ``shingle, id, size`` (of the set),
    ``rest`` (its shingles from this one on, in the order from rare to common) and
    ``common`` (how frequent its shingles are on average). The order goes by
    counters that shingles share by hash, so their number doesn't grow with the
    texts; any order that is the same for all sets is right. Shingles that no other set holds are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for _, part in slices(batches):
            shingles = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(part, width)])
            total += np.bincount((shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counts = map_batches(texts, ["id", "text"], count, "counter long, n long")
    counted = counts.groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(1 << COUNTER_BITS, np.int64)
    frequency[counted["counter"]] = counted["n"]

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids,), part in slices(batches):
            columns = [[np.zeros(0, np.int64)] for _ in range(4)] + [[np.zeros(0)]]
            for i, s in zip(ids, shingle_sets(part, width), strict=True):
                if not len(s):
                    continue
                n = frequency[(s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                first = np.lexsort((s, n))[:len(s) - (percent * len(s) + 99) // 100 + 1]
                place = np.flatnonzero(n[first] > 1)
                own = (s[first[place]].view(np.int64), np.full(len(place), i), np.full(len(place), len(s)),
                       len(s) - place, np.full(len(place), n.mean()))
                for column, values in zip(columns, own, strict=True):
                    column.append(values)
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in columns], ["shingle", "id", "size", "rest", "common"])

    return map_batches(texts, ["id", "text"], rarest, "shingle long, id long, size long, rest long, common double")


def sharing_sets(rarest: DataFrame) -> DataFrame:
    """``rarest`` with ``n``, the number of sets that share the shingle, and ``centre``, the one of them most like the others."""
    centre = F.min(F.struct(-F.col("common"), F.col("id").alias("centre")))["centre"]
    shared = rarest.groupBy("shingle").agg(F.count("*").alias("n"), centre.alias("centre")).where("n > 1")
    return rarest.drop("common").join(shared, "shingle")


def first_nodes(sharing: DataFrame) -> DataFrame:
    """Nodes of the sets that share a rare shingle, and of those that share a frequent one with its centre."""
    few = sharing.where(F.col("n") <= NODE_SETS).select(F.col("shingle").alias("node"), "id")
    around = sharing.where(F.col("n") > NODE_SETS).select("centre", "id").where("id != centre").distinct()
    stacks = around.groupBy("centre").agg(F.ceil(F.count("*") / NODE_SETS).alias("stacks"))
    members = join_small(around, stacks, "centre", "inner").select("centre", F.pmod(F.xxhash64("id"), "stacks").alias("stack"), "id")
    centres = stacks.select("centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("stacks") - 1)).alias("stack"),
                            F.col("centre").alias("id"))
    return few.unionByName(members.unionByName(centres).select(F.xxhash64("centre", "stack").alias("node"), "id"))


def remaining_nodes(sharing: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """Nodes that compare the sets not connected with their centre with all others that share the frequent shingle.

    ``component`` has rows ``id, component`` of what is connected so far. If the
    shingle is the first that two similar sets share, their sizes must suit what
    comes after it; sets meet by bands of such sizes.
    """
    frequent = sharing.where(F.col("n") > NODE_SETS)
    of_centre = frequent.select("centre").distinct().join(
        component.select(F.col("id").alias("centre"), F.col("component").alias("main")), "centre")
    apart = join_small(frequent.join(component, "id", "left"), of_centre, "centre").where(
        F.coalesce("component", "id") != F.coalesce("main", "centre"))

    def band(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(1.02))

    least = F.ceil(percent * F.col("size") / 100)
    most = F.floor(F.col("rest") * (100 + percent) / percent - F.col("size"))
    seeking = apart.where(most >= least).select("shingle", "id", F.explode(F.sequence(band(least), band(most))).alias("band"))
    sought = frequent.select("shingle", "id", band(F.col("size")).alias("band"))
    keys, half = ["shingle", "band"], NODE_SETS // 2
    blocks = seeking.groupBy(*keys).agg(F.ceil(F.count("*") / half).alias("rows")).join(
        sought.groupBy(*keys).agg(F.ceil(F.count("*") / half).alias("columns")), keys)

    def placed(sets: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return join_small(sets, blocks, keys, "inner").select(*keys, "id", F.pmod(F.xxhash64("id"), own).alias(own), every.alias(other))

    both = placed(seeking, "rows", "columns").unionByName(placed(sought, "columns", "rows"))
    return both.select(F.xxhash64(*keys, "rows", "columns").alias("node"), "id")


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows ``id, text`` of the documents named in ``ids``."""
    return join_small(docs.select(F.col("doc_id").alias("id"), "text"), ids, "id", "inner")


def confirmed_links(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect what is similar within each group, from the full sets of its texts."""
    together = members.join(texts_of(docs, members.select("id").distinct()), "id").select("group", "id", "text")
    together = together.repartition("group").sortWithinPartitions("group", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        sets: list[np.ndarray] = []
        current = None

        def links() -> list[tuple[int, int]]:
            if len(ids) < 2:
                return []
            return [(ids[i], ids[first]) for i, first in enumerate(linked_groups(sets, percent)) if i != first]

        for (group, doc_ids), texts in slices(batches, text=2):
            found = []
            for g, i, s in zip(group, doc_ids, shingle_sets(texts, width), strict=True):
                if g != current:
                    found += links()
                    current, ids, sets = g, [], []
                ids.append(i)
                sets.append(s)
            yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])
        last = links()
        yield pa.record_batch([pa.array([x[k] for x in last], pa.int64()) for k in (0, 1)], ["a", "b"])

    return map_batches(together, ["group", "id", "text"], compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` per cent similar.

    Gives ``doc_id, n_shingles, component_id, kept`` for every row: the smallest
    ``doc_id`` that is reachable over links, and whether that is the row's own.
    Equal sets are joined first, so copies cost no comparisons.

    A document without words has no shingles and is linked with nothing; one
    with a null ``doc_id`` takes no part either, has a null component and is
    kept. Rows that repeat a ``doc_id`` belong together. Other columns are left out.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "near-texts")
    mark_sets(docs, width).write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")
    named = marks.where("n_shingles > 0 and doc_id is not null")
    named.groupBy("mark").agg(F.min(F.struct(F.col("doc_id").alias("id"), "tokens")).alias("s")).select(
        "mark", "s.*").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    nodes, crowded = candidate_groups(sets.select("id", "tokens"), folder, similarity=percent / 100)
    crowded.write.parquet(f"{folder}/crowded")
    crowded = spark.read.schema("id long").parquet(f"{folder}/crowded")

    def links_within(nodes: DataFrame, name: str) -> DataFrame:
        distinct_groups(nodes).write.parquet(f"{folder}/groups-{name}")
        groups = spark.read.schema("group long, id long").parquet(f"{folder}/groups-{name}")
        confirmed_links(docs, groups, width, percent).write.parquet(f"{folder}/links-{name}")
        return spark.read.schema("a long, b long").parquet(f"{folder}/links-{name}")

    if crowded.isEmpty():
        component = connected_components(links_within(nodes, "all"))
    else:
        rarest_shingles(texts_of(docs, crowded), width, percent).write.parquet(f"{folder}/rarest")
        sharing_sets(spark.read.parquet(f"{folder}/rarest")).write.parquet(f"{folder}/sharing")
        sharing = spark.read.parquet(f"{folder}/sharing")
        first = links_within(nodes.unionByName(first_nodes(sharing)), "first")
        component = connected_components(first)
        rest = links_within(remaining_nodes(sharing, component, percent), "rest")
        if not rest.isEmpty():
            component = connected_components(first.unionByName(rest))
    of_set = sets.select("mark", "id").join(component, "id", "left").select(
        "mark", F.coalesce("component", "id").alias("component_id"))
    found = marks.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("mark")).alias("mark")).join(
        of_set, "mark", "left")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component_id.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component_id, F.lit(True)).alias("kept"))


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents that stand for their group of near duplicates, with all their columns.

    Of rows that repeat the smallest ``doc_id`` of a group, all stay.
    """
    dropped = near_duplicates(docs, width, percent).where("not kept").select(F.col("doc_id").alias("_copy_id"))
    return docs.join(dropped, F.col("doc_id") == F.col("_copy_id"), "left_anti")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates of all documents by three-word shingles and 85 per cent similarity."""
    return near_duplicates(read_documents(spark, root), width=3, percent=85)
