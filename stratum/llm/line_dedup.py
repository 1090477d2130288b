"""Dropping lines that many documents share, with levelled sorted runs of line hashes.

Line keys are counted batch by batch. A batch first merge-anti-joins the keys
that earlier batches have already shown to be common, which need no further
counting, and then adds its own counts as a sorted run. As soon as a level holds
``FANOUT`` runs they are compacted into one run of the next level, so a key lies
in few runs however many batches have come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.texts import read_documents
from stratum.session import job_dir

MIN_DOCUMENTS = 10
FANOUT = 4
BATCHES = 4
# White space that is stripped from both ends of a line: blank and the characters 9 to 13.
BLANKS = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """Each line of a text as a 128-bit key of its stripped text with A-Z in lower case; null if blank."""
    folded = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(BLANKS))
        return F.when(bare != "", F.struct(F.xxhash64(bare).alias("a"), F.xxhash64(F.lit(1), bare).alias("b")))

    return F.transform(F.split(folded, "\n", -1), key)


class LineRuns:
    """Levels of sorted runs ``(key, n)``: how many documents hold a line, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS, fanout: int = FANOUT):
        self.spark, self.folder, self.min_documents, self.fanout = spark, folder, min_documents, fanout
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        counts.sortWithinPartitions("key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def counts(self, paths: list[str] | None = None) -> DataFrame:
        """Documents per key over some runs, by default all."""
        paths = [p for level in self.levels for p in level] if paths is None else paths
        return self.spark.read.schema("key struct<a:long,b:long>, n long").parquet(*paths).groupBy("key").agg(
            F.sum("n").alias("n"))

    def common(self) -> DataFrame:
        """Keys found in at least ``min_documents`` documents so far."""
        return self.counts().where(F.col("n") >= self.min_documents).select("key")

    def add(self, keys: DataFrame) -> None:
        """Add a batch: one row ``key`` for each document and distinct line."""
        counts = keys.groupBy("key").agg(F.count("*").alias("n"))
        if self.written:
            counts = counts.join(self.common().hint("merge"), "key", "left_anti")
        self._write(counts, 0)
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                self.levels[level] = []
                self._write(self.counts(runs), level + 1)


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES,
                      keep_first: bool = False) -> DataFrame:
    """Remove the lines that at least ``min_documents`` documents share, in all of them.

    With ``keep_first`` each such line stays in the document with the smallest
    ``doc_id`` that holds it, so that nothing vanishes of which there are many copies.

    Gives ``docs`` with ``text`` replaced by its other lines, joined by line
    feeds, and the columns ``n_lines`` (before) and ``n_dropped``, which replace
    columns of these names. Lines are compared without white space at their ends
    and with A-Z in lower case; blank lines stay.

    Every row counts as a document, repeated ones too. A null text is one empty
    line and comes back as the empty text. Documents may have a null ``doc_id``;
    rows that repeat a ``doc_id`` keep or lose a line together.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "line-runs")
    lines = docs.select("doc_id", F.explode(F.array_distinct(F.filter(line_keys(F.col("text")), F.isnotnull)))
                        .alias("key"))
    lines.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))).write.partitionBy("batch").parquet(
        f"{folder}/lines")
    lines = spark.read.schema("doc_id long, key struct<a:long,b:long>, batch int").parquet(f"{folder}/lines")
    runs = LineRuns(spark, f"{folder}/runs", min_documents)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("key"))

    common, loses = runs.common(), F.lit(True)
    if keep_first:
        common.join(lines.groupBy("key").agg(F.min("doc_id").alias("first")), "key").write.parquet(f"{folder}/common")
        common = spark.read.schema("key struct<a:long,b:long>, first long").parquet(f"{folder}/common")
        loses = ~F.col("doc_id").eqNullSafe(F.col("first"))
    # A hot line makes one hot key here; the join is by sort and merge, whose hot partitions Spark splits.
    dropped = (lines.join(common, "key").where(loses).groupBy(F.col("doc_id").alias("_common_of"))
               .agg(F.collect_set("key").alias("_common_keys")))
    kept = F.filter(
        F.arrays_zip(F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("line"), line_keys(F.col("text")).alias("key")),
        lambda x: F.coalesce(~F.array_contains(F.col("_common_keys"), x["key"]), F.lit(True)))
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long")
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return (docs.select(*own).join(dropped, F.col("doc_id").eqNullSafe(F.col("_common_of")), "left")
            .withColumn("n_lines", n_lines)
            .withColumn("_kept", F.when(F.col("_common_keys").isNotNull(), kept["line"]))
            .withColumn("n_dropped", F.coalesce(F.col("n_lines") - F.size("_kept"), F.lit(0)).cast("long"))
            .withColumn("text", F.coalesce(F.array_join("_kept", "\n"), "text", F.lit("")))
            .select(*own, "n_lines", "n_dropped"))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """For every document the number of its lines, of those dropped, and a digest of the text that stays."""
    return drop_common_lines(read_documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
