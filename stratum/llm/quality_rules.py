"""Keeping documents of good quality: fixed rules, then boosted trees over document statistics.

The statistics are counts over whole texts. The trees are fitted to a bounded
sample of labelled documents and may only lower a document's score as its share
of symbols, repeated words or repeated lines grows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from stratum.llm.texts import read_documents, ship_package

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Labelled documents that the trees are fitted to at most.
MAX_LABELLED = 5_000
# A document stays if the trees give it at least this probability of being good.
MIN_PROBABILITY = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MORE = ["n_distinct_words", "n_upper", "n_digits", "n_lines", "n_long_words"]
# Features of the trees, and whether the score may only fall (-1) as they grow.
FEATURES = {"word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1, "distinct_share": 0,
            "upper_share": -1, "digit_share": 0, "long_word_share": 0, "line_words": 0}


def repeated_words(codes: np.ndarray, owner: np.ndarray, n_texts: int, width: int = WINDOW_WORDS) -> np.ndarray:
    """Words of each text that lie in a window of ``width`` words which the text holds at least twice.

    ``codes`` numbers the words of all texts one after another, ``owner`` the
    texts. Windows are numbered by joining a window's number with the next word.
    """
    n = len(codes) - width + 1
    if n < 1:
        return np.zeros(n_texts, int)
    windows = codes
    for k in range(1, width):
        following = codes[k:]
        windows = pd.factorize(windows[:len(following)] * (codes.max() + 1) + following)[0]
    whole = np.flatnonzero(owner[:n] == owner[width - 1:])
    again = whole[pd.Series(windows[whole] * n_texts + owner[whole]).duplicated(keep=False).to_numpy()]
    covered = np.zeros(len(codes), bool)
    for k in range(width):
        covered[again + k] = True
    return np.bincount(owner[covered], minlength=n_texts)


def text_counts(texts: list[str]) -> pd.DataFrame:
    """The counts of ``COUNTS`` and more for each text. Words lie between blanks and the characters 9 to 13."""
    words = [t.encode("utf-8", "replace").split() for t in texts]
    n_words = np.array([len(w) for w in words], int)
    flat = [w for ws in words for w in ws]
    owner = np.repeat(np.arange(len(texts)), n_words)
    codes = pd.factorize(np.array(flat, object))[0] if flat else np.zeros(0, int)
    distinct = np.unique(codes * len(texts) + owner) % max(len(texts), 1)
    long_words = np.fromiter((len(w) > 12 for w in flat), bool, len(flat))

    def duplicates(text: str) -> int:
        lines = text.split("\n")
        if len(set(lines)) == len(lines):
            return 0
        full = [x for x in lines if x.strip(" \t\n\x0b\x0c\r")]
        return len(full) - len(set(full))

    return pd.DataFrame({
        "n_words": n_words,
        "word_chars": [len(t) - sum(map(t.count, " \t\n\x0b\x0c\r")) for t in texts],
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
        "n_dup_lines": [duplicates(t) for t in texts],
        "n_repeat_words": repeated_words(codes, owner, len(texts)),
        "n_distinct_words": np.bincount(distinct, minlength=len(texts)),
        "n_upper": [len(t) - len(t.translate(_NO_UPPER)) if t.isascii() else sum(map(str.isupper, t)) for t in texts],
        "n_digits": [sum(map(t.count, "0123456789")) for t in texts],
        "n_lines": [t.count("\n") + 1 for t in texts],
        "n_long_words": np.bincount(owner, long_words, len(texts)).astype(int),
    })


_NO_UPPER = dict.fromkeys(range(65, 91))


def features(counts: pd.DataFrame) -> np.ndarray:
    """The columns of ``FEATURES``, all finite."""
    words, chars = counts.n_words.clip(lower=1), counts.word_chars.clip(lower=1)
    return np.column_stack([
        counts.word_chars / words, counts.n_symbols / chars, counts.n_dup_lines / counts.n_lines.clip(lower=1),
        counts.n_repeat_words / words, counts.n_distinct_words / words**0.9, counts.n_upper / chars,
        counts.n_digits / chars, counts.n_long_words / words, counts.n_words / counts.n_lines.clip(lower=1)])


def quality_of(text: Column, model: BoostedTrees | None) -> Column:
    """Counts and verdict for a text column: a struct of ``COUNTS``, ``base_failed`` and ``kept``."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        parts = [pd.DataFrame(columns=[*COUNTS, "base_failed", "kept"])]
        for rows in _parts(texts):
            counts = text_counts(rows)
            failed = ((counts.n_words < MIN_WORDS)
                      | (100 * counts.n_repeat_words > MAX_REPEATED_PERCENT * counts.n_words))
            good = (np.ones(len(rows), bool) if model is None
                    else model.score(features(counts)) >= np.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY)))
            parts.append(counts[COUNTS].assign(base_failed=failed, kept=~failed & good))
        return pd.concat(parts[1:] or parts, ignore_index=True)

    return judge(text)


def _parts(texts: pd.Series, max_chars: int = 4_000_000):
    """Runs of texts of about ``max_chars`` together, null read as empty."""
    part, size = [], 0
    for t in texts:
        part.append(t or "")
        size += len(part[-1])
        if size >= max_chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> BoostedTrees | None:
    """Fit the trees to ``labels`` (``doc_id, quality``), ``max_labelled`` of them, chosen by a hash of the id.

    Gives None, which keeps whatever passes the fixed rules, if the labelled
    documents don't include both good and bad ones.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(max_labelled))

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([row for part in _parts(texts) for row in features(text_counts(part)).tolist()], dtype=object)

    # At most max_labelled rows of two numbers are broadcast, and as many rows of features come back.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        measure("text").alias("x"), "quality", "doc_id").toPandas().sort_values("doc_id")
    if rows.quality.nunique() < 2:
        return None
    return fit_boosted_trees(np.array(rows.x.tolist(), float), (rows.quality > 0).to_numpy(float),
                             np.array(list(FEATURES.values())))


def judge_documents(docs: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """Counts and verdict of every document: ``doc_id``, ``n_words`` and the other counts, ``base_failed, kept``.

    A null text has no words and fails. Rows stay one for one, repeated ones and
    null ids included.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", quality_of(F.col("text"), model).alias("quality")).select("doc_id", "quality.*")


def keep_good_documents(docs: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """The documents that pass, with all their columns."""
    ship_package(docs.sparkSession)
    return docs.where(quality_of(F.col("text"), model)["kept"])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """``judge_documents`` over all documents, with trees fitted to the table ``labels``."""
    docs = read_documents(spark, root)
    return judge_documents(docs, fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet")))
