"""Toxicity by a chain of linear classifiers over the words of a text.

Categories are predicted one after another. The model of each category sees, next
to the words, the probabilities that the earlier models gave. While fitting,
these come from models that haven't seen the row (out of fold), so that later
models learn how far the earlier ones can be trusted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.texts import map_batches, read_documents, slices

MAX_LABELLED = 6_000
MAX_WORDS = 400
# Chi-squared measure that few words reach by chance, even among very many.
MIN_TELLING = 25.0
FOLDS = 5
# Toxic texts are few, so a probability well below a half already stands out.
MIN_PROBABILITY = 0.3
# Words that tell which kind of toxicity a labelled text holds.
KINDS = {
    "insult": ("idiot", "moron", "stupid", "clown", "loser"),
    "contempt": ("trash", "scum", "worthless", "pathetic", "disgusting"),
}
# Letters A-Z become lower case, other ASCII characters but letters and digits become blanks.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32 for c in range(256))


def word_hashes(text: str) -> set[int]:
    """Hashes of the distinct words of a text, without case and punctuation."""
    return set(map(zlib.crc32, set(text.encode("utf-8", "replace").translate(_FOLD).split())))


@dataclass
class ClassifierChain:
    """Linear models in order: ``weights[k]`` holds those of the words, of the earlier categories, and the constant."""

    categories: list[str]
    words: dict[int, int]
    weights: list[np.ndarray]

    def predict(self, texts: list[str]) -> np.ndarray:
        """Probability of each category for each text."""
        out = np.zeros((len(texts), len(self.weights)))
        held = [[self.words[h] for h in word_hashes(t) & self.words.keys()] for t in texts]
        for k, w in enumerate(self.weights):
            n = len(self.words)
            score = np.array([w[h].sum() for h in held]) + out[:, :k] @ w[n:n + k] + w[-1]
            out[:, k] = 1 / (1 + np.exp(-score))
        return out


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, rounds: int = 12) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last column of ``x`` is 1 and isn't penalised."""
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_chain(held: list[set[int]], labels: Mapping[str, np.ndarray], max_words: int = MAX_WORDS,
              folds: int = FOLDS) -> ClassifierChain:
    """Fit a chain to rows given as sets of word hashes and 0/1 labels per category, in their order.

    Only the ``max_words`` words are used that are most overrepresented in some
    category, by the chi-squared measure, and none below ``MIN_TELLING``.
    """
    n = len(held)
    hashes, column = np.unique(np.array([h for s in held for h in s], np.int64), return_inverse=True)
    row = np.repeat(np.arange(n), [len(s) for s in held])
    total = np.bincount(column, minlength=len(hashes))
    telling = np.zeros(len(hashes))
    for y in labels.values():
        expected = total * max(y.mean(), 1 / n)
        telling = np.maximum(telling, np.maximum(np.bincount(column, y[row], len(hashes)) - expected, 0) ** 2 / expected)
    best = np.argsort(-telling, kind="stable")[:max_words]
    best = best[telling[best] >= MIN_TELLING]
    words = {int(hashes[b]): k for k, b in enumerate(best)}
    x = np.zeros((n, len(words)))
    for r, s in enumerate(held):
        x[r, [words[h] for h in s & words.keys()]] = 1
    fold, earlier, weights = np.arange(n) % folds, np.zeros((n, 0)), []
    for y in labels.values():
        full = np.column_stack([x, earlier, np.ones(n)])
        unseen = np.zeros(n)
        for f in range(folds):
            w = fit_logistic(full[fold != f], y[fold != f])
            unseen[fold == f] = 1 / (1 + np.exp(-np.clip(full[fold == f] @ w, -30, 30)))
        weights.append(fit_logistic(full, y))
        earlier = np.column_stack([earlier, unseen])
    return ClassifierChain(list(labels), words, weights)


def fit_toxicity(docs: DataFrame, labels: DataFrame, kinds: Mapping[str, tuple[str, ...]] = KINDS,
                 max_labelled: int = MAX_LABELLED) -> ClassifierChain | None:
    """Fit a chain that ends in the category ``toxic`` to at most ``max_labelled`` rows of ``labels``.

    A row marked toxic belongs to each kind of which it holds a word. Rows are
    chosen by a hash of the id. None if no row is marked or none is unmarked.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_labelled))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, toxic), texts in slices(batches, text=2):
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(toxic, pa.int64()),
                                   pa.array(map(list, map(word_hashes, texts)), pa.list_(pa.int64()))],
                                  ["doc_id", "toxic", "words"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("toxic", F.col("toxic").cast("long"))
    rows = sorted(map_batches(sample, ["doc_id", "toxic", "text"], read, "doc_id long, toxic long, words array<long>").collect(),
                  key=lambda r: (r.doc_id, r.toxic))
    toxic = np.array([r.toxic > 0 for r in rows], float)
    if not 0 < toxic.sum() < len(rows):
        return None
    held = [set(r.words) for r in rows]
    marks = {kind: {zlib.crc32(w.encode()) for w in words} for kind, words in kinds.items()}
    return fit_chain(held, {kind: toxic * np.array([not m.isdisjoint(h) for h in held]) for kind, m in marks.items()}
                     | {"toxic": toxic})


def score_toxicity(docs: DataFrame, chain: ClassifierChain | None) -> DataFrame:
    """``doc_id``, a probability ``p_<category>`` for each category, and ``is_toxic`` (the last one reaches ``MIN_PROBABILITY``).

    A null text is read as empty. Rows stay one for one; other columns are left
    out. Without a chain there is only ``is_toxic``, which is then null.
    """
    if chain is None:
        return docs.select("doc_id", F.lit(None).cast("boolean").alias("is_toxic"))
    names = [f"p_{c}" for c in chain.categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids,), texts in slices(batches):
            p = chain.predict(texts)
            yield pa.record_batch([pa.array(ids, pa.int64()), *map(pa.array, p.T), pa.array(p[:, -1] >= MIN_PROBABILITY)],
                                  ["doc_id", *names, "is_toxic"])

    return map_batches(docs, ["doc_id", "text"], score,
                       f"doc_id long, {', '.join(f'{n} double' for n in names)}, is_toxic boolean")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """``score_toxicity`` over all documents, with a chain fitted to the table ``labels``."""
    docs = read_documents(spark, root)
    return score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))
