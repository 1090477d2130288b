"""Token files, fill-in-the-middle and whitening against plain versions of the same rules, on made-up rows."""

from __future__ import annotations

import collections
import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stratum.llm import fill_in_middle, token_files, whitening, word_tokens
from stratum.llm.token_blocks import TokenReader, TokenWriter, pack, unpack
from stratum.session import job_dir

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
COLUMNS = "doc_id long, text string, n string, start int, ids string, form int"
ODD = ["a", "B", "é", "ß", "İ", "Σ", "ς", "t", "r", " ", " ", ",", ".", "!", "'", "'s", "\n", "\t", "\x1c", "\x85", "́", "̇",
       " ", "1", "2", "日", "<", "P", "S", "M", ">", "<|endoftext|>", "don't", "TARİHİ."]


def _texts(n: int, most: int = 40, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ODD) for _ in range(rng.randint(0, most))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Nulls, blanks, marks, a very long text, repeated rows and other columns."""
    texts = [*_texts(300), None, "", " \n\t", "word", "x <S> y", " ".join(_texts(2_000, seed=5)), "a" * 300_000]
    data = [(3 * i - 40, t, "clash", 7, None, 1) for i, t in enumerate(texts)]
    return [*data, data[5], data[5], data[-2], (None, "no id", None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


@pytest.fixture(scope="module")
def plain() -> Tokenizer:
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_word_ids_equal_those_of_whole_texts(plain):
    own, texts = word_tokens.WordTokenizer(word_tokens.read_definition(WORDS)), [*_texts(3_000, seed=8), None]
    for first in range(0, len(texts), 500):
        part = texts[first:first + 500]
        ids, bounds = own.encode(pa.array(part))
        got = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in part]
    assert own.encode(pa.array([], pa.string()))[1].tolist() == [0]


@pytest.mark.parametrize("width", [0, 1, 7, 16, 31, 32])
def test_packing_bits_comes_back(width):
    values = np.random.default_rng(width).integers(0, 1 << width, (3, 1024), np.uint64).astype(np.uint32)
    assert (unpack(pack(values, width), width) == values).all()


@pytest.mark.parametrize("percentile", [0, 50, 95, 100])
def test_blocks_are_read_from_any_position(percentile):
    rng = np.random.default_rng(2)
    ids = np.concatenate([rng.integers(0, 300, 5_000), rng.integers(0, 2**32, 700), np.full(3_000, 2**32 - 1), [0, 2**32 - 1]]).astype(np.uint32)
    bounds = np.array([0, 0, 1_500, 1_501, 6_000, len(ids)])
    file = io.BytesIO()
    writer = TokenWriter(file, percentile)
    writer.add([9, None, 11], ids[:1_501], bounds[:4])
    writer.add([12, 13], ids[1_501:], bounds[3:] - 1_501)
    assert writer.finish() == (5, len(ids))
    reader = TokenReader(file)
    for start, stop in [(0, 0), (0, 1), (1_023, 1_025), (5_100, 8_000), (0, len(ids))]:
        assert (reader.tokens(start, stop) == ids[start:stop]).all()
    found = [(i, part[a:b].tolist()) for names, part, cuts in reader.read_documents(2_000)
             for i, a, b in zip(names, cuts, cuts[1:])]
    assert found == [(i, ids[a:b].tolist()) for i, a, b in zip([9, None, 11, 12, 13], bounds, bounds[1:])]
    with pytest.raises(ValueError):
        TokenReader(io.BytesIO(file.getvalue()[:-5]))


def test_files_hold_documents_in_order(spark, docs, rows, plain):
    folder = job_dir(spark, "test-token-files")
    token_files.write_token_files(docs, folder, word_tokens.read_definition(WORDS), end_id=2)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    want = collections.Counter()
    for i, text, *_ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        want[i, len(ids) // 4, zlib.crc32(ids)] += 1
    assert collections.Counter((r.doc_id, r.n_tokens, zlib.crc32(r.ids)) for r in got) == want
    order = [-10**9 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:k]) for k in range(len(got))]


def test_no_documents_give_no_files(spark):
    folder = job_dir(spark, "test-token-files")
    token_files.write_token_files(spark.createDataFrame([], COLUMNS), folder, word_tokens.read_definition(WORDS))
    assert token_files.read_token_files(spark, folder).count() == 0


def _turned(doc_id: int | None, text: str) -> tuple:
    tokens = re.findall("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_turned_texts_equal_a_plain_version_and_come_back(spark, docs, rows):
    got = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs)).collect()
    want = collections.Counter((i, *_turned(i, t or ""), t or "") for i, t, *_ in rows)
    assert collections.Counter(map(tuple, got)) == want
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    none = spark.createDataFrame([], COLUMNS)
    assert fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(none)).count() == 0


def _check_whitening(spark, data: list[tuple], most: int = 8) -> None:
    """Compare with a full decomposition of the covariance matrix."""
    frame = spark.createDataFrame([(*r, "clash", 1) for r in data], "vec_id long, embedding array<float>, component string, n int")
    got = whitening.whiten(frame.repartition(3)).collect()
    sound = [(i, v) for i, v in data if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    width = max((len(v) for _, v in sound), default=0)
    x = np.zeros((len(sound), width))
    for k, (_, v) in enumerate(sound):
        x[k, :len(v)] = np.array(v, np.float32)
    x = np.floor(1024 * x).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    y = x - x.mean(0) if n else x
    variances, vectors = np.linalg.eigh(y.T @ y / max(n, 1)) if y.size else (np.empty(0), None)
    variances = variances[::-1][:most]
    variances = variances[variances > 1e-9 * max(variances.max(initial=0), 1e-9)]
    deviations = {i: int(((n * row - sums).astype(object) ** 2).sum()) for (i, _), row in zip(sound, x)}
    assert len(got) == n * len(variances)
    by_row = collections.defaultdict(dict)
    for r in got:
        assert r.n == n and int(r.deviation) == deviations[r.vec_id] and r.identity_error < 1e-9
        assert abs(r.explained - variances[r.component - 1] / (y**2).sum() * n) < 1e-9
        by_row[r.vec_id][r.component] = r.whitened
    apart = np.abs(np.diff(variances, append=0)) > 1e-3 * variances
    for k in range(len(variances)):
        if apart[k] and (k == 0 or apart[k - 1]) and k + 1 < most:  # a direction of its own
            plain = y @ vectors[:, ::-1][:, k] / np.sqrt(variances[k])
            own = np.array([by_row[i][k + 1] for i, _ in sound])
            assert min(np.abs(own - plain).max(), np.abs(own + plain).max()) < 1e-8


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    table = rng.normal(size=(400, 30)) * np.linspace(1, 0.05, 30)
    data = [(i, row.tolist()) for i, row in enumerate(table)]
    odd = [(900, None), (901, [None, *[0.5] * 29]), (902, [float("nan")] * 30), (903, [float("inf"), *[0.0] * 29]), (904, [0.25] * 7)]
    _check_whitening(spark, data + odd)
    _check_whitening(spark, [*data, data[3], data[3], (None, [0.1] * 30)])


def test_whitening_of_few_directions(spark):
    axes = np.eye(12)
    _check_whitening(spark, [(2 * k + s, (axes[k] * (1 - 2 * s)).tolist()) for k in range(12) for s in (0, 1)])  # all alike
    _check_whitening(spark, [(i, [i / 7, 1.0, -i / 3, 0.0]) for i in range(20)])
    _check_whitening(spark, [(i, [float(i % 5), float(i % 3)]) for i in range(40)])
    _check_whitening(spark, [(1, [0.5, 0.25]), (2, [0.5, 0.25])])
    _check_whitening(spark, [(1, [0.5, 0.25])])
    _check_whitening(spark, [])


def test_deviations_are_exact_however_large():
    entries = np.array([[2**39, -5, 7], [1, 2, 3]])
    n, sums = 10**9, [10**12 + 7, -3, 5 * 10**9]
    assert whitening.exact_deviations(entries, n, sums) == [sum((n * int(a) - b) ** 2 for a, b in zip(r, sums)) for r in entries]
