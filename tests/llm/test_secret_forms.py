"""Known forms of secrets and the allow-list against plain versions, and very long texts. All credentials are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from stratum.llm import secret_scan


def _plain(text: str) -> list[tuple]:
    """Known forms by Python's own matching: kind, start, end."""
    found = []
    for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII):
        found += [(m.start(), 0, "assign", m.end())] * (len(m[1]) >= 6)
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_known_forms_equal_a_plain_version(spark):
    rng = random.Random(6)
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", ":", "=", " ", "'", '"', "abc123", "x.y-", "AKIA", "ABCD1234",
             "0f" * 6, "é", "\U0001f511", "\n", "ſecret", "toKen"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in secret_scan.find_secrets(rows).collect()}
    assert [t for i, t in enumerate(texts) if got[i] != _plain(t)] == []


def test_allow_list_decides_as_its_grammar(spark):
    grammar = re.compile(r"^(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_=+/-]+|(?:[A-Za-z]*[_=+/-]+)+[A-Za-z]*"
                         r"|(?:[A-Za-z]+[0-9]{0,4}[_=+/-]+)+[A-Za-z]*[0-9]{0,4})$")
    rng = random.Random(7)
    words = ["".join(rng.choice("aB3-/") for _ in range(rng.randint(1, 11))) for _ in range(20_000)]
    words += ["0a1b2c3d-0a1b-0a1b-0a1b-0a1b2c3d4e5f", "0a1b2c3d-0a1b-0a1b-0a1b-0a1b2c3d4e5"]
    got = spark.createDataFrame([(w,) for w in words], "w string").select("w", secret_scan.is_explained(F.col("w")).alias("yes")).collect()
    assert [r.w for r in got if r.yes != bool(grammar.match(r.w))] == []


def test_texts_of_a_million_characters(spark):
    texts = ["word/" * 200_000, "name12-" * 150_000, "aB3/" * 25_000, "=" * 1_000_000, "a b" * 300_000, "0123456789" * 100_000,
             "token=" + "x/" * 500_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.end - s.start) for s in r.spans] for r in secret_scan.find_secrets(rows).collect()}
    assert got == {0: [], 1: [], 2: [], 3: [], 4: [], 5: [("hex", 1_000_000)], 6: [("assign", 1_000_006)]}
    assert [len(r.text) for r in secret_scan.mask_secrets(rows).orderBy("doc_id").collect()][:2] == [1_000_000, 1_050_000]
