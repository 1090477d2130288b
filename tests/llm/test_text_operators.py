"""Each operator on small made-up documents against a plain version of the same rule."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stratum.llm import (byte_bpe, license_scan, line_dedup, near_texts, near_vectors, packing,
                         quality_rules, secret_scan, texts, toxicity)

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
COLUMNS = "doc_id long, text string, n_lines string, spans int, component string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: nulls, blanks, one very long text, repeated rows, near copies, shared lines, other columns."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeThé") for _ in range(rng.randint(1, 8)))
    line = lambda n: " ".join(word() for _ in range(n)) + "."
    base = [line(12) for _ in range(12)]
    found = ["\n".join([*base[:k], line(6), *base[k + 1:]]) for k in range(12)]
    found += ["\n".join([line(9), "Shared LINE\t", line(4)]) for _ in range(12)]
    found += [None, "", " \n\t", "x", line(20_000), "a b \x1c c", "two words", "Two  WORDS", "  spaces   \n\n end "]
    data = [(i, t, "clash", 7, None) for i, t in enumerate(found)]
    return [*data, data[3], data[3], (None, "no id", None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def test_byte_bpe_equals_merging_and_comes_back(docs, none, rows):
    with open(RANKS, "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, RANKS), RANKS).collect()
    want = collections.Counter((i, np.array(plain.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t, *_ in rows)
    assert collections.Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got) == want
    assert byte_bpe.encode_documents(none, RANKS).count() == 0
    encoder, rng = byte_bpe.BytePairEncoder(ranks), random.Random(1)
    for _ in range(2_000):
        text = "".join(rng.choice("etaoins \n'.0é日") for _ in range(rng.randint(1, 60)))
        assert list(memoryview(encoder.encode(text)).cast("I")) == plain.encode_ordinary(text)


def test_packing_places_every_token_once(docs, none, rows):
    with open(WORDS, encoding="utf-8") as f:
        definition = f.read()
    plain = Tokenizer.from_str(definition)
    odd = [(900 + i, t) for i, t in enumerate(["DEVLETİ, TARİHİ.", "İ,.", "é́, x̣.", "don't 'S 12,5 İ\u0307!"])]
    more = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(odd, "doc_id long, text string"))
    texts = {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in [*rows, *odd]}
    tokens = collections.Counter((i, len(plain.encode(t or "", add_special_tokens=False).ids) + 1) for i, t, *_ in [*rows, *odd])
    pieces = packing.pack_documents(more, definition, size=256, windows=3).toPandas()
    assert pieces.length.sum() == sum(n * k for (_, n), k in tokens.items())
    for p in pieces[pieces.doc_id.notna()].itertuples():
        ids = texts[p.doc_id]
        assert p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
    pieces = pieces.sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id").length.cumsum()
    assert (pieces.offset == ends - pieces.length).all()
    sizes = pieces.groupby("sequence_id").length.sum()
    assert sizes.max() == 256 and all(n & (n - 1) == 0 for n in sizes) and (sizes < 256).sum() <= 8
    assert packing.pack_documents(none, definition).count() == 0


def test_common_lines_go_everywhere(docs, none, rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    count = collections.Counter(k for _, t, *_ in rows for k in {key(x) for x in (t or "").split("\n")} if k)
    want = collections.Counter()
    for i, t, *_ in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if count[key(x)] < 10]
        want[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    out = line_dedup.drop_common_lines(docs, min_documents=10)
    assert collections.Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()) == want
    assert out.columns == ["doc_id", "text", "spans", "component", "n_lines", "n_dropped"]
    assert line_dedup.drop_common_lines(none).count() == 0


def test_many_copies_leave_one_whole(spark, none):
    text = "A line of prose.\n\nAnother one."
    data = [(i, text if i % 2 else f"{text}\nOwn line {i}.") for i in range(5, 30)]
    docs = spark.createDataFrame([*data, (None, text), (None, "x")], "doc_id long, text string").repartition(3)
    out = corpus_pipeline.without_common_lines(spark, docs, "").collect()
    want = [(5, text), *[(i, f"\nOwn line {i}.") for i in range(6, 30, 2)], (None, "x")]
    assert collections.Counter(map(tuple, out)) == collections.Counter(want)
    assert line_dedup.drop_common_lines(none, keep_first=True).count() == 0


def test_counts_of_quality_rules(docs, none, rows):
    def plain(text: str) -> tuple:
        words, lines = re.findall("[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        at = collections.defaultdict(list)
        for i in range(len(words) - 4):
            at[tuple(words[i:i + 5])].append(i)
        repeated = {i + k for v in at.values() if len(v) > 1 for i in v for k in range(5)}
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))

    got = quality_rules.judge_documents(docs, None).collect()
    assert collections.Counter((r.doc_id, *r[1:6]) for r in got) == collections.Counter((i, *plain(t or "")) for i, t, *_ in rows)
    assert all(r.kept != r.base_failed for r in got)
    many = ["a b c d e f a b c d e g ## \n x\n x", "q w e r t " * 4, "one"]
    assert quality_rules.text_counts(many)[quality_rules.COUNTS].to_numpy().tolist() == [list(plain(t)) for t in many]
    assert quality_rules.judge_documents(none, None).count() == 0


def test_trees_learn_and_keep_to_their_constraints():
    from stratum.llm.boosted_trees import fit_boosted_trees
    rng = np.random.default_rng(1)
    x = rng.random((3_000, 3))
    y = ((x[:, 0] < 0.5) & (x[:, 1] > 0.2) | (rng.random(3_000) < 0.05)).astype(float)
    model = fit_boosted_trees(x[:2_000], y[:2_000], np.array([-1, 0, 0]))
    assert ((model.score(x[2_000:]) > 0) == y[2_000:]).mean() > 0.92
    grid = np.repeat(rng.random((50, 3)), 20, 0)
    grid[:, 0] = np.tile(np.linspace(0, 1, 20), 50)
    assert (np.diff(model.score(grid).reshape(50, 20), axis=1) <= 1e-12).all()


def test_near_texts_equal_comparing_all_pairs(docs, none, rows):
    def shingles(text: str) -> frozenset:
        words = text.lower().encode().split() if text.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), text).encode().split()
        return frozenset(zip(words, words[1:], words[2:], strict=False)) if len(words) > 2 else frozenset([tuple(words)] if words else [])

    sets = {i: shingles(t or "") for i, t, *_ in rows if i is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 70 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_texts.near_duplicates(docs, width=3, percent=70).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        (i, len(s), component[i]) for i, s in sets.items()}
    assert len(got) == len(rows) and all(r.kept and r.component_id is None for r in got if r.doc_id is None)
    assert len(set(component.values())) < len(component) - 5
    assert near_texts.near_duplicates(none).count() == 0


def test_large_nodes_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "NODE_SETS", 4)
    monkeypatch.setattr(near_texts, "LEVELS", 2)
    words = [f"w{k}" for k in range(200)]
    copies = [(i, " ".join([*words[:i * 3], f"new{i}", *words[i * 3 + 1:]])) for i in range(30)]
    got = near_texts.near_duplicates(spark.createDataFrame(copies, "doc_id long, text string"), width=5, percent=80).collect()
    assert {r.component_id for r in got} == {0}


def test_variants_of_one_text_are_linked_as_by_comparing_all_pairs(spark, monkeypatch):
    """Made-up variants of two templates, some cut short, with few to many words replaced, in crowded nodes only."""
    monkeypatch.setattr(near_texts, "NODE_SETS", 8)
    monkeypatch.setattr(near_texts, "LEVELS", 1)
    rng = random.Random(3)
    template = [f"w{k}" for k in range(90)]
    second = [*template[:70], *(f"v{k}" for k in range(14))]
    texts = []
    for i in range(260):
        words = list(rng.choice([template, template, second]))[rng.choice([0, 0, 0, 3, 8]):]
        for k in rng.sample(range(len(words)), rng.choice([0, 1, 2, 3, 4, 6, 9])):
            words[k] = f"new{rng.choice([i, i % 7])}"
        texts.append(words)
    sets = [set(zip(w, w[1:], w[2:], strict=False)) for w in texts]
    component = list(range(len(sets)))
    before = None
    while before != component:
        before = list(component)
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if 100 * len(x & y) >= 85 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_texts.near_duplicates(rows, width=3, percent=85).collect()}
    assert got == dict(enumerate(component))
    assert 10 < len(set(component)) < 200


def test_vectors_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    data = [(i, (centres[i % 12] + rng.normal(0, 0.04, 16)).tolist(), i % 2) for i in range(300)]
    data += [(300 + i, data[0][1], 0) for i in range(5)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    data += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(500, data[0][1], None)]
    sound = [d for d in data if d[0] < 400]
    unit = np.array([d[1] for d in sound])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & np.equal.outer([d[2] for d in sound], [d[2] for d in sound])
    np.fill_diagonal(linked, False)
    label = np.arange(len(sound))
    for _ in sound:
        label = np.minimum(label, np.where(linked, label[None], len(label)).min(1))
    want = {(d[0], int(n), sound[c][0]) for d, n, c in zip(sound, linked.sum(1), label, strict=True)}
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    got = {(r.vec_id, r.n_links, r.component_id) for r in near_vectors.linked_vectors(vectors).collect()}
    assert got == want | {(d[0], 0, d[0]) for d in data if d[0] >= 400}
    assert near_vectors.linked_vectors(vectors.limit(0)).count() == 0


def test_secrets_by_form_and_by_entropy(spark, none):
    # Made-up credentials.
    random_key = "q7Zx2LmP9vKt4RbW8nYc"
    data = [(1, f'é API_KEY = "{random_key}" and password: abc'), (2, "AKIA" + "A1B2" * 5 + " " + "0f" * 14), (3, None),
            (4, f"x {random_key}QsD3 y 123e4567-e89b-12d3-a456-426614174000 some/long/path/name2/of/words"), (5, "")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
             for r in secret_scan.find_secrets(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert found == {1: [("assign", 2, 33)], 2: [("access", 0, 24), ("hex", 25, 53)], 3: [], 4: [("random", 2, 26)], 5: []}
    masked = secret_scan.mask_secrets(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in masked}[2] == "[SECRET] [SECRET]"
    assert secret_scan.find_secrets(none).count() == 0


def test_random_keys_of_every_class_and_ordinary_words(spark):
    # The keys are made up for the test.
    rng, lower, upper, digits = random.Random(3), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    classes = {"lower": (lower + digits, 0.97), "base32": (upper + "234567", 0.97), "mixed": (lower + upper + digits, 0.97),
               "letters": (lower + upper, 0.4)}
    keys = [(name, "".join(rng.choices(chars, k=20))) for name, (chars, _) in classes.items() for _ in range(300)]
    words = ["Rechtsschutzversicherungsgesellschaften", "kraftfahrzeughaftpflichtversicherung", "anticonstitutionnellement",
             "donaudampfschifffahrtsgesellschaft", "internationalizations", "getElementsByClassName", "words_joined_by_marks"]
    found = collections.Counter(r.kind for r in spark.createDataFrame(keys + [("word", w) for w in words], "kind string, text string")
                                .where(F.size(secret_scan.random_strings(F.col("text"))) > 0).collect())
    assert found["word"] == 0
    assert all(found[name] >= share * 300 for name, (_, share) in classes.items()), found


def test_window_entropy_equals_counting_each_window(spark):
    rng = random.Random(2)
    data = ["".join(rng.choice("abcdef0123") for _ in range(n)) for n in (20, 25, 60)]
    got = [r[0] for r in spark.createDataFrame([(w,) for w in data], "w string").select(secret_scan.window_entropy(F.col("w"))).collect()]
    for word, bits in zip(data, got, strict=True):
        windows = [np.array(list(collections.Counter(word[i:i + 20]).values())) / 20 for i in range(len(word) - 19)]
        assert bits == pytest.approx(max(-(p * np.log2(p)).sum() for p in windows))


def test_toxicity_on_held_out_rows(spark, small_root, docs, rows, none):
    labels = spark.read.parquet(f"{small_root}/labels.parquet")
    corpus = texts.read_documents(spark, small_root)
    chain = toxicity.fit_toxicity(corpus, labels.where("doc_id % 2 = 0"))
    scored = toxicity.score_toxicity(corpus, chain).join(labels.where("doc_id % 2 = 1"), "doc_id")
    assert scored.where("is_toxic = (toxic = 1)").count() > 0.93 * scored.count()
    assert toxicity.score_toxicity(docs, chain).count() == len(rows)
    assert toxicity.fit_toxicity(none, labels) is None


def test_licences_by_sentences_in_order(spark, none):
    s = license_scan.SENTENCES
    data = [(1, f"Code.\n{s['mit-short'].upper()} More text."), (2, f"{s['mit-grant']}\n\n{s['mit-notice']}"), (3, s["mit-notice"]),
            (4, s["apache-grant"].replace(" use", "\nuse") + " " + s["apache-copy"]), (5, None), (6, "Licensed under nothing.")]
    got = {r.doc_id: r.licences for r in license_scan.find_licences(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["MIT"], 3: [], 4: ["Apache-2.0"], 5: [], 6: []}
    assert license_scan.find_licences(none).count() == 0


def test_standard_notices_as_they_are_set():
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
    name = """

3. Neither the name of Some Firm Inc. nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission."""
    lesser = gpl.replace("GNU General", "GNU Lesser General").replace("version 3", "version 2.1").replace("software:", "software;")
    rules = license_scan.LicenceRules()
    for notice, licence in ((gpl, "GPL-3.0-or-later"), (lesser, "LGPL-2.1-or-later"), (mit, "MIT"), (apache, "Apache-2.0"),
                            (bsd, "BSD-2-Clause"), (bsd + name, "BSD-3-Clause")):
        for head in ("", "Copyright (c) 2020 Some Firm\n", "Copyright (c) 2020 Some Firm\n\n"):
            (found,) = rules.find(f"{head}{notice}\nMore.")
            assert found[:2] == (licence, len(head) + notice.startswith("#") * 2)
    assert rules.find(mit.replace("free of charge", "for a fee")) == []


@pytest.mark.parametrize(("notice", "licences"), [
    ("Released under the MIT License.", ["MIT"]), ("Distributed under the ISC licence", ["ISC"]),
    ("This library is available under the terms of the GNU General Public License, version 2.", ["GPL-2.0-only"]),
    ("Released under GPLv2 or later.", ["GPL-2.0-or-later"]), ("Licensed under the GNU LGPL v2.1.", ["LGPL-2.1-only"]),
    ("Distributed under the GNU Affero General Public License 3.0.", ["AGPL-3.0-only"]), ("Released under the GPL.", ["GPL"]),
    ("Licensed under the Mozilla Public License 2.0 (see LICENSE).", ["MPL-2.0"]), ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.", ["CC-BY-NC-SA-3.0"]),
    ("Made available under the 3-Clause BSD License.", ["BSD-3-Clause"]), ("Published under the Apache 2.0\nlicense.", ["Apache-2.0"]),
    ("Licensed under either the MIT License or the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
    ("This is not released under the MIT License.", []), ("Released under an MIT-style license.", []),
    ("Licensed under the GPL, version 7.", []), ("It was released under pressure.", []),
])
def test_short_notices(notice, licences):
    for text in (notice, f"There is no full stop\n{notice}\nMore text"):
        assert [f[0] for f in license_scan.LicenceRules().find(text)] == licences


def test_digest_of_kept_text(spark, small_root):
    row = line_dedup.documents_without_common_lines(spark, small_root).join(
        texts.read_documents(spark, small_root), "doc_id").where("n_dropped = 0").first()
    assert row.kept_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
