"""Links between made-up vectors against all pairs: recall, and what the index saves."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from stratum.llm import near_vectors


@pytest.fixture(scope="module")
def table() -> list[tuple]:
    """Random vectors, groups of near copies around some of them, exact copies and vectors of other lengths."""
    rng = np.random.default_rng(8)
    found = []
    for _ in range(120):
        centre = rng.normal(size=48)
        for _ in range(int(rng.integers(1, 12))):
            found.append(centre * rng.uniform(0.5, 2) + rng.normal(size=48) * rng.uniform(0, 0.14))
    found += [*rng.normal(size=(1_200, 48)), *found[:5], *rng.normal(size=(5, 20)), np.ones(7), 2 * np.ones(7)]
    return [(i, [float(x) for x in v], int(i % 50 == 0), "clash", 1) for i, v in enumerate(found)]


@pytest.mark.parametrize("recall", [1.0, near_vectors.TARGET_RECALL])
def test_links_equal_those_of_all_pairs(spark, table, recall):
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, mark string, copies int").repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.linked_vectors(frame, recall=recall).collect()}
    links, below = collections.Counter(), {i: i for i, *_ in table}
    groups = collections.defaultdict(list)
    for i, v, label, *_ in table:
        groups[label, len(v)].append((i, np.array(v) / np.linalg.norm(v)))

    def root(i: int) -> int:
        while below[i] != i:
            i = below[i]
        return i

    for group in groups.values():
        ids, units = [i for i, _ in group], np.array([u for _, u in group])
        for a, b in zip(*np.nonzero(units @ units.T >= near_vectors.MIN_COSINE - 1e-12)):
            if a != b:
                links[ids[a]] += 1
                x, y = sorted((root(ids[a]), root(ids[b])))
                below[y] = x
    assert sum(links.values()) > 1_000
    want = {i: (links[i], root(i)) for i, *_ in table}
    assert sum(got[i][0] for i in got) >= 0.999 * sum(links.values())
    assert sum(got[i] == want[i] for i in want) >= len(want) * (1 if recall == 1 else 0.999)


def test_share_of_visited_cells_falls_with_the_table():
    rng, shares = np.random.default_rng(9), []
    units = rng.normal(size=(6_000, 64))
    units /= np.linalg.norm(units, axis=1)[:, None]
    for words in (6, 12, 24):
        books = [near_vectors.fit_codebook(units[:, h], words) for h in (slice(0, 32), slice(32, 64))]
        (_, a), (_, b) = (near_vectors.moves(units[:200, h], book) for h, book in zip((slice(0, 32), slice(32, 64)), books))
        reach = near_vectors.reach_of(0.98, 64, near_vectors.TARGET_RECALL)
        shares.append(np.mean([len(near_vectors.visits((x, y), reach)) for x, y in zip(a, b)]) / words**2)
    assert shares[0] > 1.5 * shares[1] > 2 * shares[2]
