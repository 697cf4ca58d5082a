"""Vector links and components against brute force, on made-up vectors."""

import numpy as np

from starloom.llm.components import components
from starloom.llm.near_vectors import near_vectors


def test_links_equal_brute_force_even_in_groups_larger_than_a_window(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    vectors = [c + 0.04 * rng.standard_normal(16) for c in centres for _ in range(3)]
    vectors += [centres[0] + 0.04 * rng.standard_normal(16) for _ in range(120)] + [centres[1]] * 30
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [], [1.0, 2.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_vectors(table, window=16).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.arange(len(vectors)) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    assert [got[i].n_links for i in range(len(vectors))] == (linked.sum(1) - 1).tolist()
    reach = np.arange(len(vectors))
    for _ in range(20):
        reach = np.where(linked, reach, len(vectors)).min(1)
    assert [got[i].component_id for i in range(len(vectors))] == reach.tolist()
    assert all(r.n_links == 0 and r.component_id == i for i, r in got.items() if i >= 1000)
    assert near_vectors(table.limit(0)).isEmpty()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, 500 + i) for i in range(50)] + [(7, 7), (None, 3)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(61)}, **{500 + i: 500 for i in range(50)}}
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()
