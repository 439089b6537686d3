import numpy as np

from sunledger.llm.near_vectors import near_vectors


def test_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((8, 16))
    vectors = [(centres[i % 8] + 0.2 * draw.standard_normal(16)).tolist() for i in range(300)]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * 16, [float("nan")] * 16, [None, *vectors[1][1:]], [1.0, 2.0]]
    labels = [None if i % 50 == 7 else i % 2 for i in range(len(vectors))]
    rows = [(i, v, label, 0) for i, (v, label) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n long")
    usable = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v) and labels[i] is not None]
    lowest, links = list(range(len(vectors))), dict.fromkeys(range(len(vectors)), 0)
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    pairs = [(i, j) for i in usable for j in usable if i != j and labels[i] == labels[j] and len(vectors[i]) == len(vectors[j]) and cosine(vectors[i], vectors[j]) >= 0.93]
    for _ in range(20):
        for i, j in pairs:
            lowest[i] = min(lowest[i], lowest[j])
    for i, _ in pairs:
        links[i] += 1
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(table).collect()}
    assert got == {i: (links[i], lowest[i]) for i in links}
    assert near_vectors(table.limit(0)).count() == 0


def test_tight_clusters_and_lone_pairs_keep_their_links(spark):
    draw = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    around = lambda centre, n, cosine: unit(cosine * centre + np.sqrt(1 - cosine**2) * unit(draw.standard_normal((n, 64))))
    parts = [around(unit(draw.standard_normal(64)), 600, 0.99), unit(draw.standard_normal((1500, 64)))]
    for _ in range(20):  # two clusters of more vectors than a list holds
        centre = unit(draw.standard_normal(64))
        parts += [around(centre, 15, 0.998), around(around(centre, 1, 0.95)[0], 15, 0.998)]
    for _ in range(150):
        one = unit(draw.standard_normal(64))
        parts += [one[None], around(one, 1, 0.95)]
    vectors = np.concatenate(parts)
    linked = vectors @ vectors.T >= 0.93
    np.fill_diagonal(linked, False)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in near_vectors(table).collect()}
    wrong = [i for i, n in enumerate(linked.sum(axis=1)) if got[i] != n]
    assert not [i for i in wrong if i < len(vectors) - 300]
    assert len(wrong) <= 3
