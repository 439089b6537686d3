import numpy as np

from sunledger.llm import whitening


def test_whitened_rows_equal_a_local_decomposition(spark, tmp_path):
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(3000, 12)) @ draw.normal(size=(12, 12)) / 5
    vectors = [(i, [float(c) for c in row], "x") for i, row in enumerate(rows.astype(np.float32))]
    odd = [None, [], [None] * 12, [float("nan"), *[0.0] * 11], [float("inf"), *[0.0] * 11], [1e30, *[0.0] * 11], [1.0, 2.0]]
    vectors += [(10_000 + i, v, "odd") for i, v in enumerate(odd)] + [vectors[5], vectors[5]]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, index string").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()

    ids = np.array([i for i, _, kind in vectors if kind == "x"])
    x = np.array([np.floor(1024 * np.array(v, np.float64)).astype(np.int64) + 100_000 for _, v, kind in vectors if kind == "x"])
    n = len(x)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    want = centred @ directions[:, :8] / np.sqrt(values[:8])
    assert len(got) == n * 8 and set(got["n"]) == {n}
    assert dict(zip(got["vec_id"], got["deviation"])) == dict(zip(ids, ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)))
    assert got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9
    for k in range(8):
        part = got[got["component"] == k + 1].sort_values("vec_id", kind="stable")
        mine = want[np.argsort(ids, kind="stable"), k]
        sign = np.sign(mine[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"], sign * mine, rtol=0, atol=1e-9)
        assert np.allclose(part["explained"], values[k] / values.sum(), rtol=1e-9)


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 0) for i in range(3)], "vec_id long, embedding array<double>, n int")
    result = whitening.whiten(same)
    assert [(r["deviation"], r["whitened"]) for r in result.rows.collect()] == [(0, [])] * 3
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(3)], "vec_id long, embedding array<double>")
    assert [len(r["whitened"]) for r in whitening.whiten(line).rows.collect()] == [1] * 3
    assert whitening.whiten(same.limit(0)).rows.count() == 0


def test_deviations_too_large_for_a_long_are_null(spark):
    far = spark.createDataFrame([(0, [2.0**39]), (1, [0.0]), (2, [0.0])], "vec_id long, embedding array<double>")
    assert {r["deviation"] for r in whitening.whiten(far).rows.collect()} == {None}
