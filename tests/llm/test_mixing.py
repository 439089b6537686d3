from pyspark.sql import functions as F

from sunledger.llm import mixing


def test_shortages_go_to_siblings_before_ancestors():
    tokens = {("a", "x"): 10.0, ("a", "y"): 1000.0, ("b", "z"): 1000.0}
    weights = dict.fromkeys([("a",), ("b",), *tokens], 1.0)
    got = mixing.leaf_budgets(200, tokens, weights, 1)
    assert {k: round(v, 6) for k, v in got.items()} == {("a", "x"): 10, ("a", "y"): 90, ("b", "z"): 100}
    got = mixing.leaf_budgets(1800, tokens | {("a", "y"): 100.0}, weights, 2)
    assert {k: round(v, 6) for k, v in got.items()} == {("a", "x"): 20, ("a", "y"): 200, ("b", "z"): 1580}
    assert sum(mixing.leaf_budgets(1e9, tokens, weights, 3).values()) == 3 * 2010


def test_sources_meet_their_budgets_to_within_a_document(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.array_join(F.array_repeat(F.lit("w"), (F.col("id") % 50).cast("int")), " ").alias("text"),
        F.when(F.col("id") % 3 > 0, "en").alias("lang"),
        F.when(F.col("id") % 10 > 3, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 10)).alias("source"),
        F.lit("clash").alias("kind"),
    )
    odd = spark.createDataFrame([(-1, None, "en", None, ""), *[(-2, "one two", None, None, "")] * 2], docs.schema)
    docs = docs.unionByName(odd)
    total = docs.select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    for share, epochs in ((0.5, 1), (1.5, 2), (9.0, 2)):
        got = mixing.mix(docs, {}, share, epochs)
        leaves = got.groupBy("lang", "source").agg(F.sum("n_tokens").alias("n")).collect()
        wanted = min(share, epochs) * total
        assert wanted - 1 <= sum(r["n"] for r in leaves) <= wanted + 50 * len(leaves)
        assert got.groupBy("doc_id", "epoch").count().filter("count > 1 and doc_id != -2").count() == 0
        assert got.agg(F.max("epoch")).first()[0] <= epochs - 1
    assert mixing.mix(docs.limit(0)).count() == 0
