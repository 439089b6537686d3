import hashlib
import re

from pyspark.sql import functions as F

from sunledger.llm import fingerprints


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)}


def test_edits_follow_the_next_document_and_likeness_the_shingles(spark):
    words = lambda a, b: " ".join(f"w{i}é" for i in range(a, b))
    texts = [words(0, 900), words(100, 1000), None, "", "one", "one", " \n", words(100, 1000), words(0, 40), "a b c d e", words(0, 2000)]
    ids = [i * i * 1000 - 5 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, block string")
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edit(docs).collect()}
    assert len(rows) == len(texts)
    texts = [t or "" for t in texts]
    for i, text in enumerate(texts):
        following, row, half = texts[(i + 1) % len(texts)], rows[ids[i]], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for got, other in ((row["near_edited"], edited), (row["near_next"], following)):
            a, b = shingles(text), shingles(other)
            assert abs(got - len(a & b) / len(a | b)) < 0.2
    assert rows[ids[1]]["fingerprint"] == rows[ids[7]]["fingerprint"]
    assert rows[ids[4]]["fingerprint"] == rows[ids[5]]["fingerprint"]
    assert rows[ids[2]]["fingerprint"] == rows[ids[3]]["fingerprint"] == rows[ids[6]]["fingerprint"]


def test_one_and_no_document(spark):
    one = spark.createDataFrame([(7, "a b c d e f g h")], "doc_id long, text string")
    assert fingerprints.compare_with_edit(one).first()["near_next"] == 1.0
    assert fingerprints.compare_with_edit(one.limit(0)).count() == 0


def test_estimate_is_unbiased(spark):
    pairs = spark.range(300).select(
        *[F.array_join(F.transform(F.sequence(F.lit(0), F.lit(400)), lambda i: F.concat_ws("-", "id", i + shift)), " ").alias(name) for name, shift in (("a", 0), ("b", 100))]
    )
    mean = pairs.select(F.avg(fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))))).first()[0]
    assert abs(mean - 297 / 497) < 0.02


def test_unrelated_short_texts_are_not_alike(spark):
    texts = [" ".join(f"w{i}-{j}" for j in range(1 + i % 7)) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert fingerprints.compare_with_edit(docs).agg(F.max("near_next")).first()[0] < 0.25
