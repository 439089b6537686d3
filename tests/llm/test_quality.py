import random

from sunledger.llm import quality


def test_held_out_good_texts_stay_and_junk_goes(spark):
    draw = random.Random(3)
    syllables = ["ta", "ren", "lo", "mi", "sa", "ku"]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    rows, labels = [], []
    for i in range(1200):  # texts made up for the test
        good = i % 4 > 0
        text = " ".join(word() + ("" if good else draw.choice(["###", "%%%", " |"])) for _ in range(draw.randint(20, 200)))
        rows.append((i, text, good))
        if i % 2:
            labels.append((i, int(good), None if i % 3 else 0))
    rows += [(5000, None, None), (5001, "", None), (1, rows[1][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept boolean")
    labels = spark.createDataFrame([*labels, (None, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r for r in quality.resample(docs, labels).collect()}
    assert len(got) == 1202 and got[5000]["importance"] == got[5001]["importance"] == 0
    held_out = [(r[2], got[r[0]]["kept"]) for r in rows[:1200] if r[0] % 2 == 0]
    assert sum(k for good, k in held_out if good) >= 0.97 * sum(good for good, _ in held_out)
    assert sum(k for good, k in held_out if not good) <= 0.05 * len(held_out)
    assert quality.resample(docs, labels.limit(0)).filter("kept").count() == len(rows)
    assert quality.resample(docs.limit(0), labels).count() == 0
