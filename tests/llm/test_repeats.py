import hashlib
import random
from collections import Counter

from sunledger.llm import suffix_merge, word_repeats


def gone_places(texts, size):
    """Places of items in windows that occur more than once, text by text."""
    seen = Counter(tuple(t[i : i + size]) for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = set()
        for i in range(len(t) - size + 1):
            if seen[tuple(t[i : i + size])] > 1:
                gone.update(range(i, i + size))
        out.append(gone)
    return out


def kept(texts, size):
    return [[x for i, x in enumerate(t) if i not in gone] for t, gone in zip(texts, gone_places(texts, size))]


def corpus():
    draw = random.Random(4)
    some = lambda n: " ".join(f"wé{draw.randrange(5000)}" for _ in range(n))
    passage, short = some(60), some(34)
    texts = [None, "", " \t", "ha " * 100, passage, some(10) + " " + passage, passage + "\n" + some(30), short, some(20) + " " + short, short]
    return texts + [f"{some(draw.randrange(40))} {passage[draw.randrange(150) :]} {some(draw.randrange(90))}" for _ in range(30)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")


def test_words(spark):
    texts = corpus()
    own = [(t or "").encode().split() for t in texts]
    expected = [(len(a), len(a) - len(b), hashlib.sha256(b" ".join(b)).hexdigest()) for a, b in zip(own, kept(own, 35))]
    rows = word_repeats.without_repeats(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows] == expected
    assert word_repeats.without_repeats(table(spark, texts).limit(0)).count() == 0


def test_bytes(spark):
    texts = corpus()
    own = [(t or "").encode() for t in texts]
    expected = [
        (len(a), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(bytes(b)).hexdigest())
        for a, b, gone in zip(own, kept(own, 200), gone_places(own, 200))
    ]
    rows = suffix_merge.without_repeats(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows] == expected
    assert suffix_merge.without_repeats(table(spark, texts).limit(0)).count() == 0


def test_repeated_and_null_ids_are_documents_of_their_own(spark):
    texts = corpus()
    docs = spark.createDataFrame([(None if i % 5 == 0 else 7, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for of, size, operator in ((lambda t: t.encode().split(), 35, word_repeats), (lambda t: t.encode(), 200, suffix_merge)):
        own = [of(t or "") for t in texts]
        expected = Counter((None if i % 5 == 0 else 7, len(a), len(a) - len(b)) for i, (a, b) in enumerate(zip(own, kept(own, size))))
        got = operator.without_repeats(docs).toDF("doc_id", *(f"c{i}" for i in range(4)), *(["digest"] if size == 200 else [])).collect()
        at = (2, 3) if size == 200 else (1, 2)
        assert Counter((r[0], r[at[0]], r[at[1]]) for r in got) == expected


def test_merge_orders_runs_and_knows_shared_lengths():
    draw = random.Random(6)
    runs = [sorted(bytes(draw.choices(b"ab", k=16)) for _ in range(n)) for n in (50, 0, 1, 700, 20)]
    share = lambda a, b: next((i for i in range(16) if a[i] != b[i]), 16)
    order, lengths = suffix_merge.merge([suffix_merge.Run([0, *map(share, r, r[1:])][: len(r)], r) for r in runs])
    at = [iter(r) for r in runs]
    merged = [next(at[i]) for i in order]
    assert merged == sorted(x for r in runs for x in r)
    assert lengths[1:] == [share(a, b) for a, b in zip(merged, merged[1:])]
