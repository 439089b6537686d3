import random
import re

import numpy as np

from corpus_pipeline import keep_one_of_near_copies
from sunledger.llm import near_copies as near_copies_of
from sunledger.llm.near_copies import near_copies


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else ({tuple(w)} if w else set())


def test_components_equal_brute_force(spark):
    draw = random.Random(1)
    texts = [None, "", " \n", "one two", "ONE two", "one two three", "a b c d", "a b c d"]
    for _ in range(12):  # families of edited copies, made up for the test
        base = [f"w{draw.randrange(10**6)}" for _ in range(draw.choice([12, 60, 300]))]
        for _ in range(draw.choice([1, 3, 25])):
            edited = [w if draw.random() > draw.choice([0, 0.01, 0.04]) else "new" for w in base]
            texts.append(" ".join(edited))
    sets = [shingles(t) for t in texts]
    lowest = list(range(len(texts)))
    links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    while True:
        before = list(lowest)
        for i, j in links:
            lowest[i] = lowest[j] = min(lowest[i], lowest[j])
        if before == lowest:
            break
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    got = {r["doc_id"]: r for r in near_copies(docs).collect()}
    assert [(len(sets[i]), lowest[i], lowest[i] == i) for i in range(len(texts))] == [(got[i][1], got[i][2], got[i][3]) for i in range(len(texts))]
    assert near_copies(docs.limit(0)).count() == 0


def test_corpus_keeps_documents_that_share_only_shorter_runs(spark):
    words = [f"w{i}" for i in range(80)]
    edited = [*words[:26], "new", *words[27:53], "newer", *words[54:]]  # 69 of 85 runs of four words are shared, 66 of 86 of five
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert {r["component_id"] for r in near_copies(docs, shingle_words=4).collect()} == {1}
    assert keep_one_of_near_copies(spark, docs, "").count() == 2


def test_shared_counts_equal_set_intersections():
    draw = np.random.default_rng(2)
    sets = [np.unique(draw.integers(0, 90, size=n).astype(np.uint64) * np.uint64(10**12)) for n in (1, 5, 40, 200, *[30] * 40)]
    sets += [np.unique(draw.integers(0, 10**6, size=300).astype(np.uint64)) for _ in range(5)]
    got = near_copies_of.shared_counts(sets)
    assert all(got[i, j] == len(np.intersect1d(a, b)) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j)


def test_large_group_of_near_copies_equals_brute_force(spark):
    draw = random.Random(6)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(3000):  # made up: most are linked by chains, many pairs lie just below the limit
        words = list(base)
        for _ in range(draw.choice([1, 2, 3, 4])):
            words[draw.randrange(60)] = f"n{draw.randrange(40)}"
        texts.append(" ".join(words))
    sets = {}
    for i, text in enumerate(texts):
        sets.setdefault(frozenset(shingles(text)), []).append(i)
    vocabulary = {s: k for k, s in enumerate(sorted(set().union(*sets)))}
    has = np.zeros((len(sets), len(vocabulary)), np.float32)
    for row, one in enumerate(sets):
        has[row, [vocabulary[s] for s in one]] = 1
    both, size = has @ has.T, has.sum(axis=1)
    linked = 100 * both >= 80 * (size[:, None] + size[None, :] - both)
    lowest = np.array([ids[0] for ids in sets.values()])
    while True:
        lower = np.where(linked, lowest[None, :], len(texts)).min(axis=1)
        if (lower == lowest).all():
            break
        lowest = lower
    want = {i: int(low) for ids, low in zip(sets.values(), lowest) for i in ids}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_copies(docs).collect()} == want
    assert 1000 < len(set(want.values())) < 2000
