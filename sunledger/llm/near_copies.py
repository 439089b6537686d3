"""Near-duplicate documents by MinHash bands and odd sketches.

A document is its set of shingles, runs of a few words.  Documents with equal sets form a
class, and one of each class goes on.  Bands of MinHash values name candidates.
A second MinHash sample is folded into an odd sketch, a bitmap that keeps only
the parity of the samples that fall on a bit; the bits in which two sketches
differ estimate high similarities far better than the bands do.

Only components are asked for, so not every similar pair needs a look.  Within
a band bucket the pairs that span it at the highest estimates are compared on
their full sets, and their links give most components.  What may still be linked
lies in groups of components that such pairs, linked or not, hold together.  The
full sets of a group are compared in blocks, and a block yields no more links
than join its components.  So the number of pairs follows that of the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import words
from sunledger.llm.components import components
from sunledger.llm.groups import whole_groups
from sunledger.llm.staging import documents, staged

BANDS, BAND_ROWS = 24, 4
SAMPLES = 512
SKETCH_BITS = 1024
PERCENT = 80
LEAST_ESTIMATE = PERCENT / 100 - 0.1
BLOCK = 1024
BLOCK_SHINGLES = 1 << 19
RARE = 12

_FACTORS = words.mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """For runs of documents, each one's sorted distinct hashes of ``size``-word shingles."""
    for texts in words.chunks(column):
        split = words.split_words(texts, lower=True)
        first, last = split.offsets[:-1], split.offsets[1:]
        grams = words.window_hashes(split.hashes, size)
        short = words.span_hashes(split.hashes, first, last)
        yield [np.unique(grams[a : b - size + 1]) if b - a >= size else short[i : i + (b > a)] for i, (a, b) in enumerate(zip(first, last))]


def _band_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of band keys for each run of ``hashes`` that begins at ``starts``."""
    keys = np.empty((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band, np.uint64)
        for factor in _FACTORS[band * BAND_ROWS : (band + 1) * BAND_ROWS]:
            key = words.mix(key ^ np.minimum.reduceat(hashes * factor, starts))
        keys[:, band] = key
    return keys


def odd_sketch(hashes: np.ndarray) -> tuple[bytes, int]:
    """Parity bitmap of a one-permutation MinHash sample, and the sample's size."""
    bins, at = np.unique(hashes >> np.uint64(64 - 9), return_index=True)  # sorted, so the first of a bin is its lowest
    bits = np.bincount((words.mix(hashes[at]) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes(), len(bins)


def _estimates(sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Similarity of all pairs of one small block."""
    differ = np.zeros((len(sizes), len(sizes)), np.int16)
    for column in sketches.T:
        differ += np.bitwise_count(column[:, None] ^ column[None, :])
    apart = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * differ / SKETCH_BITS, 1e-3))
    return (sizes[:, None] + sizes[None, :] - apart) / 2 / np.maximum(sizes[:, None], sizes[None, :])


def _prints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in shingle_sets(batch["text"], shingle_words):
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                keys = np.zeros((len(sets), BANDS), np.uint64)
                if len(full):
                    keys[full] = _band_keys(np.concatenate([sets[i] for i in full]), np.r_[0, np.cumsum(sizes[full])[:-1]])
                sketches = [odd_sketch(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(at, len(sets)),
                        pa.array(sizes, pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.ravel().view(np.int64))),
                        pa.array([s for s, _ in sketches], pa.binary()),
                        pa.array([n for _, n in sketches], pa.int32()),
                    ],
                    ["doc_id", "n_shingles", "digest", "bands", "sketch", "sample"],
                )
                at += len(sets)

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary, sample int"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, schema)


def _spanning_pairs(ids: np.ndarray, sketches: np.ndarray, samples: np.ndarray) -> Iterator[tuple[int, int]]:
    """The likeliest pairs that join a block's documents as far as likely pairs go."""
    likeness = _estimates(np.frombuffer(b"".join(sketches), np.uint64).reshape(len(ids), -1), samples.astype(float))
    likeness[likeness < LEAST_ESTIMATE] = -1
    best, origin = likeness[0].copy(), np.zeros(len(ids), np.int64)
    done = np.zeros(len(ids), bool)
    done[0] = True
    for _ in range(len(ids) - 1):
        i = int(np.where(done, -2, best).argmax())
        if best[i] >= 0:
            yield int(max(ids[i], ids[origin[i]])), int(min(ids[i], ids[origin[i]]))
        done[i] = True
        nearer = likeness[i] > best
        best[nearer], origin[nearer] = likeness[i][nearer], i


def _pair_rows(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _propose(blocks: DataFrame) -> DataFrame:
    """Pairs that span each block (``unit``) of documents that share a band."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "unit"):
            ids, sketches, samples = (table[c].to_numpy() for c in ("doc_id", "sketch", "sample"))
            yield _pair_rows({p for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1 for p in _spanning_pairs(ids[a:b], sketches[a:b], samples[a:b])})

    return blocks.repartition("unit").sortWithinPartitions("unit").mapInArrow(read, "a long, b long").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``linked``: whether the pair's full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    sides = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
    sides = sides.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    return sides.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long, linked boolean")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many items each two of ``sets`` share.

    Items of a few sets are counted pair by pair, frequent ones by a matrix product.
    """
    n = len(sets)
    items, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    starts = np.flatnonzero(np.r_[True, items[1:] != items[:-1]][: len(items)])
    times = np.diff(np.r_[starts, len(items)])
    each = np.repeat(times, times)
    few, few_items = owner[each <= RARE], items[each <= RARE]
    shared = np.zeros(n * n, np.int64)
    for step in range(1, RARE):
        same = np.flatnonzero(few_items[step:] == few_items[:-step])
        shared += np.bincount(few[same] * n + few[same + step], minlength=n * n)
    shared = shared.reshape(n, n)
    shared += shared.T
    many, column = owner[each > RARE], np.repeat(np.arange(np.count_nonzero(times > RARE)), times[times > RARE])
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK):
        part = slice(*np.searchsorted(column, [first, first + BLOCK]))
        has = np.zeros((n, BLOCK), np.float32)
        has[many[part], column[part] - first] = 1
        shared += (has @ has.T).astype(np.int64)
    return shared


def joining_links(ids: np.ndarray, label: np.ndarray, sets: list[np.ndarray]) -> set[tuple[int, int]]:
    """Links that join the components (``label``) of some documents: one fewer than the components that they join."""
    sizes, both = np.array([len(s) for s in sets]), shared_counts(sets)
    linked = 100 * both >= PERCENT * (sizes[:, None] + sizes[None, :] - both)
    label, found = np.unique(label, return_inverse=True)[1], set()
    while True:
        apart = linked & (label[:, None] != label[None, :])
        rows = np.flatnonzero(apart.any(axis=1))
        if not len(rows):
            return found
        for i, j in zip(rows, apart[rows].argmax(axis=1)):
            if label[i] != label[j]:
                found.add((int(max(ids[i], ids[j])), int(min(ids[i], ids[j]))))
                label[label == label[i]] = label[j]


def _open_units(classes: DataFrame, found: DataFrame, maybe: DataFrame) -> DataFrame:
    """``unit`` and members of the blocks in which links between components may be left.

    ``maybe`` holds pairs of components that may be linked; chains of them form
    groups.  A large component has blocks of its own, which needn't be compared with
    each other; the small ones of a group share blocks.
    """
    groups = components(maybe)
    groups = groups.select("id", F.col("component").alias("group")).unionByName(groups.select(F.col("component").alias("id"), F.col("component").alias("group"))).distinct()
    members = classes.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    members = members.withColumn("component", F.coalesce("component", "doc_id")).join(groups.withColumnRenamed("id", "component"), "component")
    members = staged(members, "open-members")

    weight = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    weights = members.groupBy("group", "component").agg(weight.alias("weight")).withColumn("own", F.when(F.col("weight") > 1, F.col("component")))
    shares = weights.groupBy("group", "own").agg(F.ceil(F.sum("weight")).cast("long").alias("n"))
    key = F.when(F.col("own").isNull(), F.col("component")).otherwise(F.col("doc_id"))
    of_block = weights.select("group", "component", "own").join(shares.withColumnRenamed("own", "of"), ["group"]).filter("own <=> of").drop("of")
    rows = members.join(of_block, ["group", "component"]).withColumn("block", F.xxhash64("group", "own", F.pmod(F.xxhash64(key), F.col("n"))))

    blocks = shares.select("group", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("k"))
    blocks = blocks.select("group", "own", F.xxhash64("group", "own", "k").alias("block"))
    pairs = blocks.join(blocks.select("group", F.col("own").alias("other_own"), F.col("block").alias("other")), "group")
    pairs = pairs.filter("block <= other and coalesce(own != other_own, true)").withColumn("unit", F.xxhash64("block", "other"))
    sides = pairs.select("unit", F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return rows.join(sides, "block").select("unit", "doc_id", "component")


def _left_links(units: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between different components of each unit, found on the full sets."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "unit"):
            ids, label, shingles = (table[c].to_numpy() for c in ("doc_id", "component", "shingles"))
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield _pair_rows(joining_links(ids[a:b], label[a:b], [np.frombuffer(s, np.uint64) for s in shingles[a:b]]))

    return units.join(sets, "doc_id").repartition("unit").sortWithinPartitions("unit").mapInArrow(read, "a long, b long").distinct()


def _candidate_sets(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for run in shingle_sets(batch["text"], shingle_words) for s in run]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    wanted = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return wanted.mapInArrow(read, "doc_id long, shingles binary")


def _with_component(rows: DataFrame, of: str, found: DataFrame, name: str) -> DataFrame:
    """``rows`` with the component of the document in column ``of``."""
    known = found.select(F.col("id").alias(of), F.col("component").alias("_component"))
    return rows.join(known, of, "left").withColumn(name, F.coalesce("_component", of)).drop("_component")


def _between(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs as pairs of the components that they lie in, without those inside one."""
    both = _with_component(_with_component(pairs, "a", found, "x"), "b", found, "y")
    return both.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).filter("a > b").distinct()


def near_copies(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when 100 times the shingles they share are at least 80
    times the shingles that either has.  ``component_id`` is the lowest id that
    links reach, and ``kept`` marks the document that has it.  Letter case of A-Z
    is ignored.  A shingle has ``shingle_words`` words, and fewer words form one; null, empty and blank
    texts have none and stay alone, as does a null id.  Ids should be unique.
    """
    prints = staged(_prints(docs, shingle_words), "shingle-prints")
    full = prints.filter("n_shingles > 0 and doc_id is not null")
    classes = staged(full.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands", "sketch", "sample")).alias("one")).select("digest", "one.*"), "shingle-classes")
    rows = classes.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("lowest")).filter("n > 1")
    live = staged(rows.join(sizes, "bucket").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")), "shared-bands")
    sets = staged(_candidate_sets(docs, live.select("doc_id").distinct(), shingle_words), "shingle-sets")

    block = F.xxhash64("bucket", F.pmod(F.xxhash64("doc_id", "bucket"), F.col("blocks")))  # dealt anew in each band
    blocks = live.select("doc_id", block.alias("unit")).join(classes.select("doc_id", "sketch", "sample"), "doc_id")
    pairs = staged(_confirmed(staged(_propose(blocks), "near-pairs"), sets), "near-links")
    found = components(pairs.filter("linked").select("a", "b"))
    across = live.filter("blocks > 1").select(F.col("doc_id").alias("a"), F.col("lowest").alias("b"))
    maybe = _between(pairs.filter("not linked").select("a", "b").unionByName(across), found)
    more = staged(_left_links(_open_units(classes, found, maybe), sets), "left-links")
    joined = components(_between(more, found)).select(F.col("id").alias("component"), F.col("component").alias("joined"))
    found = _with_component(classes.select("doc_id"), "doc_id", found, "component").join(joined, "component", "left")
    found = found.select(F.col("doc_id").alias("id"), F.coalesce("joined", "component").alias("component"))
    of_class = classes.join(found, classes["doc_id"] == found["id"], "left").select("digest", F.coalesce("component", "doc_id").alias("of_class"))
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("of_class")).otherwise(F.col("doc_id"))
    return (
        prints.select("doc_id", "n_shingles", "digest")
        .join(of_class, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus."""
    return near_copies(documents(spark, folder), shingle_words=4)
