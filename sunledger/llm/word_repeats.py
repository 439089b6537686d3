"""Long passages that repeat across documents, by a compacted De Bruijn graph of words.

The graph's edges are the corpus's 35-word windows, and a repeated edge marks 35
words to remove.  Most edges need no look of their own.  Neighbouring windows
share the eight-word seed with the lowest hash among them, and as long as they do
they form a path that nothing branches off inside the document.  So each document
is cut into such paths, about fourteen windows each, and one hash names a path.

Joins on the seeds drop every path whose seed occurs once.  A path that occurs
again as a whole is repeated with all its windows.  Where the paths of one seed
differ, the graph branches: their windows are read back from their source
coordinates and compared one by one.  This covers the edges of copied passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import words
from sunledger.llm.groups import whole_groups
from sunledger.llm.staging import documents, staged

WINDOW = 35
SEED = 8

#: From some texts, the 64-bit values of their items (words or bytes) and each text's first item.
Items = Callable[[words.Texts], tuple[np.ndarray, np.ndarray]]


def word_items(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    split = words.split_words(texts)
    return split.hashes, split.offsets


def _sliding_lowest(values: np.ndarray, size: int) -> np.ndarray:
    """Place of the first lowest value in each run of ``size``, from lowest values before and after block borders."""
    n = len(values)
    bits = np.uint64(int(n).bit_length())
    marked = (values >> bits << bits) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = marked
    blocks = padded.reshape(-1, size)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(after[: n - size + 1], before[size - 1 : n])
    return (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def paths(values: np.ndarray, offsets: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Document, first window, number of windows, seed hash and content hash of each path."""
    if len(values) < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    seeds = words.window_hashes(values, seed)
    place = _sliding_lowest(seeds, window - seed + 1)
    doc = words.group_of(offsets)
    inside = doc[: len(place)] == doc[window - 1 :]
    new = np.r_[True, (place[1:] != place[:-1]) | (doc[1 : len(place)] != doc[: len(place) - 1])]
    start = np.flatnonzero(new & inside)
    ends = np.flatnonzero(np.r_[(new | ~inside)[1:], True])
    end = ends[np.searchsorted(ends, start)] + 1
    lowest = words.mix(seeds[place[start]])  # the lowest hashes are all small; spread them out again
    return doc[start], start - offsets[doc[start]], end - start, lowest, words.span_hashes(values, start, end + window - 1)


def read_paths(docs: DataFrame, items: Items, window: int, seed: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.chunks(batch["text"]):
                doc, first, count, seeds, content = paths(*items(texts), window, seed)
                ids = batch["doc_id"].take(pa.array(doc + texts.first))
                arrays = [ids, pa.array(first, pa.int32()), pa.array(count, pa.int32()), pa.array(seeds.view(np.int64)), pa.array(content.view(np.int64))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "first", "count", "seed", "content"])

    return docs.mapInArrow(read, "doc_id long, first int, count int, seed long, content long")


def _send_windows(docs: DataFrame, branching: DataFrame, items: Items, window: int, parts: int) -> DataFrame:
    """Every window of the branching paths, as blocks of hashes and coordinates for ``parts`` ranges of hashes.

    Of equal windows in one block only the first is sent by its hash, so a very
    common window reaches its range once for each block.  All of them are known to
    match and travel without a hash.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.filter(batch["spans"].is_valid())
            ids = wanted["doc_id"].to_numpy()
            for texts in words.chunks(wanted["text"]):
                values, offsets = items(texts)
                spans = wanted["spans"].slice(texts.first, len(offsets) - 1)
                lengths = np.diff(spans.offsets.to_numpy())
                first, count = (spans.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
                doc = np.repeat(np.repeat(np.arange(len(lengths)), lengths), count)
                start = np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
                at = offsets[doc] + start
                hashes, order, kind, times = np.unique(words.span_hashes(values, at, at + window), return_index=True, return_inverse=True, return_counts=True)
                places = np.stack([ids[doc + texts.first], start], axis=1).astype("<i8")
                part = ((hashes >> np.uint64(40)) * np.uint64(parts)) >> np.uint64(24)
                cuts = np.searchsorted(part, np.arange(parts + 1))
                rows = [(i, hashes[a:b].tobytes(), places[order[a:b]].tobytes()) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                more = places[times[kind] > 1]
                if len(more):
                    rows.append((int(hashes[0] % np.uint64(parts)), b"", more.tobytes()))
                part, names, where = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(names, pa.binary()), pa.array(where, pa.binary())], ["part", "hashes", "places"])

    spans = branching.groupBy("doc_id").agg(F.collect_list(F.struct("first", "count")).alias("spans"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(read, "part int, hashes binary, places binary")


def matching_windows(docs: DataFrame, branching: DataFrame, items: Items, window: int) -> DataFrame:
    """``doc_id``, ``first`` and ``count`` (1) of the windows of branching paths that occur in more than one of them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "part"):
            for start, end in zip(cuts[:-1], cuts[1:]):
                rows = table.slice(start, end - start)
                named = [i for i, h in enumerate(rows["hashes"]) if len(h.as_py())]
                places = [np.frombuffer(p.as_py(), "<i8").reshape(-1, 2) for p in rows["places"]]
                hashes = np.concatenate([np.frombuffer(rows["hashes"][i].as_py(), np.uint64) for i in named] or [np.zeros(0, np.uint64)])
                _, kind, times = np.unique(hashes, return_inverse=True, return_counts=True)
                hit = np.concatenate([places[i] for i in named] or [np.zeros((0, 2), np.int64)])[times[kind] > 1]
                doc, first = np.concatenate([hit, *(p for i, p in enumerate(places) if i not in set(named))]).T
                yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(first.astype(np.int32)), pa.array(np.ones(len(doc), np.int32))], ["doc_id", "first", "count"])

    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = _send_windows(docs, branching, items, window, parts)
    return staged(sent.repartition("part").sortWithinPartitions("part").mapInArrow(read, "doc_id long, first int, count int"), "matching-windows")


def row_key() -> Column:
    """A key that tells rows apart even if they share a ``doc_id``: it has the id, and bits of the text above it.

    Equal rows share a key, and so the windows found in either.
    """
    return F.shiftleft(F.xxhash64("text"), 44).bitwiseXOR(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)))


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, each text's repeated windows as (first, count) pairs, or null."""
    return docs.join(runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "count")).alias("runs")), "doc_id", "left")


def covered(size: int, runs: list[dict[str, int]] | None, window: int) -> np.ndarray:
    """Which of ``size`` items lie in a window of ``runs``."""
    steps = np.zeros(size + 1, np.int64)
    if runs:
        first, count = np.array([(r["first"], r["count"]) for r in runs]).T
        np.add.at(steps, np.minimum(first, size), 1)
        np.add.at(steps, np.minimum(first + count + window - 1, size), -1)
    return np.cumsum(steps[:-1]) > 0


def _repeated_paths(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Paths that occur again as a whole, and one path of each kind where the kinds of a seed differ."""
    every = staged(read_paths(docs, word_items, WINDOW, SEED), "paths")
    seeds = every.groupBy("seed").agg(F.count("*").alias("n")).filter("n > 1").select("seed")
    live = staged(every.join(seeds, "seed"), "shared-paths")
    kinds = staged(live.groupBy("seed", "content").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "count")).alias("one")), "path-kinds")
    whole = live.join(kinds.filter("n > 1").select("seed", "content"), ["seed", "content"]).select("doc_id", "first", "count")
    branches = kinds.groupBy("seed").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("seed")
    return whole, kinds.join(branches, "seed").select("one.*")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text`` for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``.  Words are runs of characters other than
    space and 0x09 to 0x0D, taken as they are.  A word goes if any 35 words in a
    row that hold it also start anywhere else, in the same document too; all this
    is judged on the texts as they came.  Kept words are joined by one space.
    Null, empty and short texts lose nothing.  Ids may repeat or be null; every
    row is a document of its own.
    """
    docs = docs.select(row_key().alias("doc_id"), F.col("doc_id").cast("long").alias("id"), "text")
    texts = docs.drop("id")
    whole, branching = _repeated_paths(texts)
    runs = whole.unionByName(matching_windows(texts, branching, word_items, WINDOW))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["runs"]):
                own = (text.as_py() or "").encode().split()
                gone = covered(len(own), found.as_py(), WINDOW)
                kept = b" ".join(compress(own, ~gone) if found.is_valid else own)
                rows.append((len(own), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]
            )

    return with_runs(docs, runs).mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of the rest."""
    return without_repeats(documents(spark, folder)).drop("kept_text")
