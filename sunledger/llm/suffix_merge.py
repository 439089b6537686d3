"""Long byte strings that repeat across documents, by merging sorted suffixes.

A suffix starts on each path of 200-byte windows (see word_repeats), about one
in sixty bytes.  Its name has 16 bytes: the hash of the path's seed, then that
of its whole content.  Only equality matters here, so suffixes are sorted by
name.  Every task sorts its suffixes into runs and sends them front-coded: each
name without the bytes it shares with the one before.  The receiving tasks merge
the runs with a loser tree that keeps, for every waiting name, how many bytes it
shares with the last one put out.  Names are compared from there on, and the
shared length of neighbours in the merged order is known without a look: 8 bytes
mean a common seed, 16 a repeated path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import words
from sunledger.llm.groups import whole_groups
from sunledger.llm.staging import documents, staged
from sunledger.llm.word_repeats import covered, matching_windows, paths, row_key, with_runs

WINDOW = 200
SEED = 80
NAME = 16
RUN_SUFFIXES = 1 << 20


class Run(NamedTuple):
    """Sorted names, and for each how many bytes it shares with the one before."""

    shared: list[int]
    names: list[bytes]


def front_code(names: np.ndarray) -> tuple[bytes, bytes]:
    """Shared lengths and remaining bytes of sorted names (rows of 16 bytes)."""
    shared = np.zeros(len(names), np.uint8)
    if len(names) > 1:
        differ = names[1:] != names[:-1]
        shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), NAME)
    return shared.tobytes(), names[np.arange(NAME) >= shared[:, None]].tobytes()


def decode(shared: bytes, rest: bytes) -> Run:
    names, last, at = [], b"", 0
    for n in shared:
        end = at + NAME - n
        last = last[:n] + rest[at:end]
        names.append(last)
        at = end
    return Run(list(shared), names)


def merge(runs: list[Run]) -> tuple[list[int], list[int]]:
    """The run of each name in merged order, and how many bytes it shares with the name before it."""
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    end = b"\xff" * (NAME + 1)
    heads = [run.names[0] if run.names else end for run in runs] + [end] * (leaves - len(runs))
    known, next_at, losers = [0] * leaves, [1] * leaves, [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's known length then refers to the winner."""
        n = known[a]
        if n != known[b]:
            return (a, b) if n > known[b] else (b, a)
        x, y = heads[a], heads[b]
        if x == y:
            known[b] = len(x)
            return a, b
        while x[n] == y[n]:
            n += 1
        a, b = (a, b) if x[n] < y[n] else (b, a)
        known[b] = n
        return a, b

    winners = [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner, order, lengths = winners[1] if leaves > 1 else 0, [], []
    for _ in range(sum(len(run.names) for run in runs)):
        order.append(winner)
        lengths.append(known[winner])
        run, at = runs[winner], next_at[winner]
        if at < len(run.names):
            heads[winner], known[winner], next_at[winner] = run.names[at], run.shared[at], at + 1
        else:
            heads[winner], known[winner] = end, 0
        node = (winner + leaves) >> 1
        while node:
            loser = losers[node]
            if known[winner] > known[loser]:
                pass
            elif known[winner] < known[loser]:
                losers[node], winner = winner, loser
            else:
                winner, losers[node] = play(winner, loser)
            node >>= 1
    return order, lengths


def _send_runs(docs: DataFrame, parts: int) -> DataFrame:
    """Each task's suffixes as sorted runs, cut into ``parts`` ranges of names."""
    columns = ["part", "shared", "rest", "places"]

    def flush(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        doc, first, count, seeds, content = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((content, seeds))
        names = np.stack([seeds[order], content[order]], axis=1).astype(">u8").view(np.uint8).reshape(-1, NAME)
        part = ((seeds[order] >> np.uint64(40)) * np.uint64(parts)) >> np.uint64(24)
        cuts = np.searchsorted(part, np.arange(parts + 1))
        places = np.stack([doc[order], first[order] << 16 | count[order]], axis=1).astype("<i8")
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if b > a:
                row = [i, *front_code(names[a:b]), places[a:b].tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for batch in batches:
            ids = batch["doc_id"].fill_null(-1).to_numpy()
            for texts in words.chunks(batch["text"]):
                doc, *rest = paths(words.byte_values(texts), texts.offsets, WINDOW, SEED)
                found.append((ids[doc + texts.first], *rest))
                waiting += len(doc)
                if waiting >= RUN_SUFFIXES:
                    yield from flush(found)
                    found, waiting = [], 0
        if waiting:
            yield from flush(found)

    return docs.mapInArrow(read, "part long, shared binary, rest binary, places binary")


def _merge_runs(runs: DataFrame) -> DataFrame:
    """``doc_id``, ``first``, ``count`` of repeated paths, and of one path of each kind where kinds of a seed differ (``branch``)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "part"):
            for start, end in zip(cuts[:-1], cuts[1:]):
                rows = table.slice(start, end - start)
                own = [decode(a.as_py(), b.as_py()) for a, b in zip(rows["shared"], rows["rest"])]
                order, lengths = (np.array(x) for x in merge(own))
                places = np.concatenate([np.frombuffer(p.as_py(), "<i8").reshape(-1, 2) for p in rows["places"]])
                places = places[np.argsort(np.argsort(order, kind="stable"), kind="stable")]
                new_seed, new_kind = lengths < NAME // 2, lengths < NAME
                new_seed[0] = new_kind[0] = True
                seed, kind = np.cumsum(new_seed) - 1, np.cumsum(new_kind) - 1
                whole = np.bincount(kind)[kind] > 1
                branch = new_kind & (np.bincount(seed[new_kind])[seed] > 1)
                for flag, chosen in ((False, whole), (True, branch)):
                    doc, span = places[chosen].T
                    arrays = [pa.array(doc), pa.array((span >> 16).astype(np.int32)), pa.array((span & 0xFFFF).astype(np.int32)), pa.array(np.full(len(doc), flag))]
                    yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "first", "count", "branch"])

    return runs.repartition("part").sortWithinPartitions("part").mapInArrow(read, "doc_id long, first int, count int, branch boolean")


def byte_items(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    return words.byte_values(texts), texts.offsets


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with ``text`` cut, and ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    ``docs`` has ``doc_id`` and ``text``, which is treated as UTF-8 bytes; null is
    empty.  A byte goes if any 200 bytes in a row that hold it also start anywhere
    else, in the same document too; all this is judged on the texts as they came.
    ``n_bytes`` is the length before, ``n_removed`` the bytes that went and
    ``n_spans`` their runs; the digest is that of the bytes left.  ``text`` is the same
    bytes without characters of which only a part is left.  Columns named like the
    new ones are replaced.  Ids may repeat or be null; every row is a document of its own.
    """
    added = ("text", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    own = [c for c in docs.columns if c not in added]
    texts = docs.select(row_key().alias("doc_id"), "text")
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = staged(_merge_runs(_send_runs(texts, parts)), "merged-suffixes")
    edges = matching_windows(texts, found.filter("branch").drop("branch"), byte_items, WINDOW)
    runs = found.filter("not branch").drop("branch").unionByName(edges)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own_runs in zip(batch["text"], batch["runs"]):
                kept = data = (text.as_py() or "").encode()
                spans = 0
                if own_runs.is_valid:
                    gone = covered(len(data), own_runs.as_py(), WINDOW)
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((kept.decode(errors="ignore"), len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([batch["row"], *(pa.array(c, k) for c, k in zip(columns, kinds))], ["row", *added])

    rows = with_runs(docs.select(row_key().alias("doc_id"), "text", F.struct(*own).alias("row")), runs)
    schema = rows.selectExpr("row", "'' as text", "0L as n_bytes", "0L as n_removed", "0L as n_spans", "'' as kept_sha256").schema
    return rows.select("row", "text", "runs").mapInArrow(remove, schema).select("row.*", *added)


def document_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes and stretches of each document repeat elsewhere, and a digest of the rest."""
    return without_repeats(documents(spark, folder).select("doc_id", "text")).drop("text")
