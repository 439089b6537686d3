"""Packing tokenized documents into training sequences.

Only the 2,048 possible piece lengths matter for the layout, so it is planned
on their histogram.  Patterns of two or three lengths that fill a sequence
exactly are enumerated, and non-negative least squares fits how often to repeat
each one so that together they use the histogram up.  Repeats are rounded down
and the pieces that remain are packed best-fit, longest first.  Every piece then
finds its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.llm.staging import documents, staged

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
SPLITS = 12
FIT_STEPS = 300
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def load_encoder(folder: str):
    """The byte-level vocabulary as tiktoken runs it: the same ids as the tokenizers file, several times faster."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def token_pieces(docs: DataFrame, tokenizer_folder: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` and cut each into pieces of ``size``, of which the first may be shorter."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(folder)
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
                ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                for piece, end in enumerate(ends):
                    start = ends[piece - 1] if piece else 0
                    out.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = zip(*out) if out else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def exact_patterns(counts: np.ndarray, splits: int) -> np.ndarray:
    """Rows of three lengths, 0 for none, that fill a sequence: each length alone or in a pair, and in ``splits`` triples."""
    size = len(counts) - 1
    found = set()
    for a in np.flatnonzero(counts):
        rest = size - int(a)
        for b in {rest, *(rest * j // (2 * splits) for j in range(1, splits + 1))}:
            pattern = tuple(sorted((int(a), b, rest - b), reverse=True))
            if all(counts[x] or not x for x in pattern):
                found.add(pattern)
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeats x >= 0 that minimise the squared distance of the patterns' lengths from the histogram.

    Multiplicative steps: they never leave the non-negative range.
    """
    goal = counts.astype(float)
    goal[0] = 0
    used = patterns > 0
    pull = (goal[patterns] * used).sum(axis=1)
    x = np.full(len(patterns), max(1.0, goal.sum() / max(1, 3 * len(patterns))))
    for _ in range(FIT_STEPS):
        made = np.bincount(patterns.ravel(), np.repeat(x, 3), minlength=len(counts))
        x *= pull / np.maximum((made[patterns] * used).sum(axis=1), 1e-9)
    return x


def plan_layout(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, each with its number of sequences, that use the histogram up.

    ``counts[n]`` is the number of pieces of length n; the last entry is for
    pieces that fill a sequence.  Triples waste short pieces that long ones could
    use when long ones prevail, so the layout with pairs alone is tried as well.
    """
    return min((_fitted_layout(counts, splits) for splits in (0, SPLITS)), key=lambda layout: sum(n for _, n in layout))


def _fitted_layout(counts: np.ndarray, splits: int) -> list[tuple[tuple[int, ...], int]]:
    left, size, layout = counts.astype(np.int64).copy(), len(counts) - 1, []
    patterns = exact_patterns(left, splits)
    repeats = fit_repeats(patterns, left) if len(patterns) else []
    for i in np.argsort(-np.asarray(repeats), kind="stable"):
        lengths = tuple(int(x) for x in patterns[i] if x)
        n = min(int(repeats[i]), *(int(left[x]) // lengths.count(x) for x in lengths))
        if n > 0:
            layout.append((lengths, n))
            for x in lengths:
                left[x] -= n
    room: list[int] = []  # free places of open sequences, ascending
    open_ones: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)

    def put(lengths: tuple[int, ...], n: int) -> None:
        free = size - sum(lengths)
        if not open_ones[free]:
            insort(room, free)
        open_ones[free][lengths] = open_ones[free].get(lengths, 0) + n

    for length in range(size, 0, -1):
        n = int(left[length])
        while n:
            at = bisect_left(room, length)
            if at == len(room):
                each = size // length
                if n >= each:
                    put((length,) * each, n // each)
                if n % each:
                    put((length,) * (n % each), 1)
                break
            free = room[at]
            lengths, there = open_ones[free].popitem()
            if not open_ones[free]:
                room.pop(at)
            here = min(there, n)
            if there > here:
                put(lengths, there - here)
            put((*lengths, length), here)
            n -= here
    return layout + [item for group in open_ones.values() for item in group.items()]


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table with ``doc_id``, ``piece`` and ``length`` (1 to ``size``).

    Pieces of one sequence lie end to end from offset 0.  Equal rows get places
    of their own.  An empty table gives an empty result.  The layout, which is
    the only thing that every task holds, depends on ``size`` and not on the corpus.
    """
    spark = pieces.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = staged(pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)).cast("int")), "pieces")
    sizes = pieces.groupBy("length", "slice").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    table, taken, sequence = [], np.zeros(size + 1, np.int64), 0
    for lengths, n in plan_layout(counts):
        offset = 0
        for length in lengths:
            table.append((length, int(taken[length]), int(taken[length]) + n, sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    places = spark.createDataFrame(table, "at_length long, first long, past long, first_sequence long, offset long")

    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rank = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece")) - 1
    ranked = (
        pieces.withColumn("rank_in_slice", rank)
        .join(sizes.select("length", "slice", before.alias("before")), ["length", "slice"])
        .withColumn("rank", F.col("before") + F.col("rank_in_slice"))
    )
    here = (F.col("length") == F.col("at_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past"))
    own = [c for c in pieces.columns if c != "slice"]
    return ranked.join(F.broadcast(places), here).select(*own, (F.col("first_sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2,048 tokens."""
    return pack(token_pieces(documents(spark, folder)))
