"""Alignment of the tokens that two tokenizers cut the same text into.

Both tokenizations cover the same bytes, so tokens are aligned by where they end.
Inside a task everything runs on whole Arrow columns: the token lists are
flattened with their parent documents, running sums of token lengths give the
ends, and a hash join on these finds the tokens that end together.  Which pairs
are linked how often is counted by block of documents, merged by Spark over the
corpus and joined back to each block.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.packing import load_encoder
from sunledger.llm.staging import documents, staged

CHUNK_BYTES = 1 << 20
BLOCK_BYTES = 8 << 20


class Tokenizers:
    """Tokenizer A (byte-level) and B (pieces), with the bytes of B's pieces and the token lengths of both."""

    def __init__(self, folder: str) -> None:
        import sentencepiece

        self.folder = folder
        self.a = load_encoder(folder)
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {int(i): len(base64.b64decode(token)) for token, i in map(bytes.split, lines)}
        self.a_lengths = pa.array([ranks.get(i, 0) for i in range(max(ranks) + 1)], pa.int64())
        pieces = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            single = re.fullmatch("<0x(..)>", piece) if self.b.is_byte(i) else None
            pieces.append(bytes.fromhex(single[1]) if single else piece.replace("▁", " ").encode())
        self.b_bytes = pa.array(pieces, pa.large_binary())
        self.b_lengths = pc.binary_length(self.b_bytes)

    def encode_a(self, text: str) -> np.ndarray:
        try:
            return self.a.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # its pattern matcher gives up on very long runs of white space
            return np.array(self._patient.encode(text, add_special_tokens=False).ids, np.uint32)

    @cached_property
    def _patient(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
        tokenizer.encode_special_tokens = True
        return tokenizer


class Alignment(NamedTuple):
    """Tokens of some documents: document d has the groups from ``groups[d]`` to ``groups[d + 1]``,
    and group g the tokens ``a[a_cuts[g]:a_cuts[g + 1]]`` and ``b[b_cuts[g]:b_cuts[g + 1]]``.

    ``links`` holds ``a_at`` and ``b_at``, places of tokens that end together, with their document.
    """

    a: pa.Array
    b: pa.Array
    a_counts: np.ndarray
    b_counts: np.ndarray
    groups: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    links: pa.Table


def _lists(items: list[np.ndarray]) -> pa.LargeListArray:
    values = np.concatenate(items).astype(np.int32) if items else np.zeros(0, np.int32)
    return pa.LargeListArray.from_arrays(np.r_[0, np.cumsum([len(i) for i in items], dtype=np.int64)].astype(np.int64), pa.array(values))


def _ends(tokens: pa.LargeListArray, lengths: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Flat tokens, the document of each, and where it ends, counted over all documents.

    Either tokenizer yields the same bytes for a document, so its segment of the
    running sum begins at the same place for both.
    """
    flat = tokens.flatten()
    return flat, pc.list_parent_indices(tokens), pc.cumulative_sum(pc.take(lengths, flat))


def align(texts: list[str], tokenizers: Tokenizers) -> Alignment:
    """Align a space and each text; a text that is empty or changed by a tokenizer has no tokens."""
    a, b = _lists([tokenizers.encode_a(" " + t) if t else np.zeros(0) for t in texts]), _lists([np.array(ids) for ids in tokenizers.b.encode(texts, num_threads=1)])
    read = pc.take(tokenizers.b_bytes, b.flatten())
    read = memoryview(read.buffers()[2] or b"").cast("B")
    ends = np.r_[0, np.cumsum(pc.take(tokenizers.b_lengths, b.flatten()).to_numpy())][np.asarray(b.offsets)]
    same = pa.array([bool(t) and read[i:j] == (" " + t).encode() for t, i, j in zip(texts, ends[:-1], ends[1:])], pa.bool_())
    nothing = pa.scalar([], a.type)
    a, b = pc.if_else(same, a, nothing), pc.if_else(same, b, nothing)

    flat_a, document, end_a = _ends(a, tokenizers.a_lengths)
    flat_b, _, end_b = _ends(b, tokenizers.b_lengths)
    left = pa.table({"end": end_a, "a_at": np.arange(len(flat_a)), "document": document})
    right = pa.table({"end": end_b, "b_at": np.arange(len(flat_b))})
    links = left.join(right, "end", join_type="inner", use_threads=False)
    last = np.zeros(len(flat_a) + 1, np.int64), np.zeros(len(flat_b) + 1, np.int64)
    last[0][links["a_at"].to_numpy() + 1] = 1
    last[1][links["b_at"].to_numpy() + 1] = 1
    a_counts, b_counts = (pc.list_value_length(x).to_numpy() for x in (a, b))
    return Alignment(
        flat_a,
        flat_b,
        a_counts,
        b_counts,
        np.cumsum(last[0])[np.r_[0, np.cumsum(a_counts)]],
        np.r_[0, np.flatnonzero(last[0])],
        np.r_[0, np.flatnonzero(last[1])],
        links,
    )


def group_texts(found: Alignment) -> pa.Array:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    sides = []
    for ids, cuts in ((found.a, found.a_cuts), (found.b, found.b_cuts)):
        items = pa.LargeListArray.from_arrays(pa.array(cuts, pa.int64()), ids.cast(pa.large_string()))
        sides.append(pc.binary_join(items, pa.scalar(",", pa.large_string())))
    joined = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(found.groups, pa.int64()), joined), pa.scalar(";", pa.large_string()))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str], int]]:
    """Ids and texts of a few megabytes of documents at a time, with their size; nulls are empty."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
        first = 0
        while first < len(sizes):
            before = int(sizes[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + CHUNK_BYTES, "right")))
            yield batch["doc_id"].slice(first, last - first).to_pylist(), [t or "" for t in batch["text"].slice(first, last - first).to_pylist()], int(sizes[last - 1]) - before
            first = last


def aligned_tokens(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """``doc_id`` and ``groups``, a list of the A ids and B ids between common token ends, for each row of ``docs``."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(folder)
        for ids, texts, _ in _chunks(batches):
            found = align(texts, tokenizers)
            sides = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), flat) for flat, cuts in ((found.a, found.a_cuts), (found.b, found.b_cuts))]
            groups = pa.ListArray.from_arrays(pa.array(found.groups, pa.int32()), pa.StructArray.from_arrays(sides, ["a", "b"]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), groups], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, groups array<struct<a array<int>, b array<int>>>")


_BLOCKS = pa.schema(
    [(c, pa.int64()) for c in ("block", "doc_id", "n_a", "n_b", "n_groups", "n_links")]
    + [("groups_sha256", pa.string()), ("links", pa.list_(pa.int32())), ("code", pa.int32()), ("pair", pa.int64()), ("times", pa.int64())]
)


def _block_rows(part: list[tuple[pa.Table, pa.Array]]) -> Iterator[pa.RecordBatch]:
    """A block's documents, whose links are codes of token pairs, and its pairs with their counts."""
    block = uuid.uuid4().int >> 65
    coded = pa.chunked_array([pairs for _, pairs in part]).combine_chunks().dictionary_encode()
    codes, at = coded.indices, 0
    counts = pa.table({"code": codes}).group_by("code", use_threads=False).aggregate([("code", "count")])
    tables = [pa.table({"code": counts["code"], "pair": pc.take(coded.dictionary, counts["code"]), "times": counts["code_count"]})]
    for documents_, pairs in part:
        offsets = np.r_[0, np.cumsum(documents_["n_links"].to_numpy())].astype(np.int32)
        tables.append(documents_.append_column("links", pa.ListArray.from_arrays(pa.array(offsets), codes.slice(at, len(pairs)))))
        at += len(pairs)
    for table in tables:
        table = table.append_column("block", pa.array(np.full(len(table), block)))
        full = [table[f.name].cast(f.type) if f.name in table.column_names else pa.nulls(len(table), f.type) for f in _BLOCKS]
        yield from pa.table(full, schema=_BLOCKS).to_batches()


def _aligned_blocks(docs: DataFrame, folder: str) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, part, size = Tokenizers(folder), [], 0
        for ids, texts, n_bytes in _chunks(batches):
            found = align(texts, tokenizers)
            shas = [hashlib.sha256(t.as_buffer()).hexdigest() if n else "" for t, n in zip(group_texts(found), found.a_counts)]
            links = found.links.sort_by("a_at")
            pairs = pc.take(found.a, links["a_at"]).cast(pa.int64()).combine_chunks().to_numpy() << 32 | pc.take(found.b, links["b_at"]).combine_chunks().to_numpy()
            columns = {
                "doc_id": pa.array(ids, pa.int64()),
                "n_a": found.a_counts,
                "n_b": found.b_counts,
                "n_groups": np.diff(found.groups),
                "n_links": np.bincount(links["document"].to_numpy(), minlength=len(ids)),
                "groups_sha256": shas,
            }
            part.append((pa.table(columns), pa.array(pairs)))
            size += n_bytes
            if size >= BLOCK_BYTES:
                yield from _block_rows(part)
                part, size = [], 0
        if part:
            yield from _block_rows(part)

    schema = "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<int>, code int, pair long, times long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, schema)


def alignment_statistics(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """How each row of ``docs`` (``doc_id``, ``text``) aligns, and how usual its links are in the corpus.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links to
    the A token that their B token is linked with most often, ties included),
    ``count_sum`` (over the links, how often their pair is linked) and
    ``groups_sha256`` of the groups' text.  Null and empty texts and those that a
    tokenizer changes have zeros and an empty digest.  Equal rows stay apart.
    """
    blocks = staged(_aligned_blocks(docs, tokenizer_folder or os.environ["TOKENIZER_DIR"]), "aligned-blocks")
    pairs = blocks.filter("pair is not null").select("block", "code", "pair", "times")
    totals = pairs.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    best = totals.groupBy("b").agg(F.max("total").alias("highest"))
    rated = totals.join(best, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    rated = pairs.join(rated, "pair").select(F.col("block").alias("of_block"), "code", "total", "best")

    def rate(documents_: pa.Table, codes: pa.Table) -> pa.Table:
        total, best = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
        code = codes["code"].to_numpy()
        total[code], best[code] = codes["total"].to_numpy(), codes["best"].to_numpy()
        links = documents_["links"].combine_chunks()
        cuts = np.r_[0, np.cumsum(documents_["n_links"].to_numpy())]
        flat = links.flatten().to_numpy()
        sums = [np.r_[0, np.cumsum(of[flat])][cuts] for of in (best, total)]
        out = {c: documents_[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
        return pa.table(out | {"n_best": np.diff(sums[0]), "count_sum": np.diff(sums[1]), "groups_sha256": documents_["groups_sha256"]})

    own = blocks.filter("pair is null").select("block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return own.groupBy("block").cogroup(rated.groupBy("of_block")).applyInArrow(rate, schema)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment figures of every document of the corpus."""
    return alignment_statistics(documents(spark, folder))
