"""Quality selection by importance resampling.

Two bag-of-n-gram models over hashed four-byte sequences are fitted: one on
texts labelled good, one on the whole corpus.  A document's importance is the
log of the ratio of its likelihoods, divided by the root of its length so that
long and short texts compare.  Gumbel noise on top makes "take the k highest"
a draw without replacement in proportion to importance; k is as many documents
as it takes to keep a chosen share of the good texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import words
from sunledger.llm.staging import documents

BUCKETS = 1 << 17
GRAM_BYTES = 4
LABELLED_TEXTS = 20_000
KEEP_SHARE = 0.998
SHARPNESS = 10.0


def _grams(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each gram, and the document it starts in; a document's last grams are padded with zeros."""
    n = len(texts.data)
    value = np.zeros(n, np.uint64)
    ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))
    places = np.arange(n)
    for j in range(GRAM_BYTES):
        byte = np.zeros(n, np.uint64)
        byte[: max(0, n - j)] = texts.data[j:]
        value = (value << np.uint64(8)) | np.where(places + j < ends, byte, np.uint64(0))
    return (words.mix(value) % np.uint64(BUCKETS)).astype(np.int64), words.group_of(texts.offsets)


def _scores(column: pa.Array, log_ratio: np.ndarray) -> np.ndarray:
    out = np.zeros(len(column))
    for texts in words.chunks(column):
        bucket, doc = _grams(texts)
        size = np.diff(texts.offsets)
        total = np.bincount(doc, log_ratio[bucket], minlength=len(size))
        out[texts.first : texts.first + len(size)] = total / np.sqrt(np.maximum(size, 1))
    return out


def fit(docs: DataFrame, labels: DataFrame, labelled_texts: int = LABELLED_TEXTS) -> tuple[np.ndarray, list[int]]:
    """Log ratio of each bucket, and the ids of the good texts it was fitted on.

    At most ``labelled_texts`` good texts (quality 1, not toxic) are used, those
    with the lowest hash of their id; the corpus model counts every text.
    """
    good = labels.filter("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    ids = [r[0] for r in good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_texts).collect()]
    wanted = np.array(sorted(ids), np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            is_good = np.isin(batch["doc_id"].fill_null(-1).to_numpy(zero_copy_only=False), wanted)
            for texts in words.chunks(batch["text"]):
                bucket, doc = _grams(texts)
                corpus += np.bincount(bucket, minlength=BUCKETS)
                target += np.bincount(bucket[is_good[texts.first :][doc]], minlength=BUCKETS)
        seen = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(corpus[seen]), pa.array(target[seen])], ["bucket", "corpus", "target"])

    counts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "bucket long, corpus long, target long")
    rows = counts.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas()
    share = {}
    for name in ("corpus", "target"):
        n = np.ones(BUCKETS)
        n[rows["bucket"].to_numpy(np.int64)] += rows[name].to_numpy(np.float64)
        share[name] = np.log(n / n.sum())
    return share["target"] - share["corpus"], ids


def with_importance(docs: DataFrame, log_ratio: np.ndarray, seed: int = 0) -> DataFrame:
    """``doc_id``, its ``importance`` and its noisy ``draw``; equal rows get equal draws."""
    shared = docs.sparkSession.sparkContext.broadcast(log_ratio)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(_scores(batch["_text"], shared.value))], [*batch.schema.names[:-1], "importance"])

    kept = [c for c in docs.columns if c not in ("importance", "draw")]
    frame = docs.select(*kept, F.col("text").alias("_text"))
    schema = docs.select(*kept, F.lit(0.0).alias("importance")).schema
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / (1 << 40)
    return frame.mapInArrow(score, schema).withColumn("draw", SHARPNESS * F.col("importance") - F.log(-F.log(uniform)))


def resample(docs: DataFrame, labels: DataFrame, keep_share: float = KEEP_SHARE, seed: int = 0) -> DataFrame:
    """All columns of ``docs`` with ``importance``, ``draw`` and ``kept``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id``, ``quality``
    and ``toxic``.  ``kept`` marks the k highest draws, where k is the smallest
    number that keeps ``keep_share`` of the good texts used for fitting.  A null
    or empty text has importance 0.  Without any good text in the corpus there is
    nothing to resemble, and every document is kept.  Columns that already have
    one of the three names are replaced.
    """
    log_ratio, ids = fit(docs, labels)
    good = with_importance(docs.select("doc_id", "text").filter(F.col("doc_id").isin(ids)), log_ratio, seed) if ids else None
    lowest = good.agg(F.percentile("draw", 1 - keep_share)).first()[0] if good else None
    kept = F.lit(True) if lowest is None else F.col("draw") >= lowest
    return with_importance(docs.drop("kept"), log_ratio, seed).withColumn("kept", kept)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document and whether the draw keeps it."""
    docs = documents(spark, folder).select("doc_id", "text")
    return resample(docs, spark.read.parquet(f"{folder}/labels.parquet")).select("doc_id", "importance", "draw", "kept")
