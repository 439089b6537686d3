"""Document fingerprints by one-permutation MinHash.

Each five-word shingle is hashed once.  The top bits of the hash choose one of
128 bins and each bin keeps its lowest hash.  An empty bin borrows the value of
the first filled bin in an order drawn for that bin alone (densification).  Each
value is hashed together with the number of the bin it fills, so that a value in
many bins gives independent digits, and the four low bits are packed as one hex
digit.  The share of equal digits, corrected for digits that agree by chance,
estimates the Jaccard similarity of two documents' shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.llm.staging import documents

BINS = 128
BIN_SHIFT = 64 - 7
DIGIT_VALUES = 16
SHINGLE_WORDS = 5
SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for the row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingle_hashes(words: Column) -> Column:
    several = F.transform(
        F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
        lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE_WORDS)]),
    )
    return F.sort_array(F.when(F.size(words) >= SHINGLE_WORDS, several).otherwise(F.array(F.xxhash64(words))))


def _lowest_by_bin(h: Column) -> Column:
    return F.filter(h, lambda x, i: (i == 0) | (F.shiftright(x, BIN_SHIFT) != F.shiftright(F.get(h, i - 1), BIN_SHIFT)))


def _bins(lows: Column) -> Column:
    """The lowest hash of each bin, null where the bin is empty."""
    low_of = F.map_from_arrays(
        F.transform(lows, lambda x: (F.shiftright(x, BIN_SHIFT) + BINS // 2).cast("int")),
        lows,
    )
    return _let(low_of, lambda m: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.element_at(m, b)))


def _filled(lows: Column) -> Column:
    """Empty bin b takes the hash of the first filled bin among b + i * step(b), an order of its own.

    A few looks nearly always do; only short texts go through all bins.
    """

    def at(b: Column, i: Column | int) -> Column:
        step = (b * 37).bitwiseOR(F.lit(1))  # odd, so all bins come up
        return F.get(lows, (b + step * i).bitwiseAND(BINS - 1))

    def any_filled(b: Column) -> Column:
        return F.get(F.filter(F.transform(F.sequence(F.lit(1), F.lit(BINS - 1)), lambda i: at(b, i)), lambda x: x.isNotNull()), F.lit(0))

    return F.transform(lows, lambda x, b: F.coalesce(x, *[at(b, i) for i in range(1, 5)], any_filled(b)))


def _digits(filled: Column) -> Column:
    return F.transform(filled, lambda x, b: F.hex(F.xxhash64(x, b).bitwiseAND(DIGIT_VALUES - 1)))


def fingerprint(text: Column) -> Column:
    """The text's fingerprint: 128 hex digits.

    Texts of fewer than five words count as one shingle; null, empty and blank
    texts share one fingerprint of their own.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda x: x != "")
    lows = _let(_let(words, _shingle_hashes), _lowest_by_bin)
    return F.lower(F.array_join(_digits(_let(_let(lows, _bins), _filled)), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprints."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1)))) / BINS
    chance = 1 / DIGIT_VALUES
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def block_starts(docs: DataFrame, blocks: int) -> list[int]:
    """At most ``blocks`` document ids that cut the corpus into runs of about equal length."""
    shares = [i / blocks for i in range(1, blocks)]
    row = docs.agg(F.min("doc_id").alias("first"), F.percentile_approx("doc_id", shares or [0.5], 20 * blocks).alias("cuts")).first()
    return [] if row["first"] is None else sorted({row["first"], *row["cuts"]})


def compare_with_edit(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, and a copy whose second half comes from the next document.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty.  The last
    floor(n/2) code points give way to the first as many (or all) of the text
    with the next higher ``doc_id``; the last document is followed by the first.
    Each run of ids is one group of the window and carries a copy of the document
    that starts the next run, so the corpus is shuffled once.  An empty table
    gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spark = docs.sparkSession
    starts = block_starts(docs, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    if not starts:
        starts = [0]
    ids = F.array(*[F.lit(x).cast("long") for x in starts])
    block = F.size(F.filter(ids, lambda x: x <= F.col("doc_id")))
    own = docs.withColumns({"block": block, "is_next": F.lit(False)})
    following = docs.filter(F.col("doc_id").isin(starts)).withColumns(
        {"block": F.when(block > 1, block - 1).otherwise(len(starts)), "is_next": F.lit(True)}
    )
    order = Window.partitionBy("block").orderBy("is_next", "doc_id")
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    pairs = own.unionByName(following).withColumn("next_text", F.lead("text").over(order)).withColumn("edited", edited).withColumn("n_chars", n.cast("long"))
    return (
        pairs.select(
            "block",
            "is_next",
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint(F.col("text")).alias("fingerprint"),
            fingerprint(F.col("edited")).alias("edited_fingerprint"),
        )
        .withColumn("next_fingerprint", F.lead("fingerprint").over(order))
        .filter(~F.col("is_next"))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and measure it against its edited copy and its neighbour."""
    return compare_with_edit(documents(spark, folder))
