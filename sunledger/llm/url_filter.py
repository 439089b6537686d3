"""URL block and allow lists as Bloom filter cascades.

A Bloom filter over the listed keys has no false negatives but some false
positives.  The complete key universe of the corpus is known, so its false
positives are too: a second filter encodes them, a third the listed keys that
the second one wrongly holds, and so on until nothing is left over.  The first
level that misses a key then tells exactly whether the key is listed, with no
join of the corpus against the list.

The filters travel inside the query plan.  The first has so many bits that its
false positives are no more than about the listed keys.  All levels together take
a few bytes for each listed key: about 3 with a hundred unlisted keys to a listed
one, 8 with a million.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.staging import staged

LEAST_BITS_PER_KEY = 10
HASHES = 7
BITS_PER_BYTE = 7  # keeps each byte of a filter an ASCII character, which ascii() reads

RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def keys_of(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule key that would fit: each domain suffix with each path prefix of a length in use."""
    labels = F.split(host, r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(lengths, lambda n: F.concat(s, F.substring(path, F.lit(1), n)))))


def _bit_places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + j)), F.lit(bits)) for j in range(HASHES)]


def _bits_per_key(count: int, others: int) -> float:
    """Enough for a filter over ``count`` keys to wrongly hold about as many of the ``others``."""
    chance = min(0.5, count / max(1, others))
    return max(LEAST_BITS_PER_KEY, -HASHES / math.log1p(-(chance ** (1 / HASHES))))


def _encode(keys: DataFrame, level: int, count: int, others: int) -> bytes:
    """A Bloom filter over ``keys``, built by Spark and returned as bytes of seven bits."""
    size = math.ceil(count * _bits_per_key(count, others) / BITS_PER_BYTE)
    place = keys.select(F.explode(F.array(*_bit_places(F.col("key"), level, size * BITS_PER_BYTE))).alias("place"))
    ones = place.select(F.floor(F.col("place") / BITS_PER_BYTE).alias("slot"), F.expr(f"shiftleft(1, cast(place % {BITS_PER_BYTE} as int))").alias("bits"))
    zeros = keys.sparkSession.range(size).select(F.col("id").alias("slot"), F.lit(0).alias("bits"))
    slots = zeros.unionByName(ones).groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    in_order = F.array_sort(F.collect_list(F.struct("slot", "bits")))
    return slots.agg(F.array_join(F.transform(in_order, lambda s: F.char(s["bits"])), "").alias("filter")).first()["filter"].encode("ascii")


def _holds(bloom: bytes, level: int, key: Column) -> Column:
    whole = F.lit(bloom)
    hit = F.lit(True)
    for place in _bit_places(key, level, len(bloom) * BITS_PER_BYTE):
        byte = F.ascii(F.substring(whole, (F.floor(place / BITS_PER_BYTE) + 1).cast("int"), F.lit(1)).cast("string"))
        hit = hit & (F.getbit(byte, (place % BITS_PER_BYTE).cast("int")) == 1)
    return hit


def build_cascade(universe: DataFrame) -> list[bytes]:
    """Filter levels for a table of distinct ``key`` with a boolean ``listed``; no level if none is listed."""
    include, exclude = universe.filter("listed"), universe.filter("not listed")
    levels: list[bytes] = []
    others = exclude.count()
    while count := include.count():
        bloom = _encode(include, len(levels), count, others)
        include, exclude = exclude.filter(_holds(bloom, len(levels), F.col("key"))), include
        others = count
        levels.append(bloom)
    return levels


def is_listed(levels: list[bytes], key: Column) -> Column:
    """Exact for every key of the universe: odd levels hold keys that are not listed."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        answer = F.when(~_holds(levels[level], level, key), F.lit(level % 2 == 1)).otherwise(answer)
    return answer


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a table with a ``url`` column.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule
    fits its host and all subdomains when the URL's path starts with the rule's
    path; of several, the longest wins, and ``rule`` is its host and path as one
    text.  A URL that no rule fits, such as a null or one without ``://``, gets a null
    ``rule`` and the ``default`` verdict.  A rule listed both ways blocks.  Rows
    are returned as often as they came; columns of the same names are replaced.
    """
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect() if r[0] is not None)
    if not lengths:
        return urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url")), "rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    listed = rules.select(F.concat(F.translate("host", string.ascii_uppercase, string.ascii_lowercase), "path").alias("key"), "verdict")
    seen = urls.select(F.explode(keys_of(host_of(F.col("url")), path_of(F.col("url")), lengths)).alias("key"), F.lit(None).cast("string").alias("verdict"))
    universe = staged(
        seen.unionByName(listed).groupBy("key").agg(*[F.coalesce(F.max(F.col("verdict") == v), F.lit(False)).alias(v) for v in ("block", "allow")]),
        "url-keys",
    )
    block, allow = (build_cascade(universe.select("key", F.col(v).alias("listed"))) for v in ("block", "allow"))
    keys = keys_of(F.col("host"), F.col("path"), lengths)
    marked = F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"), F.when(is_listed(block, k), "block").when(is_listed(allow, k), "allow").alias("verdict")))
    best = F.array_max(F.filter(marked, lambda m: m["verdict"].isNotNull()))
    return (
        urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
        .withColumn("rule", best)
        .withColumn("verdict", F.coalesce(F.col("rule.verdict"), F.lit(default)))
        .withColumn("rule", F.col("rule.rule"))
    )


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """A rule table from (host, path, verdict) triples."""
    rows = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules])
    return spark.range(1).select(F.inline(rows))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every crawled page by the standing rules."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
