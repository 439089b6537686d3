"""Mixing sources to target weights.

The corpus is a tree: kind of text, language, source.  A token budget flows
down the tree in proportion to weights.  A branch that can't use its share
(it has too little text, even when repeated) returns the rest to its siblings,
and only what they can't use either goes back up.  Each source then reads its
documents in a seeded order, again and again if allowed, until its budget is
used up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.llm.staging import documents, staged

LEVELS = ("_kind", "_lang", "_source")
ORDER_BUCKETS = 1024

Path = tuple[str, ...]

#: Weights of the standing mix; a branch without one gets the root of its token count.
WEIGHTS: dict[Path, float] = {("note",): 0.1, ("article",): 0.6, ("book",): 0.3}


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null and blank texts."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_kind(tokens: Column) -> Column:
    """Notes are under 100 words, books 2,000 and more."""
    return F.when(tokens < 100, "note").when(tokens < 2000, "article").otherwise("book")


def share_out(total: float, wants: Mapping[Path, float], room: Mapping[Path, float]) -> dict[Path, float]:
    """Split ``total`` in proportion to ``wants``, none above its ``room``; shortages go to the others."""
    out = dict.fromkeys(room, 0.0)
    open_ones = {k for k in room if wants[k] > 0 and room[k] > 0}
    left = min(total, sum(room[k] for k in open_ones))
    while open_ones and left > 1e-9:
        unit = left / sum(wants[k] for k in open_ones)
        full = {k for k in open_ones if room[k] - out[k] <= unit * wants[k]}
        for k in full or open_ones:
            given = room[k] - out[k] if full else unit * wants[k]
            out[k] += given
            left -= given
        if not full:
            break
        open_ones -= full
    return out


def leaf_budgets(total: float, tokens: Mapping[Path, float], weights: Mapping[Path, float], max_epochs: int) -> dict[Path, float]:
    """Token budget of each leaf: shares flow from the root to the leaves, siblings first."""
    size: dict[Path, float] = defaultdict(float)
    children: dict[Path, set[Path]] = defaultdict(set)
    for leaf, n in tokens.items():
        for depth in range(len(leaf) + 1):
            size[leaf[:depth]] += n
            if depth:
                children[leaf[: depth - 1]].add(leaf[:depth])
    budgets, todo = {}, [((), min(total, size[()] * max_epochs))] if tokens else []
    while todo:
        node, budget = todo.pop()
        if node not in children:
            budgets[node] = budget
            continue
        below = sorted(children[node])
        todo += share_out(budget, {k: weights.get(k, size[k] ** 0.5) for k in below}, {k: size[k] * max_epochs for k in below}).items()
    return budgets


def _leaf_columns(docs: DataFrame) -> DataFrame:
    tokens = word_count(F.col("text"))
    return docs.withColumns({"_tokens": tokens}).withColumns(
        {"_kind": text_kind(F.col("_tokens")), "_lang": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit(""))}
    )


def mix(docs: DataFrame, weights: Mapping[Path, float] = WEIGHTS, share: float = 0.8, max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """The chosen rows of ``docs``, with ``epoch`` (from 0), ``n_tokens`` and ``kind``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; null languages and
    sources form branches of their own.  The budget is ``share`` of the corpus's
    words, and no source is read more than ``max_epochs`` times.  Whole documents
    are returned: the last one of a source may end past its budget.  Documents
    without words use no budget and are left out.  Rows that agree in ``doc_id``
    are taken or left together.  Columns named like the three new ones are replaced.

    The driver and every task hold one row for each source, none for documents.
    """
    docs = _leaf_columns(docs)
    leaf = list(LEVELS)
    place = F.xxhash64("doc_id", F.lit(seed))
    bucket = F.shiftright(place, 54)  # 1,024 runs of the seeded order
    rows = docs.filter("_tokens > 0").select(*leaf, "_tokens", place.alias("place"), bucket.alias("bucket"))
    rows = staged(rows, "mix-order")
    sums = rows.groupBy(*leaf, "bucket").agg(F.sum("_tokens").alias("n"))
    tokens = {tuple(r[c] for c in leaf): float(r["n"]) for r in sums.groupBy(*leaf).agg(F.sum("n").alias("n")).collect()}
    budgets = leaf_budgets(share * sum(tokens.values()), tokens, weights, max_epochs)
    plan = [(*k, int(b // tokens[k]), b % tokens[k]) for k, b in budgets.items()]
    spark = docs.sparkSession
    table = spark.createDataFrame(plan, "_kind string, _lang string, _source string, full long, rest double")

    before = F.coalesce(F.sum("n").over(Window.partitionBy(*leaf).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last_bucket = (
        sums.withColumn("before", before).join(F.broadcast(table), leaf).filter("before < rest and rest <= before + n").select(*leaf, "bucket", "before", "rest")
    )
    order = Window.partitionBy(*leaf, "bucket").orderBy("place")
    cuts = (
        rows.join(F.broadcast(last_bucket), [*leaf, "bucket"])  # one row for each source
        .withColumn("used", F.col("before") + F.sum("_tokens").over(order) - F.col("_tokens"))
        .filter("used < rest")
        .groupBy(*leaf)
        .agg(F.max("place").alias("cut"))
    )
    cut = {tuple(r[c] for c in leaf): r["cut"] for r in cuts.collect()}
    ends = spark.createDataFrame([(*p[:4], cut.get(p[:3])) for p in plan], "_kind string, _lang string, _source string, _full long, _cut long")
    times = F.col("_full") + F.when(place <= F.col("_cut"), 1).otherwise(0)
    own = [c for c in docs.columns if c not in (*leaf, "_tokens", "epoch", "n_tokens", "kind")]
    return (
        docs.filter("_tokens > 0")
        .join(F.broadcast(ends), leaf)
        .withColumn("_times", times.cast("int"))
        .filter("_times > 0")
        .select(*own, F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch"), F.col("_tokens").alias("n_tokens"), F.col("_kind").alias("kind"))
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the standing mix reads, and in which epochs."""
    return mix(documents(spark, folder), max_epochs=2).select("doc_id", "epoch", "kind", "lang", "source", "n_tokens")
