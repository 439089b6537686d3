"""Exact order statistics per group without gathering a group in one task.

``kth_smallest`` is a radix select: each pass counts the group's values per
bucket (a partial aggregation, so a huge group is counted in parallel),
finds the bucket holding the wanted rank with a running sum over the few
bucket counts, and narrows to it with a finer bucket width.  After the last
pass (width 1) the bucket is the value itself.  Values are whole numbers
(for example microseconds).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket widths of the passes: whole millions first (seconds, for microsecond
# values), then single values inside the one bucket holding the rank.
DEFAULT_WIDTHS = (10**6, 1)


def _bucket(width: int):
    """``floor(_v / width)`` in exact long arithmetic, also for negative values."""
    return F.expr(f"(_v - pmod(_v, {width}L)) div {width}L")


def kth_smallest(values: DataFrame, keys: list[str], value: str, targets: DataFrame, widths=DEFAULT_WIDTHS) -> DataFrame:
    """For each row of ``targets`` (``keys``, ``tag``, 0-based ``rank``), the value of that rank.

    ``values`` holds ``keys`` and a long column ``value``; returns ``keys``,
    ``tag`` and ``kth``.  Ranks count duplicates, as in a sorted list.
    """
    v = values.select(*keys, F.col(value).cast("long").alias("_v")).filter(F.col("_v").isNotNull())
    state = targets.select(*keys, "tag", F.col("rank").cast("long").alias("_r"), F.lit(None).cast("long").alias("_p"))
    prev = None
    for w in widths:
        rows = v.join(state, keys, "inner")
        if prev is not None:
            rows = rows.filter(_bucket(prev) == F.col("_p"))
        counts = rows.groupBy(*keys, "tag", "_r", _bucket(w).alias("_b")).count()
        win = Window.partitionBy(*keys, "tag").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("_before", F.coalesce(F.sum("count").over(win), F.lit(0)))
        state = counts.filter((F.col("_before") <= F.col("_r")) & (F.col("_r") < F.col("_before") + F.col("count"))).select(
            *keys, "tag", (F.col("_r") - F.col("_before")).alias("_r"), F.col("_b").alias("_p")
        )
        prev = w
    return state.select(*keys, "tag", (F.col("_p") * F.lit(widths[-1])).alias("kth"))


def _middle_ranks(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The ranks of each group's two middle values, which are the same one for an odd count."""
    n = values.filter(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    lo = n.select(*keys, F.lit("lo").alias("tag"), ((F.col("_n") - 1) / 2).cast("long").alias("rank"))
    hi = n.select(*keys, F.lit("hi").alias("tag"), (F.col("_n") / 2).cast("long").alias("rank"))
    return lo.unionByName(hi)


def exact_median(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count), as a double."""
    k = kth_smallest(values, keys, value, _middle_ranks(values, keys, value))
    return k.groupBy(*keys).agg((F.sum("kth").cast("double") / 2.0).alias("median"))


# Bucket widths for doubles that are coded as whole numbers.
_DOUBLE_WIDTHS = (1 << 42, 1 << 21, 1)
_UNIT = 1 << 52


def double_to_ordered(x: Column) -> Column:
    """A whole number for each finite double, in the same order: its exponent, then its fraction.

    Values closer to zero than 2^-1022 count as zero.
    """
    size = F.abs(x)
    e = F.floor(F.log2(size))
    e = F.when(F.pow(F.lit(2.0), e) > size, e - 1).when(F.pow(F.lit(2.0), e + 1) <= size, e + 1).otherwise(e)  # log2 rounds
    code = (size / F.pow(F.lit(2.0), e) * float(_UNIT)).cast("long") + (e + 1022) * _UNIT
    return F.when(size < 2.0**-1022, F.lit(0).cast("long")).otherwise(F.signum(x).cast("long") * code)


def ordered_to_double(code: Column) -> Column:
    """The double that ``double_to_ordered`` coded."""
    size = F.abs(code)
    e = F.floor(size / F.lit(_UNIT).cast("decimal(20,0)"))
    fraction = (size - e * _UNIT).cast("double") / float(_UNIT)
    return F.when(code == 0, 0.0).otherwise(F.signum(code) * (1 + fraction) * F.pow(F.lit(2.0), e - 1023))


def exact_median_of_doubles(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of finite doubles per group; for an even count the mean of the two middle values."""
    coded = values.select(*keys, double_to_ordered(F.col(value)).alias("_code")).filter(F.col("_code").isNotNull())
    k = kth_smallest(coded, keys, "_code", _middle_ranks(coded, keys, "_code"), _DOUBLE_WIDTHS)
    return k.groupBy(*keys).agg((F.sum(ordered_to_double(F.col("kth"))) / 2.0).alias("median"))
