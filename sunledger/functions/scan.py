"""Running sums and maxima per key in a fixed order, without one task per key.

A plain window ``partitionBy(key).orderBy(pos)`` puts all of a key's rows
in one task, which fails when one key (one site) holds a large share of the
data.  Here the order column is cut into blocks: each block's total is
aggregated (in parallel), a small window over the block totals gives every
block its offset, and the running value inside a block comes from a window
over ``(key, block)``.  Only the block totals -- one row per key and block --
ever share a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def _block(order_col: str, block: int) -> Column:
    return F.expr(f"(`{order_col}` - pmod(`{order_col}`, {block}L)) div {block}L")


def running(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    how: str = "sum",
    inclusive: bool = True,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out_col``: the running ``sum`` or ``max`` of ``value_col`` per ``keys`` by ``order_col``.

    ``order_col`` must be a whole number unique within a key.  With
    ``inclusive=False`` the current row is left out (an exclusive prefix).
    An empty prefix gives 0 for ``sum`` and NULL for ``max``.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    d = df.withColumn("_blk", _block(order_col, block))
    totals = d.groupBy(*keys, "_blk").agg(agg(value_col).alias("_bt"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_blk", agg("_bt").over(before).alias("_off"))
    d = d.join(offsets, [*keys, "_blk"], "inner")
    upto = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    inner = agg(value_col).over(upto)
    if how == "sum":
        value = F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(inner, F.lit(0))
    else:
        value = F.greatest(F.col("_off"), inner)
    return d.withColumn(out_col, value).drop("_blk", "_off")
