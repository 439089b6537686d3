"""What a home battery would have saved, replayed over the meter history.

Between two meter readings the battery takes what it can of the export and then
gives what it can of the import.  Either step shifts the charge and clamps it,
and such steps in a row are again one shift with one clamp.  So days are summed
up on their own, then months, and the charge at the start of each day follows
from a few summaries; only then is each day replayed.  No task holds more than
one day of a site's readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.sources.schemas import METER_COUNTERS

WH = 1000


def _clamped(value: Column, low: Column, high: Column) -> Column:
    return F.greatest(low, F.least(high, value))


def _after(first: Column, then: Column) -> Column:
    """The effect on the charge of ``first`` and ``then`` in a row.

    An effect takes a charge c to least(high, greatest(low, c + shift)).
    """
    return F.struct(
        (first["shift"] + then["shift"]).alias("shift"),
        _clamped(first["low"] + then["shift"], then["low"], then["high"]).alias("low"),
        _clamped(first["high"] + then["shift"], then["low"], then["high"]).alias("high"),
    )


def _effect(shift: Column, capacity: int) -> Column:
    return F.struct(shift.cast("long").alias("shift"), F.lit(0).cast("long").alias("low"), F.lit(capacity).cast("long").alias("high"))


def _apply(charge: Column, effect: Column) -> Column:
    return _clamped(charge + effect["shift"], effect["low"], effect["high"])


def _starts(parts: DataFrame, keys: list[str], order: str, charge: Column) -> DataFrame:
    """``keys``, ``order`` and ``start``: the charge before each of the ordered ``parts``, from the one before all."""
    ordered = F.array_sort(F.collect_list(F.struct(order, "effect")))
    groups = parts.groupBy(*keys).agg(ordered.alias("_p"), F.first(charge).alias("_c"))
    step = lambda done, part: F.struct(
        F.concat(done["starts"], F.array(F.struct(part[order].alias(order), done["charge"].alias("start")))).alias("starts"),
        _apply(done["charge"], part["effect"]).alias("charge"),
    )
    kind = f"array<struct<{order}:{parts.schema[order].dataType.simpleString()},start:bigint>>"
    none = F.struct(F.array().cast(kind).alias("starts"), F.col("_c").cast("long").alias("charge"))
    return groups.select(*keys, F.explode(F.aggregate("_p", none, step, lambda done: done["starts"])).alias("_s")).select(*keys, "_s.*")


def battery_savings(meter: DataFrame, capacity_kwh: float = 10) -> DataFrame:
    """Per site and month: import and export, and what is left of them with a battery of ``capacity_kwh``.

    The battery starts empty, loses nothing, has no power limit and keeps its
    charge over gaps.  Readings that miss a counter are left out, and a counter
    that falls counts as unchanged.
    """
    capacity = round(capacity_kwh * WH)
    wh = lambda a, b: ((F.col(a) + F.col(b)) * WH).cast("long")
    rows = meter.dropna(subset=METER_COUNTERS).select("site_id", "sample", wh("kwh_in_1", "kwh_in_2").alias("i"), wh("kwh_out_1", "kwh_out_2").alias("e"))
    days = rows.groupBy("site_id", F.to_date("sample").alias("day")).agg(F.array_sort(F.collect_list(F.struct("sample", "i", "e"))).alias("r"))
    last = days.select("site_id", "day", F.element_at("r", -1).alias("last"))
    before = last.select("site_id", "day", F.lag("last").over(Window.partitionBy("site_id").orderBy("day")).alias("before"))
    days = days.join(before, ["site_id", "day"])
    readings = F.concat(F.array_compact(F.array("before")), "r")
    rise = lambda a, b: F.greatest(b - a, F.lit(0).cast("long"))
    days = days.withColumn("r", readings).filter(F.size("r") > 1)
    steps = F.zip_with(F.expr("slice(r, 1, size(r) - 1)"), F.expr("slice(r, 2, size(r) - 1)"), lambda a, b: F.struct(rise(a["i"], b["i"]).alias("i"), rise(a["e"], b["e"]).alias("e")))
    days = days.select("site_id", F.trunc("day", "month").alias("month"), "day", steps.alias("steps"))

    both = lambda so_far, step: _after(_after(so_far, _effect(step["e"], capacity)), _effect(-step["i"], capacity))
    effects = days.select("site_id", "month", "day", F.aggregate("steps", _effect(F.lit(0), capacity), both).alias("effect"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("day", "effect"))), lambda d: d["effect"])
    months = effects.groupBy("site_id", "month").agg(F.aggregate(ordered, _effect(F.lit(0), capacity), _after).alias("effect"))
    month_starts = _starts(months, ["site_id"], "month", F.lit(0)).withColumnRenamed("start", "_at")
    day_starts = _starts(effects.join(month_starts, ["site_id", "month"]), ["site_id", "month"], "day", F.col("_at"))

    def replay(state: Column, step: Column) -> Column:
        room, full = F.lit(capacity) - state["charge"], state["charge"] + F.least(step["e"], F.lit(capacity) - state["charge"])
        return F.struct(
            (full - F.least(full, step["i"])).alias("charge"),
            (state["i"] + step["i"] - F.least(full, step["i"])).alias("i"),
            (state["e"] + step["e"] - F.least(step["e"], room)).alias("e"),
        )

    zero = F.lit(0).cast("long")
    left = F.aggregate("steps", F.struct(F.col("start").alias("charge"), zero.alias("i"), zero.alias("e")), replay)
    total = lambda name: F.aggregate("steps", zero, lambda sum_, step: sum_ + step[name])
    replayed = days.join(day_starts, ["site_id", "month", "day"]).select("site_id", "month", total("i").alias("i"), total("e").alias("e"), left.alias("left"))
    kwh = lambda c, name: (F.sum(c).cast("decimal(20,0)") / WH).cast("decimal(18,3)").alias(name)
    return (
        replayed.groupBy("site_id", F.year("month").alias("year"), F.month("month").alias("month"))
        .agg(kwh("i", "kwh_in"), kwh("e", "kwh_out"), kwh("left.i", "battery_in"), kwh("left.e", "battery_out"))
    )
