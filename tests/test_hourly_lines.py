"""Status lines of all hours in one pass equal a run for each hour."""

from __future__ import annotations

import datetime as dt

from compare import assert_same, spark_rows
from pyspark.sql import functions as F
from sunledger.operators import align
from sunledger.plans import export
from sunledger.sources import schemas, tables


def test_hours_in_one_pass_equal_hourly_runs(spark, folder_small):
    m, i = (tables.read_table(spark, folder_small, t) for t in ("meter", "inverter"))
    # Made-up inverter readings on both sides of each meter reading, so that slots on full hours begin before the hour.
    i = m.select("site_id", F.explode(F.expr("array(sample - interval 90 second, sample + interval 60 second)")).alias("sample")).distinct()
    i = i.select("site_id", "sample", *[F.minute("sample").cast(f.dataType).alias(f.name) for f in schemas.INVERTER.fields[2:]])
    whole = {(r.site_id, r.grid_sample): r.line for r in export.status_lines(align.status_report(m, i)).collect()}
    rows = export.hourly_status_lines(m, i).cache()
    cut = rows.filter("not same").groupBy("range_start").count().orderBy(F.desc("count"), "range_start").limit(3).collect()
    hours = [r.range_start for r in cut]
    for hour in hours:
        lines = export.status_lines(align.status_report(m, i, hour, hour + dt.timedelta(hours=1))).collect()
        want = [(r.site_id, hour, r.grid_sample, r.line, whole.get((r.site_id, r.grid_sample)) == r.line) for r in lines]
        here = rows.filter(F.col("range_start") == F.lit(str(hour)).cast("timestamp_ntz"))
        assert_same(spark_rows(here.select("site_id", "range_start", "grid_sample", "line", "same")), want, str(hour))
    assert cut and rows.filter("same").count() > 0
    rows.unpersist()
