"""Corrections of daily uploads equal a full recomputation of all forms."""

from __future__ import annotations

from compare import assert_same, spark_rows
from sunledger import catalog
from sunledger.plans import corrections, export, ingest
from sunledger.plans.reports import daily_output
from sunledger.sources import tables


def test_corrections_equal_comparing_all_days(spark, folder_small, tmp_out):
    m, i, c, f = (tables.read_table(spark, folder_small, t) for t in ("meter", "inverter", "chunks", "frames"))
    late = m.filter("day(sample) % 9 = 4 or (day(sample) = 17 and hour(sample) > 20)")  # as if these had not been stored yet
    stored = m.join(late, ["site_id", "sample"], "left_anti").select(*m.columns)
    new_m = ingest.meter_rows_to_append(c, stored).unionByName(late).dropDuplicates(["site_id", "sample"])
    new_i = ingest.inverter_rows_to_append(f, i)
    forms = lambda a, b: {(r.site_id, r.day): r.body for r in export.daily_forms(daily_output(a, b)).collect()}
    old, new = forms(stored, i), forms(stored.unionByName(new_m), i.unionByName(new_i))
    want = [(*k, old.get(k), body) for k, body in new.items() if old.get(k) != body]
    assert any(w[2] is None for w in want) and any(w[2] for w in want)
    assert_same(spark_rows(corrections.output_corrections(stored, i, new_m, new_i)), want, "corrections")
    assert corrections.output_corrections(stored, i, new_m.limit(0), new_i.limit(0)).count() == 0

    for _ in range(2):
        changed = corrections.run_output_corrections(spark, m, i, c, f, f"{tmp_out}/outbox")
        queued = spark.read.parquet(f"{tmp_out}/outbox").filter("kind = 'output'")
        assert sorted(r.body for r in queued.collect()) == sorted(r.new_body for r in changed.collect())
    assert spark_rows(catalog.late_output_corrections(spark, folder_small)) != []
