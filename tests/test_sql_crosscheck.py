"""Each job over the whole tables equals its independently written SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same, duck_rows, spark_rows
from conftest import duck
from sunledger import catalog
from sunledger.operators import align, counters, hourly, inverter, quality, spells, telegrams, timegrid, yields
from sunledger.plans import reports, usage

CASES = {
    "filter_range": timegrid.FILTER_RANGE_SQL,
    "day_spine": timegrid.DAY_SPINE_SQL,
    "snap_first": timegrid.SNAP_FIRST_SQL,
    "snap_on_grid": timegrid.SNAP_ON_GRID_SQL,
    "with_period": timegrid.WITH_PERIOD_SQL,
    "daily_floor": counters.DAILY_FLOOR_SQL,
    "rebase_daily_yield": counters.REBASE_DAILY_YIELD_SQL,
    "zero_stale_prefix": counters.ZERO_STALE_PREFIX_SQL,
    "counter_deltas": counters.COUNTER_DELTAS_SQL,
    "prior_day_baseline": counters.PRIOR_DAY_BASELINE_SQL,
    "daily_generation": counters.DAILY_GENERATION_SQL,
    "period_generation": counters.PERIOD_GENERATION_SQL,
    "period_yield": counters.PERIOD_YIELD_SQL,
    "signed_temperature": inverter.SIGNED_TEMPERATURE_SQL,
    "meter_today": counters.METER_TODAY_SQL,
    "generation_today": counters.GENERATION_TODAY_SQL,
    "daily_yield_repairs": counters.DAILY_YIELD_REPAIRS_SQL,
    "usage_report": usage.USAGE_REPORT_SQL,
    "usage_ratios": usage.USAGE_RATIOS_SQL,
    "usage_totals": usage.USAGE_TOTALS_SQL,
    "validate_frames": inverter.VALIDATE_FRAMES_SQL,
    "decode_frames": inverter.DECODE_FRAMES_SQL,
    "screen_readings": inverter.SCREEN_READINGS_SQL,
    "first_valid_attempt": inverter.FIRST_VALID_ATTEMPT_SQL,
    "reset_waiting_yield": inverter.RESET_WAITING_YIELD_SQL,
    "dc_power": inverter.DC_POWER_SQL,
    "mask_absent_phases": inverter.MASK_ABSENT_PHASES_SQL,
    "conform_inverter": inverter.CONFORM_INVERTER_SQL,
    "frame_reject_summary": inverter.FRAME_REJECT_SUMMARY_SQL,
    "device_clock_drift": inverter.DEVICE_CLOCK_DRIFT_SQL,
    "poll_success_daily": inverter.POLL_SUCCESS_DAILY_SQL,
    "meter_gap_days": quality.METER_GAP_DAYS_SQL,
    "counter_regressions": quality.COUNTER_REGRESSIONS_SQL,
    "peak_power_days": quality.PEAK_POWER_DAYS_SQL,
    "specific_yield_ranking": quality.SPECIFIC_YIELD_RANKING_SQL,
    "align_streams": align.ALIGN_STREAMS_SQL,
    "since_midnight": align.SINCE_MIDNIGHT_SQL,
    "fill_yield": align.FILL_YIELD_SQL,
    "status_report": align.STATUS_REPORT_SQL,
    "interval_consumption": align.INTERVAL_CONSUMPTION_SQL,
    "adjacent_period": align.ADJACENT_PERIOD_SQL,
    "daily_output": reports.DAILY_OUTPUT_SQL,
    "year_over_year": reports.YEAR_OVER_YEAR_SQL,
    "energy_snapshot": reports.ENERGY_SNAPSHOT_SQL,
    "sensor_states": reports.SENSOR_STATES_SQL,
    "assemble_telegrams": telegrams.ASSEMBLE_TELEGRAMS_SQL,
    "extract_obis": telegrams.EXTRACT_OBIS_SQL,
    "pivot_meter": telegrams.PIVOT_METER_SQL,
    "unmapped_codes": telegrams.UNMAPPED_CODES_SQL,
    "telegram_quality": telegrams.TELEGRAM_QUALITY_SQL,
    "inverter_capture_ingest": inverter.INVERTER_CAPTURE_INGEST_SQL,
    "inverter_gap_days": quality.INVERTER_GAP_DAYS_SQL,
    "meter_capture_conflicts": telegrams.METER_CAPTURE_CONFLICTS_SQL,
    "ingest_conflicts": inverter.INGEST_CONFLICTS_SQL,
    "append_new": inverter.APPEND_NEW_SQL,
    "meter_capture_ingest": telegrams.METER_CAPTURE_INGEST_SQL,
    "fleet_daily_energy": reports.FLEET_DAILY_ENERGY_SQL,
    "daily_forms": reports.DAILY_FORMS_SQL,
    "daily_output_upload": reports.DAILY_OUTPUT_UPLOAD_SQL,
    "sensor_refresh": reports.SENSOR_REFRESH_SQL,
    "usage_summary": usage.USAGE_SUMMARY_SQL,
    "yield_vs_fleet": quality.YIELD_VS_FLEET_SQL,
    "gap_day_generation": yields.GAP_DAY_GENERATION_SQL,
    "yield_breaks": yields.YIELD_BREAKS_SQL,
    "hourly_energy": hourly.HOURLY_ENERGY_SQL,
    "inverter_status_spells": spells.INVERTER_STATUS_SPELLS_SQL,
    "site_health_daily": quality.SITE_HEALTH_DAILY_SQL,
    "typical_day": reports.TYPICAL_DAY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["folder_small", "folder_odd"])
def test_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(catalog, name)(spark, folder)
    con = duck(folder)
    assert_same(spark_rows(df), duck_rows(con, CASES[name], df.columns), name)
