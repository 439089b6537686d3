"""Fixed schemas of the stored and captured telemetry tables.

Every table is read with one of these schemas, never with inference, so a
decimal keeps its scale and a wall-clock time stays ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()


def dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


# Lifetime meter counters, in kWh.
METER_COUNTERS = ["kwh_in_1", "kwh_in_2", "kwh_out_1", "kwh_out_2"]

METER_MEASURES: list[tuple[str, T.DataType]] = [
    ("kwh_in_1", dec(9, 3)),
    ("kwh_in_2", dec(9, 3)),
    ("kwh_out_1", dec(9, 3)),
    ("kwh_out_2", dec(9, 3)),
    ("power_in", dec(5, 3)),
    ("power_out", dec(5, 3)),
    ("current_l1", T.ShortType()),
    ("current_l2", T.ShortType()),
    ("current_l3", T.ShortType()),
    ("power_in_l1", dec(5, 3)),
    ("power_in_l2", dec(5, 3)),
    ("power_in_l3", dec(5, 3)),
    ("power_out_l1", dec(5, 3)),
    ("power_out_l2", dec(5, 3)),
    ("power_out_l3", dec(5, 3)),
    ("voltage_l1", dec(6, 3)),
    ("voltage_l2", dec(6, 3)),
    ("voltage_l3", dec(6, 3)),
]

INVERTER_MEASURES: list[tuple[str, T.DataType]] = [
    ("current_dc_1", dec(5, 1)),
    ("current_dc_2", dec(5, 1)),
    ("voltage_dc_1", dec(5, 1)),
    ("voltage_dc_2", dec(5, 1)),
    ("power_dc_1", T.IntegerType()),
    ("power_dc_2", T.IntegerType()),
    ("current_ac_1", dec(5, 1)),
    ("current_ac_2", dec(5, 1)),
    ("current_ac_3", dec(5, 1)),
    ("voltage_ac_1", dec(5, 1)),
    ("voltage_ac_2", dec(5, 1)),
    ("voltage_ac_3", dec(5, 1)),
    ("power_ac", T.IntegerType()),
    ("yield_today", dec(5, 1)),
    ("yield_total", dec(9, 1)),
    ("net_frequency_1", dec(5, 2)),
    ("net_frequency_2", dec(5, 2)),
    ("net_frequency_3", dec(5, 2)),
    ("temperature", dec(6, 2)),
]

_KEY = [
    T.StructField("site_id", T.LongType(), False),
    T.StructField("sample", NTZ, False),
]

METER = T.StructType(_KEY + [T.StructField(n, t, True) for n, t in METER_MEASURES])
INVERTER = T.StructType(_KEY + [T.StructField(n, t, True) for n, t in INVERTER_MEASURES])

SITES = T.StructType(
    [
        T.StructField("site_id", T.LongType(), False),
        T.StructField("capacity_kwp", dec(8, 3), True),
    ]
)

FRAMES = T.StructType(
    [
        T.StructField("site_id", T.LongType(), False),
        T.StructField("poll_id", T.LongType(), False),
        T.StructField("attempt", T.IntegerType(), False),
        T.StructField("received_at", NTZ, False),
        T.StructField("frame", T.BinaryType(), False),
    ]
)

CHUNKS = T.StructType(
    [
        T.StructField("site_id", T.LongType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("text", T.StringType(), False),
    ]
)

TABLES: dict[str, T.StructType] = {
    "meter": METER,
    "inverter": INVERTER,
    "sites": SITES,
    "frames": FRAMES,
    "chunks": CHUNKS,
}

METER_COLUMNS = [f.name for f in METER.fields]
INVERTER_COLUMNS = [f.name for f in INVERTER.fields]
