"""Validate, decode, screen and conform captured inverter datagrams.

Every poll attempt gets exactly one outcome: the first failed frame check
(``length``, ``header``, ``crc``), else the first failed plausibility rule
(``clock``, ``status``, ``yield_today``, ``yield_total``), else ``accepted``.

Repeated capture rows are removed once, after hash-partitioning the checked
attempts by ``poll_id``; that one shuffle also serves every later per-poll
step, so choosing a poll's first good attempt needs no further exchange.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions import frames as fx

# Register layout of a reply frame: (field, 0-based offset, bytes, scale).
# Registers are unsigned big-endian.
REGISTERS: list[tuple[str, int, int, str]] = [
    ("voltage_dc_1", 11, 2, "0.1"),
    ("current_dc_1", 13, 2, "0.1"),
    ("voltage_dc_2", 15, 2, "0.1"),
    ("current_dc_2", 17, 2, "0.1"),
    ("voltage_dc_3", 19, 2, "0.1"),
    ("current_dc_3", 21, 2, "0.1"),
    ("voltage_dc_4", 23, 2, "0.1"),
    ("current_dc_4", 25, 2, "0.1"),
    ("voltage_ac_1", 41, 2, "0.1"),
    ("voltage_ac_2", 43, 2, "0.1"),
    ("voltage_ac_3", 45, 2, "0.1"),
    ("current_ac_1", 47, 2, "0.1"),
    ("current_ac_2", 49, 2, "0.1"),
    ("current_ac_3", 51, 2, "0.1"),
    ("frequency_ac_1", 53, 2, "0.01"),
    ("frequency_ac_2", 55, 2, "0.01"),
    ("frequency_ac_3", 57, 2, "0.01"),
    ("power_ac", 61, 2, "1"),
    ("status_code", 63, 2, "1"),
    ("temperature", 87, 2, "0.1"),
    ("yield_today", 93, 2, "0.1"),
    ("yield_total", 95, 4, "0.1"),
    ("working_hours", 101, 2, "1"),
]

# Device clock: bytes 5-10 hold year - 2000, month, day, hour, minute, second.
CLOCK_OFFSET = 5

# Status register values and their names.
STATUS_NAMES = {0: "WAITING", 1: "NORMAL", 2: "ERROR", 3: "CHECKING"}

# Plausibility limits of the daily and lifetime yield, in kWh.
MAX_YIELD_TODAY = Decimal("6500.0")
MAX_YIELD_TOTAL = Decimal("4000000.0")

# A string or phase voltage at or above these values means "not connected".
ABSENT_DC_VOLTS = Decimal("6553")
ABSENT_AC_VOLTS = Decimal("6553.5")

_TYPES = {"0.1": "decimal(5,1)", "0.01": "decimal(5,2)", "1": "int"}

ATTEMPT_KEY = ["site_id", "poll_id", "attempt", "received_at"]


def _decoded(hx: Column, name: str, offset: int, nbytes: int, scale: str) -> Column:
    raw = fx.register(hx, offset, nbytes)
    if scale == "1":
        return raw.cast("int")
    typ = "decimal(10,1)" if name == "yield_total" else _TYPES[scale]
    return (raw.cast("decimal(12,0)") * F.lit(Decimal(scale))).cast(typ)


def _device_time(hx: Column) -> Column:
    b = [fx.byte_at(hx, CLOCK_OFFSET + i) for i in range(6)]
    # second 60 would roll over into the next minute
    return F.when(b[5] < 60, F.try_make_timestamp_ntz(b[0] + 2000, b[1], b[2], b[3], b[4], b[5]))


def _status_name(code: Column) -> Column:
    expr = None
    for k, v in STATUS_NAMES.items():
        expr = (F.when(code == k, v) if expr is None else expr.when(code == k, v))
    return expr


def _reject_reason(frame: Column, arr: Column) -> Column:
    """First failed frame check: ``length``, ``header`` or ``crc``; NULL for a good frame."""
    return (
        F.when(F.length(frame) != fx.FRAME_LENGTH, "length")
        .when(~fx.has_header(arr), "header")
        .when(fx.crc16_of(arr) != fx.trailer_crc(arr), "crc")
    )


def checked_attempts(frames: DataFrame) -> DataFrame:
    """Every distinct attempt with its frame check, decoded values and outcome.

    Frames are shuffled by ``poll_id`` first, so decoding runs spread over
    the post-shuffle tasks, and all of it is computed before the
    de-duplicating aggregate (which needs no further exchange), so later
    filters on the outcome read plain aggregate outputs instead of re-running
    the decoder.  The byte array is
    its own projection, referenced by every field, so it is built once per
    frame.  Decoding and screening sit in CASE branches: a frame that fails
    a check is not decoded, and the CRC runs only for frames of the right
    length and header.
    """
    # An explicit partition count: adaptive execution would otherwise merge
    # small shuffle partitions and run the CPU-bound decoding in few tasks.
    parts = int(frames.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_poll = frames.select(*ATTEMPT_KEY, "frame").repartition(parts, "poll_id")
    split = by_poll.select(*ATTEMPT_KEY, "frame", fx.frame_bytes(F.col("frame")).alias("_bytes"))
    checked = split.select(
        *ATTEMPT_KEY, "_bytes", _reject_reason(F.col("frame"), F.col("_bytes")).alias("reject_reason")
    )
    hx = F.col("_bytes")
    valid = F.col("reject_reason").isNull()
    decoded = [F.when(valid, _decoded(hx, *r)).alias(r[0]) for r in REGISTERS]
    a = checked.select(
        *ATTEMPT_KEY,
        "reject_reason",
        F.when(valid, _device_time(hx)).alias("device_time"),
        *decoded,
    ).withColumn("status", _status_name(F.col("status_code")))
    quarantine = (
        F.when(F.col("device_time").isNull(), "clock")
        .when(~F.col("status_code").between(0, 3), "status")
        .when(F.col("yield_today") > F.lit(MAX_YIELD_TODAY), "yield_today")
        .when(F.col("yield_total") > F.lit(MAX_YIELD_TOTAL), "yield_total")
    )
    a = a.withColumn("quarantine_reason", F.when(valid, quarantine))
    a = a.withColumn("outcome", F.coalesce("reject_reason", "quarantine_reason", F.lit("accepted")))
    return a.dropDuplicates(["poll_id", "attempt"])


DECODE_COLUMNS = [
    "site_id", "poll_id", "attempt", "received_at", "device_time", "status_code", "status",
    "voltage_dc_1", "current_dc_1", "voltage_dc_2", "current_dc_2", "voltage_dc_3", "current_dc_3",
    "voltage_dc_4", "current_dc_4", "voltage_ac_1", "voltage_ac_2", "voltage_ac_3",
    "current_ac_1", "current_ac_2", "current_ac_3", "frequency_ac_1", "frequency_ac_2", "frequency_ac_3",
    "power_ac", "temperature", "yield_today", "yield_total", "working_hours",
]


def validate_frames(frames: DataFrame) -> DataFrame:
    """Per distinct attempt, the first failed frame check, or NULL."""
    return checked_attempts(frames).select(*ATTEMPT_KEY, "reject_reason")


def decode_frames(frames: DataFrame, signed: bool = False) -> DataFrame:
    """Named, scaled register values, status name and device clock of every valid frame.

    Temperatures are read as unsigned, as they are stored, unless ``signed`` is set.
    """
    out = checked_attempts(frames).filter(F.col("reject_reason").isNull()).select(*DECODE_COLUMNS)
    return out.withColumn("temperature", _signed_tenths("temperature").cast(out.schema["temperature"].dataType)) if signed else out


def _signed_tenths(c: str) -> Column:
    """A 16-bit register of tenths that was read as unsigned, read as signed."""
    return F.when(F.col(c) >= F.lit("3276.8").cast("decimal(6,2)"), F.col(c) - F.lit("6553.6").cast("decimal(6,2)")).otherwise(F.col(c))


def signed_temperature(readings: DataFrame) -> DataFrame:
    """Stored readings' temperatures as signed values, so that frost shows as such, beside the stored ones."""
    return readings.select(
        "site_id", "sample", _signed_tenths("temperature").cast("decimal(6,2)").alias("temperature"), F.col("temperature").alias("temperature_stored")
    )


SIGNED_TEMPERATURE_SQL = """
SELECT site_id, sample,
       CAST(CASE WHEN temperature >= 3276.8 THEN temperature - 6553.6 ELSE temperature END AS DECIMAL(6,2)) AS temperature,
       temperature AS temperature_stored
FROM inverter
"""


def screen_readings(frames: DataFrame) -> DataFrame:
    """Per decoded reading, the first failed plausibility rule, or NULL when accepted."""
    return (
        checked_attempts(frames)
        .filter(F.col("reject_reason").isNull())
        .select(*ATTEMPT_KEY, "quarantine_reason")
    )


def accepted_readings(frames: DataFrame) -> DataFrame:
    """Decoded readings that passed every check."""
    return checked_attempts(frames).filter(F.col("outcome") == "accepted").select(*DECODE_COLUMNS)


def first_valid_attempt(frames: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Per poll: attempts made, the first good attempt and whether the poll failed."""
    return poll_outcomes(checked_attempts(frames), max_attempts)


def poll_outcomes(a: DataFrame, max_attempts: int = 3) -> DataFrame:
    """``first_valid_attempt`` of attempts that are checked already."""
    within = F.col("attempt") <= max_attempts
    out = a.groupBy("poll_id").agg(
        F.min("site_id").alias("site_id"),
        F.count(F.when(within, True)).cast("int").alias("attempts"),
        F.min(F.when(within & (F.col("outcome") == "accepted"), F.col("attempt"))).alias("chosen_attempt"),
    )
    return out.select("site_id", "poll_id", "attempts", "chosen_attempt", F.col("chosen_attempt").isNull().alias("failed"))


def reset_waiting_yield(accepted: DataFrame) -> DataFrame:
    """``yield_today = 0`` while the device reports WAITING (it may still show yesterday's value)."""
    return accepted.select(
        *ATTEMPT_KEY,
        "status",
        F.when(F.col("status") == "WAITING", F.lit(0).cast("decimal(5,1)")).otherwise(F.col("yield_today")).alias("yield_today"),
    )


def dc_power(accepted: DataFrame) -> DataFrame:
    """DC watts per panel string, volts times amps, NULL where the string is absent."""
    cols = [
        F.when(F.col(f"voltage_dc_{i}") < F.lit(ABSENT_DC_VOLTS), F.col(f"voltage_dc_{i}") * F.col(f"current_dc_{i}"))
        .cast("decimal(11,2)")
        .alias(f"power_dc_{i}")
        for i in range(1, 5)
    ]
    return accepted.select(*ATTEMPT_KEY, *cols)


def _masked_ac(i: int) -> list[Column]:
    if i == 1:
        return [F.col(f"voltage_ac_1"), F.col("current_ac_1"), F.col("frequency_ac_1")]
    absent = F.col(f"voltage_ac_{i}") == F.lit(ABSENT_AC_VOLTS)
    return [
        F.when(absent, F.lit(0).cast("decimal(5,1)")).otherwise(F.col(f"voltage_ac_{i}")),
        F.when(absent, F.lit(0).cast("decimal(5,1)")).otherwise(F.col(f"current_ac_{i}")),
        F.when(absent, F.lit(0).cast("decimal(5,2)")).otherwise(F.col(f"frequency_ac_{i}")),
    ]


def mask_absent_phases(accepted: DataFrame) -> DataFrame:
    """Zero volts, amps and hertz of phases 2 and 3 when they read 6553.5 V (not connected)."""
    m = {i: _masked_ac(i) for i in (1, 2, 3)}
    return accepted.select(
        *ATTEMPT_KEY,
        *[m[i][0].alias(f"voltage_ac_{i}") for i in (1, 2, 3)],
        *[m[i][1].alias(f"current_ac_{i}") for i in (1, 2, 3)],
        *[m[i][2].alias(f"frequency_ac_{i}") for i in (1, 2, 3)],
    )


def conform_inverter(accepted: DataFrame) -> DataFrame:
    """Shape accepted readings into the stored inverter columns.

    Strings 1-2 that read as absent become 0; DC power is volts times amps
    rounded half away from zero; strings 3-4, the device clock, status and
    working hours are not stored.  ``sample`` is the receive time.
    """
    dc = []
    for i in (1, 2):
        present = F.col(f"voltage_dc_{i}") < F.lit(ABSENT_DC_VOLTS)
        zero1 = F.lit(0).cast("decimal(5,1)")
        dc.append((
            F.when(present, F.col(f"current_dc_{i}")).otherwise(zero1).alias(f"current_dc_{i}"),
            F.when(present, F.col(f"voltage_dc_{i}")).otherwise(zero1).alias(f"voltage_dc_{i}"),
            F.when(present, F.round(F.col(f"voltage_dc_{i}") * F.col(f"current_dc_{i}"), 0).cast("int"))
            .otherwise(F.lit(0))
            .alias(f"power_dc_{i}"),
        ))
    m = {i: _masked_ac(i) for i in (1, 2, 3)}
    return accepted.select(
        "poll_id",
        "attempt",
        "site_id",
        F.col("received_at").alias("sample"),
        dc[0][0], dc[1][0], dc[0][1], dc[1][1], dc[0][2], dc[1][2],
        *[m[i][1].alias(f"current_ac_{i}") for i in (1, 2, 3)],
        *[m[i][0].alias(f"voltage_ac_{i}") for i in (1, 2, 3)],
        "power_ac",
        "yield_today",
        F.col("yield_total").cast("decimal(9,1)").alias("yield_total"),
        *[m[i][2].alias(f"net_frequency_{i}") for i in (1, 2, 3)],
        F.col("temperature").cast("decimal(6,2)").alias("temperature"),
    )


def capture_candidates(frames: DataFrame) -> DataFrame:
    """One conformed reading per poll: its lowest good attempt.

    The checked attempts are already partitioned by ``poll_id``, so picking
    each poll's first good attempt aggregates without another shuffle.
    """
    return chosen_readings(checked_attempts(frames))


def chosen_readings(checked: DataFrame) -> DataFrame:
    """``capture_candidates`` of attempts that are checked already."""
    good = checked.filter(F.col("outcome") == "accepted")
    first = good.groupBy("poll_id").agg(F.min_by(F.struct(*DECODE_COLUMNS), F.col("attempt")).alias("r"))
    return conform_inverter(first.select("r.*"))


def _attempts_sql() -> str:
    """DuckDB statement of every distinct attempt with its checks and decoded values."""
    table = "[" + ",".join(str(v) for v in fx.crc16_table()) + "]"

    def reg(off, n, scale, typ):
        raw = " + ".join(f"CAST(bytes[{off + i + 1}] AS BIGINT) * {256 ** (n - 1 - i)}" for i in range(n))
        if scale == "1":
            return f"CAST({raw} AS INTEGER)"
        return f"CAST(({raw}) * {scale} AS {typ})"

    fields = []
    for name, off, n, scale in REGISTERS:
        typ = "DECIMAL(10,1)" if name == "yield_total" else {"0.1": "DECIMAL(5,1)", "0.01": "DECIMAL(5,2)", "1": "INTEGER"}[scale]
        fields.append(f"CASE WHEN reject_reason IS NULL THEN {reg(off, n, scale, typ)} END AS {name}")
    clock = ("try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', bytes[6] + 2000, bytes[7], bytes[8], bytes[9], "
             "bytes[10], bytes[11]), '%Y-%m-%d %H:%M:%S')")
    return f"""
f AS (SELECT DISTINCT ON (poll_id, attempt) site_id, poll_id, attempt, received_at, frame FROM frames),
b AS (SELECT *, list_transform(range(0, octet_length(frame)),
                               lambda k: ('0x' || substr(hex(frame), 2 * k + 1, 2))::INTEGER) AS bytes FROM f),
c AS (SELECT *, CASE WHEN octet_length(frame) <> 153 THEN 'length'
                     WHEN bytes[1] <> 170 OR bytes[2] <> 85 THEN 'header'
                     WHEN list_reduce(bytes[3:151], lambda c, x: xor(c >> 8, {table}[(xor(c, x) & 255) + 1]), 65535)
                          <> bytes[152] + 256 * bytes[153] THEN 'crc' END AS reject_reason
      FROM b),
d AS (SELECT site_id, poll_id, attempt, received_at, reject_reason,
             CASE WHEN reject_reason IS NULL THEN {clock} END AS device_time,
             {", ".join(fields)}
      FROM c),
attempts AS (
  SELECT *, CASE status_code WHEN 0 THEN 'WAITING' WHEN 1 THEN 'NORMAL' WHEN 2 THEN 'ERROR' WHEN 3 THEN 'CHECKING' END AS status,
         CASE WHEN reject_reason IS NULL THEN
              CASE WHEN device_time IS NULL THEN 'clock' WHEN status_code NOT BETWEEN 0 AND 3 THEN 'status'
                   WHEN yield_today > 6500.0 THEN 'yield_today' WHEN yield_total > 4000000.0 THEN 'yield_total' END
         END AS quarantine_reason
  FROM d),
outcomes AS (SELECT *, coalesce(reject_reason, quarantine_reason, 'accepted') AS outcome FROM attempts)"""


ATTEMPTS_CTE = _attempts_sql()

VALIDATE_FRAMES_SQL = f"WITH {ATTEMPTS_CTE}\nSELECT site_id, poll_id, attempt, received_at, reject_reason FROM outcomes"

DECODE_FRAMES_SQL = f"WITH {ATTEMPTS_CTE}\nSELECT {', '.join(DECODE_COLUMNS)} FROM outcomes WHERE reject_reason IS NULL"

SCREEN_READINGS_SQL = (
    f"WITH {ATTEMPTS_CTE}\nSELECT site_id, poll_id, attempt, received_at, quarantine_reason FROM outcomes WHERE reject_reason IS NULL"
)

FIRST_VALID_ATTEMPT_SQL = f"""WITH {ATTEMPTS_CTE}
SELECT min(site_id) AS site_id, poll_id, CAST(count(*) FILTER (WHERE attempt <= 3) AS INTEGER) AS attempts,
       min(attempt) FILTER (WHERE attempt <= 3 AND outcome = 'accepted') AS chosen_attempt,
       min(attempt) FILTER (WHERE attempt <= 3 AND outcome = 'accepted') IS NULL AS failed
FROM outcomes GROUP BY poll_id"""

_ACCEPTED = f"WITH {ATTEMPTS_CTE}, acc AS (SELECT * FROM outcomes WHERE outcome = 'accepted')\n"

RESET_WAITING_YIELD_SQL = _ACCEPTED + """SELECT site_id, poll_id, attempt, received_at, status,
       CASE WHEN status = 'WAITING' THEN 0.0 ELSE yield_today END AS yield_today FROM acc"""

DC_POWER_SQL = _ACCEPTED + "SELECT site_id, poll_id, attempt, received_at, " + ", ".join(
    f"CASE WHEN voltage_dc_{i} < 6553 THEN voltage_dc_{i} * current_dc_{i} END AS power_dc_{i}" for i in range(1, 5)
) + " FROM acc"

_MASK = {
    i: (f"CASE WHEN voltage_ac_{i} = 6553.5 THEN 0 ELSE voltage_ac_{i} END",
        f"CASE WHEN voltage_ac_{i} = 6553.5 THEN 0 ELSE current_ac_{i} END",
        f"CASE WHEN voltage_ac_{i} = 6553.5 THEN 0 ELSE frequency_ac_{i} END")
    for i in (2, 3)
}
_MASK[1] = ("voltage_ac_1", "current_ac_1", "frequency_ac_1")

MASK_ABSENT_PHASES_SQL = _ACCEPTED + "SELECT site_id, poll_id, attempt, received_at, " + ", ".join(
    [f"{_MASK[i][0]} AS voltage_ac_{i}" for i in (1, 2, 3)]
    + [f"{_MASK[i][1]} AS current_ac_{i}" for i in (1, 2, 3)]
    + [f"{_MASK[i][2]} AS frequency_ac_{i}" for i in (1, 2, 3)]
) + " FROM acc"

_CONFORM_SELECT = (
    "SELECT poll_id, attempt, site_id, received_at AS sample, "
    + ", ".join(
        [f"CASE WHEN voltage_dc_{i} < 6553 THEN current_dc_{i} ELSE 0 END AS current_dc_{i}" for i in (1, 2)]
        + [f"CASE WHEN voltage_dc_{i} < 6553 THEN voltage_dc_{i} ELSE 0 END AS voltage_dc_{i}" for i in (1, 2)]
        + [f"CASE WHEN voltage_dc_{i} < 6553 THEN CAST(round(voltage_dc_{i} * current_dc_{i}, 0) AS INTEGER) ELSE 0 END AS power_dc_{i}"
           for i in (1, 2)]
        + [f"{_MASK[i][1]} AS current_ac_{i}" for i in (1, 2, 3)]
        + [f"{_MASK[i][0]} AS voltage_ac_{i}" for i in (1, 2, 3)]
        + ["power_ac", "yield_today", "CAST(yield_total AS DECIMAL(9,1)) AS yield_total"]
        + [f"{_MASK[i][2]} AS net_frequency_{i}" for i in (1, 2, 3)]
        + ["CAST(temperature AS DECIMAL(6,2)) AS temperature"]
    )
)

CONFORM_INVERTER_SQL = _ACCEPTED + _CONFORM_SELECT + " FROM acc"

CANDIDATES_CTE = f"""{ATTEMPTS_CTE},
firsts AS (SELECT * FROM outcomes WHERE outcome = 'accepted'
           QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY attempt) = 1),
candidates AS ({_CONFORM_SELECT} FROM firsts)"""

_STORED = ("site_id, sample, current_dc_1, current_dc_2, voltage_dc_1, voltage_dc_2, power_dc_1, power_dc_2, "
           "current_ac_1, current_ac_2, current_ac_3, voltage_ac_1, voltage_ac_2, voltage_ac_3, power_ac, yield_today, "
           "yield_total, net_frequency_1, net_frequency_2, net_frequency_3, temperature")

INVERTER_CAPTURE_INGEST_SQL = f"""WITH {CANDIDATES_CTE},
keyed AS (SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY site_id, sample ORDER BY poll_id, attempt) = 1)
SELECT {_STORED} FROM keyed k
WHERE NOT EXISTS (SELECT 1 FROM inverter i WHERE i.site_id = k.site_id AND i.sample = k.sample)"""

FRAME_REJECT_SUMMARY_SQL = f"""WITH {ATTEMPTS_CTE}
SELECT site_id, outcome, count(*) AS attempts, count(DISTINCT poll_id) AS polls FROM outcomes GROUP BY 1, 2"""

DEVICE_CLOCK_DRIFT_SQL = f"""WITH {ATTEMPTS_CTE},
dr AS (SELECT site_id, CAST(epoch_us(device_time) - epoch_us(received_at) AS DOUBLE) / 1e6 AS d
       FROM outcomes WHERE outcome = 'accepted')
SELECT site_id, count(*) AS readings, median(d) AS median_drift_s, min(d) AS min_drift_s, max(d) AS max_drift_s
FROM dr GROUP BY site_id"""

POLL_SUCCESS_DAILY_SQL = f"""WITH {ATTEMPTS_CTE},
p AS (SELECT poll_id, min(site_id) AS site_id, CAST(min(received_at) AS DATE) AS day,
             min(attempt) FILTER (WHERE attempt <= 3 AND outcome = 'accepted') AS chosen
      FROM outcomes GROUP BY poll_id)
SELECT site_id, day, count(*) AS polls, count(*) FILTER (WHERE chosen IS NULL) AS failed,
       (count(*) - count(*) FILTER (WHERE chosen IS NULL)) / count(*) AS success_rate
FROM p GROUP BY 1, 2"""

_MEASURES = [c.strip() for c in _STORED.split(",")][2:]

INGEST_CONFLICTS_SQL = f"""WITH {CANDIDATES_CTE}
SELECT c.site_id, c.sample, c.poll_id,
       {" AND ".join(f"c.{m} IS NOT DISTINCT FROM i.{m}" for m in _MEASURES)} AS same
FROM candidates c JOIN inverter i ON i.site_id = c.site_id AND i.sample = c.sample"""

APPEND_NEW_SQL = INVERTER_CAPTURE_INGEST_SQL
