"""Meter telegrams from raw serial text.

A site's serial text arrives as numbered chunks that tear lines (and whole
telegrams) at arbitrary points.  The scan runs over blocks of chunks, never over lines:

1. neighbouring chunks are joined to blocks of text, the only shuffle of the text;
2. a block's effect on the reading is summed up in a few characters from either
   end and the number of header lines in it.  A window over these short summaries
   tells each block which header is open where it starts, also if a header line is
   torn by the border;
3. a block is cut at its headers.  Telegrams inside it are done; only the pieces at
   its two ends are joined with those of other blocks.

The text from a header to the next is a group: the telegram runs from the header
to the group's first trailer; a group without one was restarted by the next header
or is unfinished at the end of the text.  At most one telegram is ever gathered.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.sources.schemas import METER_MEASURES

DEFAULT_HEADER = "/ISK"
TRAILER_PATTERN = r"\n![A-Z0-9]{4}"
TRAILER_LENGTH = 6

BLOCK_CHUNKS = 64
LINE_REACH = 4096

# A data line: d-d:CODE(VALUE*UNIT) from the start of the line; later groups are ignored.
OBIS_PATTERN = r"^\d-\d:(\d+\.\d\.\d)\(([0-9.]*)\*?([^)]*)\)"

# The same in lines joined by LF.
OBIS_IN_TEXT = r"(?dm)^\d-\d:(\d+\.\d\.\d)\(([0-9.]*)\*?[^)\n]*\)"

# Meter register (OBIS) codes and the stored column each one fills.
CODE_COLUMNS = {
    "1.8.1": "kwh_in_1",
    "1.8.2": "kwh_in_2",
    "2.8.1": "kwh_out_1",
    "2.8.2": "kwh_out_2",
    "1.7.0": "power_in",
    "2.7.0": "power_out",
    "31.7.0": "current_l1",
    "51.7.0": "current_l2",
    "71.7.0": "current_l3",
    "21.7.0": "power_in_l1",
    "41.7.0": "power_in_l2",
    "61.7.0": "power_in_l3",
    "22.7.0": "power_out_l1",
    "42.7.0": "power_out_l2",
    "62.7.0": "power_out_l3",
    "32.7.0": "voltage_l1",
    "52.7.0": "voltage_l2",
    "72.7.0": "voltage_l3",
}
# The code holding the meter clock as YYMMDDhhmmss (plus a season letter).
TIME_CODE = "1.0.0"


def text_blocks(chunks: DataFrame, size: int = BLOCK_CHUNKS) -> DataFrame:
    """``site_id, block, text``: the joined text of the chunks whose ``seq`` fall in one range of ``size`` numbers."""
    parts = F.array_sort(F.collect_list(F.struct("seq", "text")))
    blocks = chunks.groupBy("site_id", F.expr(f"seq div {int(size)}").alias("block")).agg(parts.alias("_p"))
    return blocks.select("site_id", "block", F.array_join(F.transform("_p", lambda x: x["text"]), "").alias("text"))


def _count(text: Column, literal: str) -> Column:
    return F.regexp_count(text, F.lit(re.escape(literal)))


def _cut_at_headers(blocks: DataFrame, header: str) -> DataFrame:
    """Blocks with ``before`` (the last characters before them), ``groups_before`` and their ``parts`` between headers.

    ``parts[0]`` continues the group that is open where the block starts; each
    other part is what follows a header.
    """
    mark, reach = "\n" + header, max(len(header), TRAILER_LENGTH - 1)
    blocks = blocks.filter(F.col("text") != "")
    ends = blocks.select("site_id", "block", F.left("text", F.lit(len(header))).alias("head"), F.right("text", F.lit(reach)).alias("tail"), _count(F.col("text"), mark).alias("inside"))
    by_site = Window.partitionBy("site_id").orderBy("block")
    # A text starts like a line, and no block is empty, so this many blocks hold enough characters.
    earlier = F.array_join(F.collect_list("tail").over(by_site.rowsBetween(-reach, -1)), "")
    ends = ends.withColumn("before", F.right(F.concat(F.lit("\n"), earlier), F.lit(reach)))
    torn = _count(F.concat(F.right("before", F.lit(len(header))), "head"), mark)
    so_far = F.sum(F.col("inside") + torn).over(by_site.rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.select("site_id", "block", "before", F.coalesce(so_far, F.lit(0)).alias("groups_before"))
    edge = F.right("before", F.lit(len(header)))
    parts = F.split(F.concat(edge, "text"), re.escape(mark), -1)
    cut = blocks.join(ends, ["site_id", "block"]).withColumns({"parts": parts, "_skip": F.length(edge)})
    first = F.array(F.expr("substring(parts[0], _skip + 1)"))
    return cut.select("site_id", "block", "before", "groups_before", F.concat(first, F.expr("slice(parts, 2, size(parts))")).alias("parts"))


def _telegram(header: str, part: Column) -> Column:
    """The telegram's text in a group, from the header to its first trailer line; empty if there is none."""
    return F.regexp_extract(F.concat(F.lit(header), part), rf"(?s)^(.*?{TRAILER_PATTERN}[^\n]*)", 1)


def _groups(chunks: DataFrame, header: str, size: int) -> tuple[DataFrame, DataFrame]:
    """Header groups: the ``inner`` ones of each block in an array, and those that reach a block's end, one per row.

    Both hold telegram texts, empty for groups without a trailer.  A group's
    ``block`` is the one that it starts in, where ``n_inner`` groups come before it.
    """
    cut = _cut_at_headers(text_blocks(chunks, size), header)
    inner = F.transform(F.expr("slice(parts, 2, greatest(size(parts) - 2, 0))"), lambda part: _telegram(header, part))
    blocks = cut.select("site_id", "block", "groups_before", inner.alias("inner"))

    first, last, before = F.col("parts")[0], F.element_at("parts", -1), F.right("before", F.lit(TRAILER_LENGTH - 1))
    piece = lambda there, hdr, start, part, seen: F.when(
        there, F.struct(hdr.cast("long").alias("hdr"), F.lit(start).alias("start"), part.alias("part"), seen.rlike(TRAILER_PATTERN).alias("closes"))
    )
    ends = F.array(
        piece((F.col("groups_before") > 0) & (first != ""), F.col("groups_before"), False, first, F.concat(before, first)),
        piece(F.size("parts") > 1, F.col("groups_before") + F.size("parts") - 1, True, last, last),
    )
    pieces = cut.select("site_id", "block", F.explode(F.array_compact(ends)).alias("_e")).select("site_id", "block", "_e.*")

    # Text behind the line of the first trailer, or after a header that no trailer follows, is never gathered.
    group = Window.partitionBy("site_id", "hdr")
    pieces = pieces.withColumn("_closed", F.min(F.when(F.col("closes"), F.col("block"))).over(group))
    line_ends = F.when((F.col("block") > F.col("_closed")) & F.col("part").contains("\n"), F.col("block"))
    pieces = pieces.withColumn("_last", F.min(line_ends).over(group))
    pieces = pieces.filter(F.col("start") | (F.col("_closed").isNotNull() & F.coalesce(F.col("block") <= F.col("_last"), F.lit(True))))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "part"))), lambda x: x["part"]), "")
    edges = pieces.groupBy("site_id", "hdr").agg(F.min("block").alias("block"), _telegram(header, joined).alias("telegram"))
    return blocks, edges


def open_text(chunks: DataFrame, header: str = DEFAULT_HEADER) -> DataFrame:
    """``site_id`` and the ``text`` that a site's later chunks continue: all that still matters for its meter rows.

    That is the last line and, if a telegram is open, its header and the first line
    of each code that ``pivot_meter`` reads.  Noise in an open telegram is dropped
    block by block, so the text stays short however much of it arrives.  Of a line,
    the first 4,096 characters decide.
    """
    short = lambda line: F.left(line, F.lit(LINE_REACH))
    cut = _cut_at_headers(text_blocks(chunks), header)
    hdr = (F.col("groups_before") + F.size("parts") - 1).alias("hdr")
    pieces = cut.select("site_id", "block", hdr, F.split(F.element_at("parts", -1), "\n", -1).alias("lines"))
    newest = pieces.groupBy("site_id").agg(F.max("hdr").alias("hdr"))
    inside = F.filter(F.expr("slice(lines, 2, greatest(size(lines) - 2, 0))"), lambda line: line.rlike(f"{OBIS_PATTERN}|^{TRAILER_PATTERN[2:]}"))
    ends = F.when(F.size("lines") > 1, F.array(short(F.element_at("lines", -1)))).otherwise(F.array().cast("array<string>"))
    piece = F.array_join(F.concat(F.array(short(F.col("lines")[0])), inside, ends), "\n")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", piece.alias("part")))), lambda x: x["part"]), "")
    text = pieces.join(newest, ["site_id", "hdr"]).groupBy("site_id", "hdr").agg(joined.alias("text"))

    text = text.select("site_id", "hdr", F.split(F.concat(F.when(F.col("hdr") > 0, header).otherwise(""), "text"), "\n", -1).alias("lines"))
    last, later = short(F.element_at("lines", -1)), F.expr("slice(lines, 2, size(lines))")
    is_open = (F.col("hdr") > 0) & (F.size("lines") > 1) & ~F.exists(later, lambda line: line.rlike("^" + TRAILER_PATTERN[2:]))
    done = F.expr("slice(lines, 2, greatest(size(lines) - 2, 0))")
    coded = F.array(F.struct(done.alias("lines"), F.transform(done, lambda line: F.regexp_extract(line, OBIS_PATTERN, 1)).alias("codes")))
    wanted = F.array(*map(F.lit, [TIME_CODE, *CODE_COLUMNS]))
    firsts = F.transform(coded, lambda d: F.transform(wanted, lambda code: F.get(d["lines"], F.array_position(d["codes"], code).cast("int") - 1)))[0]
    kept = F.array_join(F.concat(F.array(short(F.col("lines")[0])), F.array_compact(firsts), F.array(last)), "\n")
    return text.select("site_id", F.when(is_open, kept).otherwise(last).alias("text")).filter("text != ''")


def _lines(telegram: Column) -> Column:
    """A telegram's lines, each without one trailing CR."""
    return F.transform(F.split(telegram, "\n", -1), lambda line: F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line))


def header_groups(chunks: DataFrame, header: str = DEFAULT_HEADER, size: int = BLOCK_CHUNKS) -> DataFrame:
    """One row per header line: its site, number, whether a trailer closed it, and its telegram's lines."""
    blocks, edges = _groups(chunks, header, size)
    inner = blocks.select("site_id", "groups_before", F.posexplode("inner").alias("pos", "telegram"))
    every = inner.select("site_id", (F.col("groups_before") + F.col("pos") + 1).alias("hdr"), "telegram").unionByName(edges.drop("block"))
    complete = F.col("telegram") != ""
    return every.select("site_id", "hdr", complete.alias("complete"), F.when(complete, _lines(F.col("telegram"))).alias("lines"))


def assemble_telegrams(chunks: DataFrame, header: str = DEFAULT_HEADER, size: int = BLOCK_CHUNKS) -> DataFrame:
    """Complete telegrams per site, numbered 1, 2, ... in text order, lines from header to trailer.

    ``size`` is the range of ``seq`` that is read as one block.
    """
    blocks, edges = _groups(chunks, header, size)
    inner = blocks.select("site_id", "block", F.filter("inner", lambda t: t != "").alias("inner"))
    edges = edges.filter("telegram != ''")
    counts = inner.select("site_id", "block", F.size("inner").alias("n_inner"), F.lit(0).alias("n_edge"))
    counts = counts.unionByName(edges.select("site_id", "block", F.lit(0).alias("n_inner"), F.lit(1).alias("n_edge")))
    counts = counts.groupBy("site_id", "block").agg(F.sum("n_inner").alias("n_inner"), F.sum("n_edge").alias("n_edge"))
    earlier = Window.partitionBy("site_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("site_id", "block", "n_inner", F.coalesce(F.sum(F.col("n_inner") + F.col("n_edge")).over(earlier), F.lit(0)).alias("_off"))
    inner = inner.join(offsets, ["site_id", "block"]).select("site_id", "_off", F.posexplode("inner").alias("pos", "telegram"))
    inner = inner.select("site_id", (F.col("_off") + F.col("pos") + 1).alias("telegram_no"), "telegram")
    edges = edges.join(offsets, ["site_id", "block"]).select("site_id", (F.col("_off") + F.col("n_inner") + 1).alias("telegram_no"), "telegram")
    return inner.unionByName(edges).select("site_id", F.col("telegram_no").cast("long"), _lines(F.col("telegram")).alias("lines"))


def _codes_and_values(lines: Column) -> tuple[Column, Column]:
    """Per telegram, the codes and the values of its data lines, in order; one match over all lines each."""
    text = F.array_join(lines, "\n")
    return F.regexp_extract_all(text, F.lit(OBIS_IN_TEXT), F.lit(1)), F.regexp_extract_all(text, F.lit(OBIS_IN_TEXT), F.lit(2))


def _first_value(codes: Column, values: Column, code: str) -> Column:
    """Value of the first line carrying ``code``, or NULL."""
    pos = F.array_position(codes, F.lit(code))
    return F.when(pos > 0, F.element_at(values, pos.cast("int")))


def extract_obis(telegrams: DataFrame) -> DataFrame:
    """One ``(code, value, unit)`` row per data line of each telegram."""
    lines = telegrams.select("site_id", "telegram_no", F.posexplode("lines").alias("pos", "line"))
    obs = lines.select(
        "site_id",
        "telegram_no",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_extract("line", OBIS_PATTERN, 1).alias("code"),
        F.regexp_extract("line", OBIS_PATTERN, 2).alias("value"),
        F.regexp_extract("line", OBIS_PATTERN, 3).alias("unit"),
    )
    return obs.filter(F.col("code") != "")


def telegram_time(value: Column) -> Column:
    """Meter clock from the first 12 characters ``YYMMDDhhmmss`` (year 2000 + YY); NULL if invalid."""
    part = [F.substring(value, 1 + 2 * i, 2).try_cast("int") for i in range(6)]
    full = F.length(value) >= 12
    ts = F.try_make_timestamp_ntz(part[0] + 2000, part[1], part[2], part[3], part[4], part[5])
    return F.when(full & (part[5] < 60) & F.substring(value, 1, 12).rlike(r"^[0-9]{12}$"), ts)


def pivot_meter(telegrams: DataFrame) -> DataFrame:
    """One typed meter row per telegram; the first line of a repeated code wins.

    The columns are looked up by position in the telegram's codes, with no shuffle.
    """
    types = dict(METER_MEASURES)
    codes, values = _codes_and_values(F.col("lines"))
    # One lookup over a list of codes: an expression for each column makes a method too long for the JVM
    # to compile.  The outer list holds one item, so that each match runs once and not once for each code.
    wanted = F.array(*map(F.lit, [TIME_CODE, *CODE_COLUMNS]))
    data = F.array(F.struct(codes.alias("codes"), values.alias("values")))
    found = F.transform(data, lambda d: F.transform(wanted, lambda code: F.get(d["values"], F.array_position(d["codes"], code).cast("int") - 1)))
    t = telegrams.select("telegram_no", "site_id", F.explode(found).alias("_f")).withColumn("sample", telegram_time(F.col("_f")[0]))
    cols = [F.col("_f")[i].try_cast(types[name]).alias(name) for i, name in enumerate(CODE_COLUMNS.values(), 1)]
    out = t.select("telegram_no", "site_id", "sample", *cols)
    return out.select("telegram_no", "site_id", "sample", *[n for n, _ in METER_MEASURES])


def unmapped_codes(telegrams: DataFrame) -> DataFrame:
    """Per site, well-formed codes outside the column mapping (and not the clock) and how often they occur."""
    obs = extract_obis(telegrams)
    known = [TIME_CODE, *CODE_COLUMNS]
    return obs.filter(~F.col("code").isin(known)).groupBy("site_id", "code").agg(F.count(F.lit(1)).alias("occurrences"))


def telegram_quality(chunks: DataFrame, header: str = DEFAULT_HEADER) -> DataFrame:
    """Per site: complete, restarted and unfinished telegrams, telegrams without a time,
    telegrams repeating a mapped code, and lines with another maker's header."""
    blocks = text_blocks(chunks)
    headers = lambda start, sign: _cut_at_headers(blocks, start).select("site_id", (sign * (F.size("parts") - 1)).alias("n"))
    foreign = blocks.select("site_id", F.lit(0).alias("n")).unionByName(headers("/", 1))
    if header.startswith("/"):
        foreign = foreign.unionByName(headers(header, -1))
    foreign = foreign.groupBy("site_id").agg(F.sum("n").alias("foreign_headers"))
    g = header_groups(chunks, header)
    codes, values = _codes_and_values(F.col("lines"))
    mapped = F.filter(codes, lambda c: c.isin(list(CODE_COLUMNS)))
    g = g.select(
        "site_id",
        "hdr",
        "complete",
        (F.size(F.array_distinct(mapped)) < F.size(mapped)).alias("repeats"),
        telegram_time(_first_value(codes, values, TIME_CODE)).isNull().alias("no_time"),
    )
    per_site = g.groupBy("site_id").agg(
        F.count(F.when(F.col("complete"), True)).alias("complete"),
        F.count(F.when(~F.col("complete"), True)).alias("_open"),
        F.max_by(F.col("complete"), F.col("hdr")).alias("_last_complete"),
        F.count(F.when(F.col("complete") & F.col("no_time"), True)).alias("no_time"),
        F.count(F.when(F.col("complete") & F.col("repeats"), True)).alias("repeated_codes"),
    )
    unfinished = F.when(F.col("_last_complete") == F.lit(False), 1).otherwise(0)
    out = foreign.join(per_site, "site_id", "left")
    return out.select(
        "site_id",
        F.coalesce("complete", F.lit(0)).cast("long").alias("complete"),
        (F.coalesce("_open", F.lit(0)) - unfinished).cast("long").alias("restarted"),
        unfinished.cast("int").alias("unfinished"),
        F.coalesce("no_time", F.lit(0)).cast("long").alias("no_time"),
        F.coalesce("repeated_codes", F.lit(0)).cast("long").alias("repeated_codes"),
        F.col("foreign_headers").cast("long").alias("foreign_headers"),
    )


def _lines_cte() -> str:
    return r"""
txt AS (SELECT site_id, string_agg(text, '' ORDER BY seq) AS t FROM chunks GROUP BY site_id),
raw AS (SELECT site_id, unnest(string_split(t, chr(10))) AS line, generate_subscripts(string_split(t, chr(10)), 1) AS idx FROM txt),
lines AS (SELECT site_id, idx, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS line FROM raw),
flag AS (SELECT *, max(CASE WHEN starts_with(line, '/ISK') THEN idx END) OVER (PARTITION BY site_id ORDER BY idx) AS hdr FROM lines),
grp AS (SELECT site_id, hdr, min(idx) FILTER (WHERE idx > hdr AND regexp_matches(line, '^![A-Z0-9]{4}')) AS trailer
        FROM flag WHERE hdr IS NOT NULL GROUP BY site_id, hdr),
tele AS (SELECT g.site_id, row_number() OVER (PARTITION BY g.site_id ORDER BY g.hdr) AS telegram_no, g.hdr, g.trailer
         FROM grp g WHERE g.trailer IS NOT NULL),
tlines AS (SELECT t.site_id, t.telegram_no, f.idx - t.hdr + 1 AS line_no, f.line
           FROM tele t JOIN flag f ON f.site_id = t.site_id AND f.idx BETWEEN t.hdr AND t.trailer)"""


TELEGRAM_LINES_CTE = _lines_cte()

ASSEMBLE_TELEGRAMS_SQL = f"""WITH {TELEGRAM_LINES_CTE}
SELECT site_id, telegram_no, list(line ORDER BY line_no) AS lines FROM tlines GROUP BY 1, 2"""

_OBIS_DUCK = r"^\d-\d:(\d+\.\d\.\d)\(([0-9.]*)\*?([^)]*)\)"

_OBS_SELECT = f"""SELECT site_id, telegram_no, CAST(line_no AS INTEGER) AS line_no,
       regexp_extract(line, '{_OBIS_DUCK}', 1) AS code, regexp_extract(line, '{_OBIS_DUCK}', 2) AS value,
       regexp_extract(line, '{_OBIS_DUCK}', 3) AS unit
FROM tlines WHERE regexp_matches(line, '{_OBIS_DUCK}')"""

OBS_CTE = f"""{TELEGRAM_LINES_CTE},
obs AS ({_OBS_SELECT})"""

EXTRACT_OBIS_SQL = f"WITH {OBS_CTE}\nSELECT * FROM obs"

_KNOWN = ", ".join("'" + c + "'" for c in [TIME_CODE, *CODE_COLUMNS])

UNMAPPED_CODES_SQL = f"""WITH {OBS_CTE}
SELECT site_id, code, count(*) AS occurrences FROM obs WHERE code NOT IN ({_KNOWN}) GROUP BY 1, 2"""


def _pivot_sql() -> str:
    types = {n: t.simpleString().upper() for n, t in METER_MEASURES}
    cols = ",\n       ".join(
        f"TRY_CAST(arg_min(value, line_no) FILTER (WHERE code = '{code}') AS {types[name]}) AS {name}"
        for code, name in CODE_COLUMNS.items()
    )
    t = f"arg_min(value, line_no) FILTER (WHERE code = '{TIME_CODE}')"
    clock = f"CASE WHEN regexp_matches({t}, '^[0-9]{{12}}') THEN try_strptime('20' || {t}[1:12], '%Y%m%d%H%M%S') END"
    return f"""WITH {OBS_CTE},
t AS (SELECT DISTINCT site_id, telegram_no FROM tlines),
p AS (SELECT site_id, telegram_no, {clock} AS sample,
       {cols}
      FROM obs GROUP BY site_id, telegram_no)
SELECT t.telegram_no, t.site_id, p.sample, {", ".join("p." + n for n, _ in METER_MEASURES)}
FROM t LEFT JOIN p ON p.site_id = t.site_id AND p.telegram_no = t.telegram_no"""


PIVOT_METER_SQL = _pivot_sql()

_MAPPED = ", ".join("'" + c + "'" for c in CODE_COLUMNS)

TELEGRAM_QUALITY_SQL = f"""WITH {OBS_CTE},
per_obs AS (
  SELECT site_id, telegram_no,
         arg_min(value, line_no) FILTER (WHERE code = '{TIME_CODE}') AS tv,
         count(*) FILTER (WHERE code IN ({_MAPPED})) > count(DISTINCT code) FILTER (WHERE code IN ({_MAPPED})) AS repeats
  FROM obs GROUP BY 1, 2),
per_tel AS (
  SELECT t.site_id, t.telegram_no, coalesce(p.repeats, false) AS repeats,
         CASE WHEN regexp_matches(p.tv, '^[0-9]{{12}}') THEN try_strptime('20' || p.tv[1:12], '%Y%m%d%H%M%S') END IS NULL AS no_time
  FROM tele t LEFT JOIN per_obs p ON p.site_id = t.site_id AND p.telegram_no = t.telegram_no),
g AS (SELECT site_id, count(*) FILTER (WHERE trailer IS NULL) AS open_groups,
             arg_max(trailer IS NOT NULL, hdr) AS last_complete FROM grp GROUP BY site_id),
fh AS (SELECT site_id, count(*) FILTER (WHERE starts_with(line, '/') AND NOT starts_with(line, '/ISK')) AS foreign_headers
       FROM lines GROUP BY site_id),
c AS (SELECT site_id, count(*) AS complete, count(*) FILTER (WHERE no_time) AS no_time,
             count(*) FILTER (WHERE repeats) AS repeated_codes FROM per_tel GROUP BY site_id)
SELECT fh.site_id, coalesce(c.complete, 0) AS complete,
       coalesce(g.open_groups, 0) - CASE WHEN g.last_complete = false THEN 1 ELSE 0 END AS restarted,
       CASE WHEN g.last_complete = false THEN 1 ELSE 0 END AS unfinished,
       coalesce(c.no_time, 0) AS no_time, coalesce(c.repeated_codes, 0) AS repeated_codes, fh.foreign_headers
FROM fh LEFT JOIN g ON g.site_id = fh.site_id LEFT JOIN c ON c.site_id = fh.site_id"""


METER_CAPTURE_CONFLICTS_SQL = f"""WITH p AS ({PIVOT_METER_SQL}),
f AS (SELECT * FROM p WHERE sample IS NOT NULL QUALIFY row_number() OVER (PARTITION BY site_id, sample ORDER BY telegram_no) = 1)
SELECT f.site_id, f.sample, f.telegram_no,
       {" AND ".join(f"f.{n} IS NOT DISTINCT FROM m.{n}" for n, _ in METER_MEASURES)} AS same
FROM f JOIN meter m ON m.site_id = f.site_id AND m.sample = f.sample"""

METER_CAPTURE_INGEST_SQL = f"""WITH p AS ({PIVOT_METER_SQL}),
f AS (SELECT * FROM p WHERE sample IS NOT NULL QUALIFY row_number() OVER (PARTITION BY site_id, sample ORDER BY telegram_no) = 1)
SELECT {", ".join(["f.site_id", "f.sample"] + ["f." + n for n, _ in METER_MEASURES])}
FROM f WHERE NOT EXISTS (SELECT 1 FROM meter m WHERE m.site_id = f.site_id AND m.sample = f.sample)"""
