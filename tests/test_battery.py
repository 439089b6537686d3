"""The battery replay in blocks equals a plain replay, reading by reading."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from sunledger.plans.battery import battery_savings
from sunledger.sources import schemas


def plain(rows, capacity):
    sites, out = defaultdict(list), defaultdict(lambda: [Decimal(0)] * 4)
    for r in rows:
        if None not in r[2:6]:
            sites[r[0]].append((r[1], r[2] + r[3], r[4] + r[5]))
    for site, readings in sites.items():
        readings.sort()
        charge = Decimal(0)
        for (_, i0, e0), (at, i1, e1) in zip(readings, readings[1:]):
            i, e = max(i1 - i0, Decimal(0)), max(e1 - e0, Decimal(0))
            stored = min(e, capacity - charge)
            given = min(i, charge + stored)
            charge += stored - given
            key = (site, at.year, at.month)
            out[key] = [a + b for a, b in zip(out[key], (i, e, i - given, e - stored))]
        total = [sum(v[k] for key, v in out.items() if key[0] == site) for k in range(4)]
        assert (total[1] - total[3]) - (total[0] - total[2]) == charge
    return dict(out)


def test_equals_a_plain_replay(spark):
    draw = random.Random(8)
    rows = []
    for site in range(5):
        at, counters = dt.datetime(2021, 1, 30), [Decimal(0)] * 4
        for _ in range(400):
            at += dt.timedelta(minutes=draw.choice([5, 300, 700, 3000]))
            counters = [c + Decimal(draw.choice([0, 0, 1, 900, 2500, 7001, -300])) / 1000 for c in counters]
            rows.append((site, at, *(None if draw.random() < 0.01 else c for c in counters)))
    rows += [(8, dt.datetime(2021, 3, 1), *[Decimal(1)] * 4)]  # one reading closes no interval
    # An export of 12 kWh, then an import of 9.
    rows += [(9, dt.datetime(2021, 3, d), Decimal(i), Decimal(0), Decimal(0), Decimal(e)) for d, i, e in ((1, 0, 0), (2, 3, 12), (3, 12, 12))]
    draw.shuffle(rows)
    names = ["site_id", "sample", "kwh_in_1", "kwh_in_2", "kwh_out_1", "kwh_out_2"]
    schema = schemas.METER.__class__([schemas.METER[n] for n in names])
    got = {tuple(r)[:3]: list(tuple(r)[3:]) for r in battery_savings(spark.createDataFrame(rows, schema)).collect()}
    assert got == plain(rows, Decimal(10))
    assert got[9, 2021, 3][2:] == [2, 2]
