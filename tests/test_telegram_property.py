"""Telegram assembly equals a plain Python reading of each site's whole text, for random texts and cuts."""

from __future__ import annotations

import random
import re

import pytest

from sunledger.operators import telegrams
from sunledger.sources import schemas

# Made-up serial text for the test: meter lines, another maker's header,
# trailers, junk with stray CRs and blank lines.
PIECES = [
    "/ISK5-2M550\r\n", "/KMP5 ZABF0012\r\n", "0-0:1.0.0(210116221532W)\r\n", "1-0:1.8.1(001234.567*kWh)\r\n",
    "1-0:2.7.0(00.000*kW)\r\n", "1-0:99.9.9(7)\r\n", "!1A2B\r\n", "!ab12\r\n", "!\r\n", "junk\rmore\r\n", "\r\n", "\n",
    "��noise", "1-0:31.7.0(002*A)", "\r\n",
]


def brute_force(text: str, header: str):
    """Telegrams of one site's whole text, read line by line."""
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
    out, cur = [], None
    for line in lines:
        if line.startswith(header):
            cur = [line]
        elif cur is not None:
            cur.append(line)
            if re.match(r"^![A-Z0-9]{4}", line):
                out.append(cur)
                cur = None
    return out


@pytest.mark.parametrize("size", [1, 8, 1 << 16])
def test_random_texts_and_cuts(spark, size):
    rnd = random.Random(11)
    rows, want = [], {}
    for site in range(30):
        text = "".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 80)))
        want[site] = brute_force(text, "/ISK")
        cuts = sorted({0, len(text), *rnd.sample(range(len(text) + 1), min(len(text) + 1, rnd.randint(0, 25)))})
        seqs = sorted(rnd.sample(range(200), len(cuts)))
        pieces = [(site, seqs[i], text[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))] or [(site, 0, text)]
        rows += pieces
    rnd.shuffle(rows)
    chunks = spark.createDataFrame(rows, schemas.CHUNKS)
    got = {}
    for r in telegrams.assemble_telegrams(chunks, size=size).collect():
        got.setdefault(r.site_id, {})[r.telegram_no] = list(r.lines)
    for site, expected in want.items():
        numbered = got.get(site, {})
        assert [numbered[k] for k in sorted(numbered)] == expected, site
        assert sorted(numbered) == list(range(1, len(expected) + 1)), site
