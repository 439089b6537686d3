"""Column expressions over captured inverter datagrams.

A frame is turned once into an array of its unsigned byte values (decoded
as ISO-8859-1, where every byte is one character whose code is the byte);
the CRC and every register are read from that array with built-in
expressions, so decoding stays inside the JVM with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_LENGTH = 153
HEADER = (0xAA, 0x55)
CRC_INIT = 0xFFFF
CRC_POLY_REFLECTED = 0xA001
CRC_FIRST_BYTE = 2  # 0-based, inclusive
CRC_LAST_BYTE = 150  # 0-based, inclusive


def crc16_table(poly: int = CRC_POLY_REFLECTED) -> list[int]:
    """The 256-entry lookup table of a reflected CRC-16, built from its polynomial."""
    table = []
    for b in range(256):
        c = b
        for _ in range(8):
            c = (c >> 1) ^ poly if c & 1 else c >> 1
        table.append(c)
    return table


def crc16(data: bytes, init: int = CRC_INIT, poly: int = CRC_POLY_REFLECTED) -> int:
    """Plain-Python CRC-16 of ``data``; used to build and check test frames."""
    table = crc16_table(poly)
    c = init
    for b in data:
        c = (c >> 8) ^ table[(c ^ b) & 0xFF]
    return c


def frame_bytes(frame: Column) -> Column:
    """``array<int>`` of the frame's unsigned byte values, in order."""
    text = F.decode(frame, "ISO-8859-1")
    return F.transform(F.split(text, ""), lambda ch: F.ascii(ch))


def byte_at(arr: Column, offset: int) -> Column:
    """Byte at 0-based ``offset``."""
    return F.element_at(arr, offset + 1)


def register(arr: Column, offset: int, nbytes: int = 2) -> Column:
    """Unsigned big-endian integer of ``nbytes`` bytes at 0-based ``offset``, as a long."""
    value = F.lit(0).cast("long")
    for i in range(nbytes):
        value = value * 256 + byte_at(arr, offset + i).cast("long")
    return value


def crc16_of(arr: Column, first: int = CRC_FIRST_BYTE, last: int = CRC_LAST_BYTE) -> Column:
    """CRC-16 (init FFFF, reflected polynomial A001) of bytes ``first..last``, table-driven."""
    table = F.array(*[F.lit(v) for v in crc16_table()])

    def step(crc: Column, b: Column) -> Column:
        return F.shiftright(crc, 8).bitwiseXOR(F.element_at(table, crc.bitwiseXOR(b).bitwiseAND(F.lit(0xFF)) + 1))

    return F.aggregate(F.slice(arr, first + 1, last - first + 1), F.lit(CRC_INIT), step)


def trailer_crc(arr: Column) -> Column:
    """The little-endian CRC stored in the frame's last two bytes."""
    return byte_at(arr, FRAME_LENGTH - 2) + byte_at(arr, FRAME_LENGTH - 1) * 256


def has_header(arr: Column) -> Column:
    return (byte_at(arr, 0) == HEADER[0]) & (byte_at(arr, 1) == HEADER[1])
