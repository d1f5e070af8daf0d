"""Column functions against exact Python arithmetic and string rules."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from bookpulse.functions.scale import size_text
from bookpulse.functions.text import ustrip

SIZES = [0, 1, 1023, 1024, 1152, 1535, 1536, 1048575, 1048576, 5 * 2 ** 30 + 3 * 2 ** 27, 3 * 2 ** 40,
         2 ** 50, 1099511627775, 1288490188, 2678342860]


def exact_size_text(n: int) -> str:
    units = ["B", "KB", "MB", "GB", "TB"]
    x, i = Decimal(n), 0
    while x >= 1024 and i < 4:
        x, i = x / 1024, i + 1
    return f"{x.quantize(Decimal('0.01'), rounding=ROUND_HALF_EVEN)} {units[i]}"


def test_size_text_half_even(spark):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in SIZES], "size long")
           .select(size_text(F.col("size"))).collect()]
    assert got == [exact_size_text(v) for v in SIZES]
    assert exact_size_text(1152) == "1.12 KB"


def test_ustrip_matches_python_strip(spark):
    samples = ["  a b  ", "\t　内容\n", " x ", "\x1cy\x1f", "", "   ", "a​b"]
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    got = [r[0] for r in spark.createDataFrame([(v,) for v in samples], "s string")
           .select(ustrip(F.col("s"))).collect()]
    assert got == [v.strip(ws) for v in samples]
