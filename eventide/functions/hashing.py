"""The base-31 polynomial string hash used to address a visitor bitmap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def polynomial_hash_bits(text: Column, bits: int = 30) -> Column:
    """``h = h * 31 + code(c)`` over the characters of ``text``, kept to ``bits`` bits.

    Reducing modulo 2^bits at every step gives the same low bits as 64-bit
    wrapping arithmetic. Runs as a JVM higher-order function, not Python.
    """
    mask = (1 << bits) - 1
    chars = F.split(text, "", -1)
    chars = F.filter(chars, lambda c: c != F.lit(""))
    return F.aggregate(chars, F.lit(0).cast("long"),
                       lambda acc, c: (acc * F.lit(31) + F.ascii(c)).bitwiseAND(F.lit(mask)))
