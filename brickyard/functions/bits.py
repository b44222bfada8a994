"""Activity bitmaps: a 32-day window of activity packed into one integer.

Bit ``31 - d`` is set when the entity was active ``d`` days before the
snapshot day, so the snapshot day is the top bit.  Bits are combined with OR,
so repeated dates never carry into neighbouring bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_DAYS = 32
WEEKLY_MASK = 0xFE000000
DAILY_MASK = 0x80000000


def datelist_to_bits(dates: Column, as_of: Column, width: int = WINDOW_DAYS) -> Column:
    """Fold an array of dates into the activity integer (LongType).

    Powers of two up to 2^31 are exact in a double, so ``pow`` is safe here.
    """
    def step(acc, d):
        age = F.datediff(as_of, d)
        return acc.bitwiseOR(
            F.when((age >= 0) & (age < width), F.pow(F.lit(2), F.lit(width - 1) - age).cast("long"))
            .otherwise(F.lit(0).cast("long")))
    return F.aggregate(dates, F.lit(0).cast("long"), step)


def bits_text(bits: Column, width: int = WINDOW_DAYS) -> Column:
    return F.lpad(F.bin(bits), width, "0")


def any_bits(bits: Column, mask: int) -> Column:
    return F.bit_count(bits.bitwiseAND(F.lit(mask).cast("long"))) > 0
