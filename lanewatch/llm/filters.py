"""A filter that spares most rows without a partner the shuffle of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter is a bitmap of this many bits. With very many wanted keys it only lets more rows pass.
FILTER_BITS = 1 << 26


def with_hint(rows: DataFrame, wanted: DataFrame, key: list[str]) -> DataFrame:
    """Add the column ``maybe``: true for every row whose ``key`` is in ``wanted``, and for few others. Nothing is shuffled."""
    bit = F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS))
    bitmap = wanted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(bit) == F.col("bucket"), "left").select(*rows.columns, found.alias("maybe"))
