"""A fixed-size Bloom filter applied as a broadcast join. Only a prefilter: it allows false positives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from corate.settings import Setting

# The filter has at most 2**FILTER_BITS rows of 64 bits, regardless of how many values it holds.
FILTER_BITS = Setting("spark.corate.llm.filterBits", 20)


def bloom_filter_rows(df: DataFrame, keys_df: DataFrame, hash_expr: str) -> DataFrame:
    """Return the rows whose 64-bit ``hash_expr`` value occurs in ``keys_df``, plus false positives."""
    slot = f"shiftrightunsigned({hash_expr}, {64 - FILTER_BITS.of(df)})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = keys_df.groupBy(expr(f"{slot} AS _slot")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    might_contain = expr(f"_slot = {slot} AND (({bit_mask}) & ~_bits) = 0")
    return df.join(broadcast(bloom_df), might_contain, "left_semi")
