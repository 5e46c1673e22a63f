"""Bitmask helpers for chunks. A chunk is 64 consecutive ``seq`` values of one match, so its mask fits in a long.

Grouping by chunk instead of by match distributes even the longest match across the cluster. Bitmasks are partially
aggregated before the shuffle, and setting a bit is idempotent, so duplicate rows need no deduplication step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BITS = 6
CHUNK_SIZE = 1 << CHUNK_BITS
CHUNK_KEY = ["match_id", "chunk"]


def chunk_id(seq_col: str = "seq") -> Column:
    return F.shiftright(seq_col, CHUNK_BITS).alias("chunk")


def get_chunk_column(log_df: DataFrame) -> Column:
    """Return the chunk id, preferring a stored ``chunk`` column so that Spark can reuse any partitioning on it."""
    return F.col("chunk") if "chunk" in log_df.columns else chunk_id()


def chunk_start_seq() -> Column:
    """Return the lowest ``seq`` of the row's chunk."""
    return F.shiftleft("chunk", CHUNK_BITS)


def chunk_offset(seq_col: str = "seq") -> Column:
    """Return the offset of the row's ``seq`` within its chunk, from 0 to 63."""
    return F.col(seq_col).bitwiseAND(CHUNK_SIZE - 1).cast("int")


def seq_bit() -> Column:
    """Return a bitmask with only the bit for the row's ``seq`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), chunk_offset())


def seq_mask(condition: Column | None = None) -> Column:
    """Aggregate a chunk into a bitmask of the ``seq`` values whose rows satisfy ``condition``."""
    return F.bit_or(
        seq_bit() if condition is None else F.when(condition, seq_bit()).otherwise(0)
    )


def in_mask(mask: Column | str, seq_col: str = "seq") -> Column:
    """Return whether the bit for the row's ``seq`` is set in ``mask``."""
    return F.getbit(mask, chunk_offset(seq_col)) == 1


def mask_difference(mask: Column, other: Column) -> Column:
    """Return the bits that are set in ``mask`` but not in ``other``."""
    return mask.bitwiseAND(F.bitwise_not(other))


def count_set_bits(mask: Column | str) -> Column:
    """Sum the number of set bits, one per ``seq`` value, across chunks."""
    return F.coalesce(F.sum(F.bit_count(mask)), F.lit(0))
