"""Drop most rows that a join would drop, before they are moved for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block of the filter is one 64-bit number; this many keys share one on average, and each sets four bits.
KEYS_A_BLOCK = 8
#: Bounds the broadcast; with more keys than fit, more rows pass that have no match.
MOST_BLOCKS = 1 << 20


def _block(key: Column, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count))


def _bits(key: Column) -> Column:
    """Four bits of a block, by a hash that the block's number does not depend on."""
    one, spread = F.lit(1).cast("long"), F.xxhash64(F.lit(1), key)
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", one, F.pmod(F.shiftrightunsigned(spread, 6 * i), F.lit(64)).cast("int")) for i in range(4)])


def likely_matches(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose ``key`` occurs in the same column of ``keys``, and about one in twenty of the others.

    A Bloom filter of ``keys`` is broadcast, so large rows without a match never reach the shuffle of the join that follows.
    ``keys`` is read twice.
    """
    distinct = keys.agg(F.approx_count_distinct(key)).first()[0]
    count = min(MOST_BLOCKS, distinct // KEYS_A_BLOCK + 1)
    blocks = keys.groupBy(_block(F.col(key), count).alias("block")).agg(F.bit_or(_bits(F.col(key))).alias("held"))
    bits = _bits(rows[key])
    may_match = (_block(rows[key], count) == blocks["block"]) & (blocks["held"].bitwiseAND(bits) == bits)
    return rows.join(F.broadcast(blocks), may_match, "left_semi")
