"""A Bloom filter for pre-filtering a large table by key without shuffling it."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.scratch import materialize, materialize_counted, release

# Spark bitmaps are 4 KB each, so this caps a filter at 32 MB.
MAX_BITMAPS = 8192

_BITMAP_BITS = 32768
_BITS_PER_KEY = 32


@dataclass(frozen=True)
class Sieve:
    """A size-bounded Bloom filter backed by bitmaps, in which each key's hash sets one bit.

    There are no false negatives. False positives are rare but increase once the size cap is
    reached, so this is only a pre-filter: candidates must still be joined or grouped by key.
    """

    keys: Sequence[str]
    bitmaps: DataFrame
    bitmap_count: int
    key_count: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Sieve":
        """Build a filter from the keys in ``rows``."""
        return cls._of_hashes(
            rows.select(F.xxhash64(*keys).alias("hash")).distinct(), keys
        )

    @classmethod
    def of_repeated(cls, rows: DataFrame, keys: Sequence[str]) -> "Sieve":
        """Build a filter from the duplicate keys in ``rows``. Only hashes are shuffled."""
        counts_df = rows.groupBy(F.xxhash64(*keys).alias("hash")).count()
        return cls._of_hashes(counts_df.filter("count > 1").select("hash"), keys)

    @classmethod
    def _of_hashes(cls, hashes_df: DataFrame, keys: Sequence[str]) -> "Sieve":
        hashes_df, key_count = materialize_counted(hashes_df)
        bitmap_count = min(
            math.ceil((key_count + 1) * _BITS_PER_KEY / _BITMAP_BITS), MAX_BITMAPS
        )
        bitmap_index, bit_offset = _bitmap_position(F.col("hash"), bitmap_count)
        # Repartition before aggregating, or every task would shuffle a partial copy of every bitmap.
        bits_df = hashes_df.select(
            bitmap_index.alias("_number"), bit_offset.alias("bit")
        )
        grouped_bits = bits_df.repartition("_number").groupBy("_number")
        bitmaps_df = materialize(
            grouped_bits.agg(F.bitmap_construct_agg("bit").alias("_bitmap"))
        )
        release(hashes_df)
        return cls(keys, bitmaps_df, bitmap_count, key_count)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and non-matches. Equal keys go to the same side."""
        bitmap_index, bit_offset = _bitmap_position(
            F.xxhash64(*self.keys), self.bitmap_count
        )
        byte = F.substring("_bitmap", F.shiftright(bit_offset, 3).cast("int") + 1, 1)
        is_set = F.getbit(
            F.conv(F.hex(byte), 16, 10).cast("int"), (bit_offset % 8).cast("int")
        )
        might_contain = F.zeroifnull(is_set) == 1
        joined_df = rows.join(
            F.broadcast(self.bitmaps), bitmap_index == F.col("_number"), "left"
        )
        return tuple(
            joined_df.filter(condition).select(*rows.columns)
            for condition in (might_contain, ~might_contain)
        )


def _bitmap_position(key_hash: Column, bitmap_count: int) -> tuple[Column, Column]:
    """Return the bitmap index and bit offset for a hash."""
    return F.shiftrightunsigned(key_hash, 32) % bitmap_count, F.pmod(
        key_hash, F.lit(_BITMAP_BITS)
    )
