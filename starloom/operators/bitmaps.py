"""Integer sets encoded as bitmaps, packing up to 64 consecutive values into one row.

Ids are usually dense. For sparse ids, a bitmap degrades to one row per id but remains exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, shiftright

from starloom.operators.joins import anti_join_on_id, prune_by_key_range
from starloom.operators.sizes import is_small
from starloom.scratch import materialize


def bitmap_word_index(column: str) -> Column:
    """Return the index of the 64-bit bitmap word that contains the value."""
    return shiftright(column, 6)


def bitmap_bit_mask(column: str) -> Column:
    """Return the value's bit mask within its bitmap word."""
    return expr(f"shiftleft(1L, int({column} & 63))")


def decode_bitmap_word(word_index: str, bits: str) -> Column:
    """Return an array of the integers whose ``bits`` are set in the word at ``word_index``."""
    candidates = f"sequence({word_index} * 64, {word_index} * 64 + 63)"
    return expr(f"filter({candidates}, number -> getbit({bits}, int(number & 63)) = 1)")


def bitmap_anti_join(df: DataFrame, existing: DataFrame, column: str) -> DataFrame:
    """Drop rows whose id is in ``existing``, like :func:`anti_join_on_id` but for large tables.

    The existing ids are encoded as a bitmap, which avoids shuffling ``df`` as long as it is small
    enough to broadcast. If no existing id is in the key range of ``df``, return ``df`` itself.
    """
    existing = existing.select(column)
    if is_small(existing) or is_small(df):
        return anti_join_on_id(df, existing, column)
    ids_by_word = prune_by_key_range(existing, df, column).groupBy(
        bitmap_word_index(column).alias("_word")
    )
    bitmap = materialize(
        ids_by_word.agg(bit_or(bitmap_bit_mask(column)).alias("_bits")), "stored-ids"
    )
    if bitmap.isEmpty():
        return df
    is_set = col("_bits").bitwiseAND(bitmap_bit_mask(column)) != 0
    return df.join(
        bitmap, (bitmap_word_index(column) == col("_word")) & is_set, "left_anti"
    )
