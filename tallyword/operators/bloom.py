"""A Bloom filter represented as a small table, built and applied in a single query with Spark built-in functions.

All bits for a key fall in one 64-bit word (Putze et al., 2007), so inserting keys is a bitwise OR aggregation, and
a membership test is a single lookup.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    when,
    xxhash64,
)

_BITS_PER_KEY = 4
_WORDS_PER_ROW = 16


def bloom_filter_rows(
    df: DataFrame,
    keys_df: DataFrame,
    key_col: str,
    filter_bytes: int,
    ranges: Sequence[tuple] = (),
) -> DataFrame:
    """Keep the rows whose `key_col` is in `keys_df`, plus false positives, without triggering a job or shuffling `df`.

    The broadcast filter holds `filter_bytes` bytes regardless of the key count. The false positive rate is about 0.5%
    at two bytes per key, 3% at one byte and 18% at half a byte. All keys within `ranges`, given as inclusive (lower,
    upper) bounds, share a single hash. They take no extra space, but non-matching rows in those ranges pass with them.
    """
    num_filter_rows = max(1, filter_bytes // (8 * _WORDS_PER_ROW))
    key_value = col(key_col).cast(df.schema[key_col].dataType)
    in_any_range = reduce(
        or_, (key_value.between(lower, upper) for lower, upper in ranges), lit(False)
    )

    def add_hash_columns(input_df: DataFrame) -> DataFrame:
        bit_masks = (
            f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
        word_index = f"shiftrightunsigned(_hash, {6 * _BITS_PER_KEY})"
        return input_df.withColumn(
            "_hash", when(in_any_range, 0).otherwise(xxhash64(key_value))
        ).selectExpr(
            "*",
            f"{word_index} DIV {_WORDS_PER_ROW} % {num_filter_rows} AS _row",
            f"int({word_index} % {_WORDS_PER_ROW}) AS _word",
            f"{' | '.join(bit_masks)} AS _bits",
        )

    words_df = (
        add_hash_columns(keys_df)
        .groupBy("_row", "_word")
        .agg(bit_or("_bits").alias("_bits"))
    )
    word_exprs = (
        expr(f"bit_or(if(_word = {i}, _bits, 0))") for i in range(_WORDS_PER_ROW)
    )
    bloom_df = words_df.groupBy(col("_row").alias("_filter_row")).agg(
        array(*word_exprs).alias("_words")
    )
    has_all_bits = expr("_row = _filter_row AND _words[_word] & _bits = _bits")
    return (
        add_hash_columns(df)
        .join(broadcast(bloom_df), has_all_bits, "left_semi")
        .select(df.columns)
    )
