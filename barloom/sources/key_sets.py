"""Filter stored rows by the keys of a batch without shuffling the stored rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftleft,
    shiftright,
)

from barloom.functions.numeric import floor_div
from barloom.schemas import BAR_KEY, DATE_COL, TIMESTAMP_COL, INSTRUMENT_COL

# About 120 MB in memory for ``BarKeyBitmap``, which has the widest rows.
MAX_BROADCAST_ROWS = 500_000

_WORDS_PER_BITMAP = 16
_DATE_WORD_BITS = 10


class KeySet:
    """Deduplicated keys for semi and anti joins, materialized once and broadcast if small enough, otherwise shuffled.

    The keys are counted up front because Spark would shuffle the other side of the join before learning their size.
    """

    def __init__(
        self, keys_df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> None:
        lookup_df = materialize(self._packed(keys_df))
        self.is_broadcast = lookup_df.count() <= MAX_BROADCAST_ROWS
        self._table = broadcast(lookup_df) if self.is_broadcast else lookup_df

    def matching(self, df: DataFrame) -> DataFrame:
        return self._joined(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        return self._joined(df, "left_anti")

    def _packed(self, keys_df: DataFrame) -> DataFrame:
        return keys_df.distinct()

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self._table, self._table.columns, how)


class BarKeyBitmap(KeySet):
    """An exact bitmap of bar keys, with one bit per key and one row per instrument and 1,024-minute block.

    Timestamps that are not minute-aligned get separate rows, one per seconds offset.
    """

    def __init__(
        self, keys_df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> None:
        minute = floor_div(TIMESTAMP_COL, 60)
        self._stretch = floor_div(minute, 64 * _WORDS_PER_BITMAP) * 60 + pmod(
            TIMESTAMP_COL, lit(60)
        )
        self._word = shiftright(minute, 6).bitwiseAND(_WORDS_PER_BITMAP - 1).cast("int")
        self._bit = call_function(
            "shiftleft", lit(1).cast("bigint"), minute.bitwiseAND(63).cast("int")
        )
        super().__init__(keys_df, materialize)

    def _packed(self, keys_df: DataFrame) -> DataFrame:
        bits_df = keys_df.dropna(subset=BAR_KEY).select(
            INSTRUMENT_COL, self._stretch, self._word, self._bit
        )
        words = array(
            *(
                expr(f"bit_or(if(word = {word}, bit, 0))")
                for word in range(_WORDS_PER_BITMAP)
            )
        )
        block_cols = ["key_instrument", "key_stretch"]
        return (
            bits_df.toDF(*block_cols, "word", "bit")
            .groupBy(block_cols)
            .agg(words.alias("key_words"))
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        same_block = (col(INSTRUMENT_COL) == col("key_instrument")) & (
            self._stretch == col("key_stretch")
        )
        return df.join(
            self._table,
            same_block & (get("key_words", self._word).bitwiseAND(self._bit) != 0),
            how,
        )


class DateRangeFilter(KeySet):
    """An approximate filter for date ranges, given as ``instrument_id`` and inclusive ``td_min`` and ``td_max``.

    Each YYYYMMDD value maps to one bit of a 64-bit word. Word indexes wrap around after six years, which bounds the
    row count even for open-ended ranges. This allows false positives, so callers must still apply the exact ranges.
    """

    def _packed(self, keys_df: DataFrame) -> DataFrame:
        first = "shiftright(bigint(td_min), 6)"
        last = "shiftright(bigint(td_max), 6)"
        start_mask = "shiftleft(-1L, int(greatest(td_min - 64 * word, 0)))"
        end_mask = "shiftrightunsigned(-1L, int(greatest(64 * word + 63 - td_max, 0)))"
        return (
            keys_df.where("td_min <= td_max")
            .withColumn(
                "word",
                expr(
                    f"explode(sequence({first}, least({last}, {first} + {2**_DATE_WORD_BITS})))"
                ),
            )
            .groupBy(_word_key(col("word")).alias("key_word"))
            .agg(expr(f"bit_or({start_mask} & {end_mask}) AS key_dates"))
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        same_word = _word_key(shiftright(DATE_COL, 6)) == col("key_word")
        return df.join(
            self._table,
            same_word & expr(f"(key_dates & shiftleft(1L, {DATE_COL} & 63)) != 0"),
            how,
        )


def _word_key(word: Column) -> Column:
    """Pack the instrument ID and word index into one join key, which Spark looks up much faster than a pair."""
    instrument_bits = shiftleft(col(INSTRUMENT_COL).cast("bigint"), _DATE_WORD_BITS)
    return instrument_bits.bitwiseOR(word.bitwiseAND(2**_DATE_WORD_BITS - 1))
