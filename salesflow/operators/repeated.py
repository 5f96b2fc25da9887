"""Set rows apart whose key surely occurs once, without shuffling them.

Few invoices repeat, but a join with their ids would send every row over the
network once the ids are too many to broadcast. Their hashes therefore set bits
in a map of at most 16 MB, which is broadcast however many ids there are. A row
whose bit is not set has none of the keys and stays where it is. The others are
the rows with such a key and a few that share a bit with one, so callers still
compare those exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGES = 4096
PAGE_BITS = 8 * 4096  # what bitmap_construct_agg puts into one value


def _place(columns: Sequence[str]) -> tuple[Column, Column]:
    """The page and the bit of a key."""
    key_hash = F.xxhash64(*columns)
    return F.pmod(key_hash, F.lit(PAGES)), F.pmod(F.shiftright(key_hash, 12), F.lit(PAGE_BITS))


def repeated_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hashes, as ``value_hash``, that two or more rows have over ``columns``."""
    hashes = rows.select(F.xxhash64(*columns).alias("value_hash"))
    return hashes.groupBy("value_hash").count().where("count > 1").select("value_hash")


def key_map(keys: DataFrame) -> DataFrame:
    """The bit map of all keys; each row of ``keys`` is one key (NULL is a key like others)."""
    page, bit = _place(keys.columns)
    return keys.select(page.alias("_page"), bit.alias("_bit")).groupBy("_page").agg(F.bitmap_construct_agg("_bit").alias("_bits"))


def _in_map(columns: Sequence[str]) -> Column:
    page, bit = _place(columns)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (page == F.col("_page")) & (F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1)


def without_keys(rows: DataFrame, columns: Sequence[str], keys: DataFrame) -> DataFrame:
    """Rows that surely have none of ``keys``; the rest are those of ``perhaps_with_keys``."""
    return rows.join(F.broadcast(key_map(keys)), _in_map(columns), "left_anti")


def perhaps_with_keys(rows: DataFrame, columns: Sequence[str], keys: DataFrame) -> DataFrame:
    """All rows with one of ``keys``, and a few others."""
    return rows.join(F.broadcast(key_map(keys)), _in_map(columns), "left_semi")
