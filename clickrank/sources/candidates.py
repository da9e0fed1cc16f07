"""Reading stored candidate and published list cells as integer arrays."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.functions.cells import is_list_cell, parse_list


class ParsedLists(NamedTuple):
    """``lists``: (uid, itemlist); ``quarantine``: (row_key, raw) of malformed cells."""

    lists: DataFrame
    quarantine: DataFrame


def parse_list_cells(table: DataFrame, column: str = "als", key: str = "row_key") -> ParsedLists:
    """Parse one list column of a keyed table.

    A NULL cell gives a NULL list, ``WrappedArray()`` an empty one, and a
    well-formed cell its integers in stored order with repeats kept.
    Malformed cells are routed to the quarantine output with their raw text.
    """
    flagged = table.select(F.col(key).alias("row_key"), F.col(column).alias("raw"), is_list_cell(column).alias("ok"))
    lists = flagged.where(F.col("ok").isNull() | F.col("ok")).select(
        F.col("row_key").alias("uid"), parse_list("raw").alias("itemlist")
    )
    quarantine = flagged.where(~F.col("ok")).select("row_key", "raw")
    return ParsedLists(lists, quarantine)


def explode_candidates(lists: DataFrame) -> DataFrame:
    """One ``(uid, itemid)`` row per list element; repeats kept, NULL/empty give none."""
    return lists.select("uid", F.explode("itemlist").alias("itemid"))
