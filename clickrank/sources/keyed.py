"""Table-level reads of keyed (row key → cells) tables.

A keyed table is any DataFrame with a unique string ``row_key`` and one
nullable text column per cell qualifier. Written sorted by key, Parquet's
row-group statistics let range scans and lookups skip most of the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_column(table: DataFrame, column: str) -> DataFrame:
    """Every row's cell as UTF-8 bytes in ``value`` (NULL when absent), no key."""
    return table.select(F.encode(F.col(column), "UTF-8").alias("value"))


def scan_key_range(table: DataFrame, column: str, start: str = "", end: str = "") -> DataFrame:
    """Cells of ``column`` for keys in ``[start, end)``, keys compared as bytes.

    An empty bound leaves that side open; equal non-empty bounds select
    exactly that key. Rows with an absent cell still appear with NULL.
    """
    key = F.col("row_key")
    cond = F.lit(True)
    if start and end and start == end:
        cond = key == F.lit(start)
    else:
        if start:
            cond = cond & (key >= F.lit(start))
        if end:
            cond = cond & (key < F.lit(end))
    return table.where(cond).select("row_key", F.col(column).alias("value"))


def lookup_keys(keys: DataFrame, table: DataFrame, cells: list[str]) -> DataFrame:
    """Stored cells of each requested key as a ``map<string,string>``.

    Absent cells are left out of the map, and a key with no row gets an empty
    map. ``keys`` needs a ``row_key`` column; duplicates in it give one row.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in cells])
    present = F.filter(entries, lambda e: e["v"].isNotNull())
    mapped = table.select("row_key", F.map_from_entries(present).alias("cells"))
    return (
        keys.select("row_key")
        .distinct()
        .join(mapped, "row_key", "left")
        .select("row_key", F.coalesce("cells", F.create_map().cast("map<string,string>")).alias("cells"))
    )
