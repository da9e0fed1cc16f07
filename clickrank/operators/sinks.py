"""Writing keyed tables: merges (upserts), binary keys and salted keys.

A keyed table is rewritten, never updated in place: the merge of the old
table and an update is written to a new location chosen by the caller, so a
job never overwrites what it reads, and a rerun after a failure writes the
same table again. An update sets the named cells of its keys; a NULL in the
update leaves the old cell, and rows and cells it does not name stay as
they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.functions.cells import format_list, int_key_bytes, salted_key


def unique_keys(update: DataFrame, key: str = "row_key") -> DataFrame:
    """The update with one row per key; a repeated key fails the job by name.

    The check is an aggregate on the key, so the following merge join reuses
    its partitioning instead of shuffling the update again.
    """
    cells = [c for c in update.columns if c != key]
    grouped = update.groupBy(key).agg(
        F.count(F.lit(1)).alias("_copies"), *[F.first(c, ignorenulls=False).alias(c) for c in cells]
    )
    return grouped.where(
        F.when(
            F.col("_copies") > 1,
            F.raise_error(F.concat(F.lit("update holds key twice: "), F.col(key).cast("string"))),
        ).otherwise(F.lit(True))
    ).drop("_copies")


def merge_cells(target: DataFrame, update: DataFrame, key: str = "row_key", update_unique: bool = False) -> DataFrame:
    """Upsert ``update`` into ``target`` on ``key``.

    Result: one row per key of either side; the update's non-NULL cells win.
    Cells only the target has keep their value; cells only the update has
    are NULL for untouched rows. Keys match exactly. A key repeated in the
    update fails the job, unless ``update_unique`` states that the update
    was built by grouping on the key (unique by construction).
    """
    upd = update if update_unique else unique_keys(update, key)
    t_cells = [c for c in target.columns if c != key]
    u_cells = [c for c in upd.columns if c != key]
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in t_cells])
    u = upd.select(key, *[F.col(c).alias(f"_u_{c}") for c in u_cells])
    joined = t.join(u, key, "full")
    out = [F.col(key)]
    for c in t_cells + [c for c in u_cells if c not in t_cells]:
        if c in u_cells and c in t_cells:
            out.append(F.coalesce(F.col(f"_u_{c}"), F.col(f"_t_{c}")).alias(c))
        elif c in u_cells:
            out.append(F.col(f"_u_{c}").alias(c))
        else:
            out.append(F.col(f"_t_{c}").alias(c))
    return joined.select(*out)


def list_cells(lists: DataFrame, cell: str, key: str = "uid") -> DataFrame:
    """``(row_key, <cell>)`` update rows from ``(uid, itemlist)`` lists, in stored text form."""
    return lists.select(F.col(key).cast("string").alias("row_key"), format_list("itemlist").alias(cell))


def int_keyed(update: DataFrame, key: str = "row_key") -> DataFrame:
    """Re-key an update under 4-byte big-endian binary keys (low 32 bits).

    A key that is not a 64-bit integer fails the job by name; two keys that
    share the same 4 bytes fail it naming both.
    """
    as_int = F.trim(F.col(key)).try_cast("bigint")
    checked = update.where(
        F.when(
            as_int.isNull() | ~F.trim(F.col(key)).rlike(r"^[+-]?[0-9]+\z"),
            F.raise_error(F.concat(F.lit("row key is not an integer: "), F.coalesce(F.col(key), F.lit("NULL")))),
        ).otherwise(F.lit(True))
    )
    cells = [c for c in update.columns if c != key]
    keyed = checked.select(F.col(key).alias("_source_key"), int_key_bytes(as_int).alias("row_key"), *cells)
    grouped = keyed.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.array_sort(F.collect_set("_source_key")).alias("_sources"),
        *[F.first(c).alias(c) for c in cells],
    )
    return grouped.where(
        F.when(
            F.col("_copies") > 1,
            F.raise_error(F.concat(F.lit("row keys collide in 4 bytes: "), F.array_join("_sources", ", "))),
        ).otherwise(F.lit(True))
    ).select("row_key", *cells)


def salt_keys(table: DataFrame, run_millis: int, parts: list[str], keep_source: str | None = None) -> DataFrame:
    """Prefix ``row_key`` = MD5 of ``"<run_millis>:<parts...>"`` (repeatable per run time)."""
    cols = [c for c in table.columns if c != "row_key"]
    out = [salted_key(run_millis, *parts).alias("row_key")]
    if keep_source:
        out.append(F.col("row_key").alias(keep_source))
    return table.select(*out, *cols)


def write_keyed(df: DataFrame, path: str, key: str = "row_key") -> DataFrame:
    """Write a keyed table with each file sorted by key; return it read back.

    Sorted files carry tight per-row-group key statistics, so key-range
    scans and lookups skip the row groups that cannot match. Sorting within
    each task's output avoids a global range shuffle of the table. Fails if
    ``path`` already exists.
    """
    df.sortWithinPartitions(key).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a plain table to a new location and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
