"""Decoding the keyed profile tables into typed model features.

Profile cells are stored as text. A row is usable only when every cell
decodes; unusable rows are set aside in a quarantine output that names the
key and each failing column, or fail the job in strict mode. Decoding is a
map-only projection: no shuffle, and the quarantine is a filter over the same
scan.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.functions.cells import decode_bigint_key, decode_float, decode_int
from clickrank.schemas import ITEM_PROFILE_CELLS, USER_PROFILE_CELLS


class Decoded(NamedTuple):
    """Usable rows and the quarantined rest (``row_key``, ``failed_columns``)."""

    usable: DataFrame
    quarantine: DataFrame



def _failed_columns(checks: list[tuple[str, Column]]) -> Column:
    """Array of the column names whose decoded value is NULL (empty when none).

    Built with ``concat_ws`` (which skips NULLs) and ``split`` so that it
    stays in generated code.
    """
    names = F.concat_ws(",", *[F.when(v.isNull(), F.lit(name)) for name, v in checks])
    return F.when(names == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(names, ","))


def _all_decoded(checks: list[tuple[str, Column]]) -> Column:
    ok = F.lit(True)
    for _, v in checks:
        ok = ok & v.isNotNull()
    return ok


def _split(decoded: DataFrame, out_cols: list[str], strict: bool, source: str) -> Decoded:
    usable = decoded.where(F.col("_usable")).select(*out_cols)
    quarantine = decoded.where(~F.col("_usable")).select("row_key", "failed_columns")
    if strict:
        # Lazy: the first unusable row fails whatever action reads the output.
        usable = decoded.where(
            F.when(
                ~F.col("_usable"),
                F.raise_error(
                    F.concat(
                        F.lit(f"{source}: undecodable row_key="),
                        F.coalesce(F.col("row_key"), F.lit("NULL")),
                        F.lit(" columns="),
                        F.array_join("failed_columns", ","),
                    )
                ),
            ).otherwise(F.lit(True))
        ).select(*out_cols)
    return Decoded(usable, quarantine)


def decode_user_profiles(profiles: DataFrame, strict: bool = False) -> Decoded:
    """Decode user profile rows to ``uid`` and five int features.

    ``uid`` is the row key unchanged (not trimmed). The stored ``type`` cell
    becomes ``user_type``.
    """
    checks = [(c, decode_int(c)) for c in USER_PROFILE_CELLS]
    renamed = {"type": "user_type"}
    decoded = profiles.select(
        F.col("row_key"),
        F.col("row_key").alias("uid"),
        *[v.alias(renamed.get(c, c)) for c, v in checks],
        _all_decoded(checks).alias("_usable"),
        _failed_columns(checks).alias("failed_columns"),
    )
    out = ["uid"] + [renamed.get(c, c) for c in USER_PROFILE_CELLS]
    return _split(decoded, out, strict, "user_profile")


def decode_item_profiles(profiles: DataFrame, strict: bool = False) -> Decoded:
    """Decode item profile rows to numeric ``itemid``, float ``star`` and 12 ints.

    The key is trimmed digits (``0012345`` is item 12345). The stored
    ``type`` cell becomes ``item_type``. Two usable rows with the same item id
    both stay.
    """
    checks = [("row_key", decode_bigint_key("row_key"))]
    for c in ITEM_PROFILE_CELLS:
        checks.append((c, decode_float(c) if c == "star" else decode_int(c)))
    renamed = {"row_key": "itemid", "type": "item_type"}
    decoded = profiles.select(
        F.col("row_key"),
        *[v.alias(renamed.get(c, c)) for c, v in checks],
        _all_decoded(checks).alias("_usable"),
        _failed_columns(checks).alias("failed_columns"),
    )
    out = ["itemid"] + [renamed.get(c, c) for c in ITEM_PROFILE_CELLS]
    return _split(decoded, out, strict, "item_profile")


def audit_profile_cells(user_profiles: DataFrame, item_profiles: DataFrame) -> DataFrame:
    """One row per stored profile cell (or item key) that fails to decode.

    Columns: ``source``, ``row_key``, ``column_name`` (as stored), ``raw``.
    """

    def cells(df: DataFrame, source: str, checks: list[tuple[str, Column]]) -> DataFrame:
        entries = F.array(
            *[
                F.when(v.isNull(), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw")))
                for name, v in checks
            ]
        )
        return (
            df.select(F.lit(source).alias("source"), "row_key", F.explode(entries).alias("cell"))
            .where(F.col("cell").isNotNull())
            .select("source", "row_key", "cell.column_name", "cell.raw")
        )

    user_checks = [(c, decode_int(c)) for c in USER_PROFILE_CELLS]
    item_checks = [("row_key", decode_bigint_key("row_key"))] + [
        (c, decode_float(c) if c == "star" else decode_int(c)) for c in ITEM_PROFILE_CELLS
    ]
    return cells(user_profiles, "user_profile", user_checks).unionByName(
        cells(item_profiles, "item_profile", item_checks)
    )
