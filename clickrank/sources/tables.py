"""Reading tables against declared schemas.

A source column must exist and hold a type that reads as the declared one
without loss (same type, or a widening such as int to bigint). Anything else
fails the read and names the column. Extra source columns are ignored, and
because the result is a plain projection Catalyst still prunes unused
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.schemas import TABLE_SCHEMAS

# Source types that widen to each declared type without loss.
_LOSSLESS = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType),
    T.FloatType: (T.FloatType,),
    T.StringType: (T.StringType,),
    T.TimestampType: (T.TimestampType,),
    T.DateType: (T.DateType,),
    T.BooleanType: (T.BooleanType,),
    T.BinaryType: (T.BinaryType,),
}


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with an incompatible type."""


def conform(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Project ``df`` onto ``schema``, failing on a missing or lossy column."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{source}: missing declared column {field.name!r}")
        src = have[field.name]
        allowed = _LOSSLESS.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(src, allowed):
            raise SchemaMismatch(
                f"{source}: column {field.name!r} has type {src.simpleString()}, "
                f"which does not read as {field.dataType.simpleString()} without loss"
            )
        c = F.col(field.name)
        cols.append(c if src == field.dataType else c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table at ``path`` and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema, source=path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, catalogue_name: str | None = None) -> DataFrame:
    """Read one of the job's input tables: the catalogue's table of that name, or ``<data_dir>/<name>.parquet``."""
    if catalogue_name:
        return conform(spark.read.table(catalogue_name), TABLE_SCHEMAS[name], source=catalogue_name)
    return read_declared(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
