"""Tables that are written again to the same place without deleting or overwriting anything.

Every write adds a copy, a folder ``written=<time>`` of its own, and Spark marks it
as finished with its last file (``_SUCCESS``). Reads take the latest finished copy. So a
write that was stopped part-way changes nothing for readers, and repeating it is all that
it takes. Old copies can be deleted at any time, by age.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def new_copy(path: str) -> str:
    """Where the next copy of the table at ``path`` goes."""
    return f"{path.rstrip('/')}/written={time.time_ns()}"


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern of the file system, in order of their names."""
    sc = spark.sparkContext
    glob = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    found = glob.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(glob)
    return sorted(status.getPath().toString() for status in found or [])


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that match ``pattern`` and hold a finished write, in order of their names."""
    return [marker.rsplit("/", 1)[0] for marker in folders(spark, f"{pattern.rstrip('/')}/_SUCCESS")]


def read_last_copy(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as its latest finished copy has it."""
    copies = finished_writes(spark, f"{path.rstrip('/')}/written=*")
    if not copies:
        raise FileNotFoundError(f"{path} has no finished copy")
    return spark.read.parquet(copies[-1])


def read_parts(spark: SparkSession, path: str, parts: list[str], schema: T.StructType | str) -> DataFrame:
    """Folders below ``path`` as one table, their names giving columns; no folders give no rows."""
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*parts)
