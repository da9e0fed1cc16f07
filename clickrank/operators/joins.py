"""Join strategies that stay safe when one key holds a large share of rows.

``lookup_join`` attaches a lookup table (profiles, catalogue) to a large fact
table on one key:

* If the lookup side is proven small (a bounded row count, checked with a
  limited count), it is broadcast and the fact side never shuffles, so no
  fact key can overload a task.
* Otherwise both sides shuffle on the key, and adaptive execution divides a
  partition that a hot key makes large among several tasks.
* Streams, and sessions without adaptive execution, shuffle on the key and a
  sub-key instead. A fact row's sub-key comes from a hash of the row and every lookup
  row has a copy for each sub-key, so a hot key's rows go to many tasks.

Nothing is counted first: the fact table is read once. Shuffle joins are asked for by
a hint. Spark would otherwise judge a lookup table by the size of its compressed file
and might send millions of rows through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side broadcast without a shuffle join, in rows. A job may broadcast three
# at once, and the driver holds each one several times (up to 150 bytes a row) while it builds them.
BROADCAST_MAX_ROWS = 200_000
# Tasks that one key's rows are spread over in a shuffle join; the lookup side is sent as often.
SUB_KEYS = 32
# A fact key is hot when it holds at least this many rows and more than one
# shuffle partition's fair share.
HOT_KEY_MIN_ROWS = 100_000


# Inputs scanning in at most this many splits may be redistributed; each
# split holds at most one file-split's bytes, so this bounds what is moved.
SPREAD_MAX_SOURCE_SPLITS = 16


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least the cluster's parallelism, if it is small.

    A table stored as a few unsplittable files scans in a few tasks, and
    every map-side stage after it (decoding, broadcast joins, model passes)
    would run at that width. Such an input (at most
    ``SPREAD_MAX_SOURCE_SPLITS`` splits) is redistributed round-robin once.
    A large input already scans in many splits and is left alone, so this
    never adds a shuffle of a big table.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits <= SPREAD_MAX_SOURCE_SPLITS and splits * 2 <= target:
        return df.repartition(target)
    return df


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, small: bool | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven within ``max_rows``, else one for a shuffle join.

    ``small`` passes a bound the caller has already proven (for example
    from the row count of the table ``df`` filters), skipping the check.
    """
    if small is None:
        small = has_at_most(df, max_rows)
    return F.broadcast(df) if small else df.hint("merge")


def _splits_hot_keys(fact: DataFrame) -> bool:
    """Whether Spark itself divides a hot key's partition of a shuffle join among tasks."""
    settings = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return not fact.isStreaming and all(fact.sparkSession.conf.get(name).lower() == "true" for name in settings)


def hot_keys_from_counts(
    counts: DataFrame,
    key: str,
    count: str,
    min_rows: int = HOT_KEY_MIN_ROWS,
) -> list:
    """Hot key values from a table of per-key row counts.

    A key is hot when its count is at least ``min_rows`` and at least the
    total divided by the shuffle partition count, so there are never more
    hot keys than shuffle partitions.
    """
    stats = counts.agg(F.sum(count).alias("total"), F.max(count).alias("top")).first()
    if stats is None or stats["top"] is None:
        return []
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    threshold = max(min_rows, -(-int(stats["total"]) // max(partitions, 1)))
    if stats["top"] < threshold:
        return []
    rows = counts.where(F.col(count) >= threshold).collect()
    return [r[key] for r in rows]


def hot_keys(
    fact: DataFrame,
    key: str,
    min_rows: int = HOT_KEY_MIN_ROWS,
) -> list:
    """Key values of ``fact`` holding more than a fair share of rows.

    Counting is a partially aggregated group-by on the key column alone.
    """
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return hot_keys_from_counts(counts, key, "_n", min_rows)


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    how: str = "inner",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    fact_unique: bool = False,
    lookup_small: bool | None = None,
    sub_keys: int = SUB_KEYS,
) -> DataFrame:
    """Equi-join ``fact`` with ``lookup`` on ``key`` without a hot-key straggler.

    ``how`` is ``inner`` or ``left`` (fact rows kept). Set ``fact_unique``
    when the fact side has one row per key, which rules out hot keys.
    ``lookup_small`` passes an already proven size bound of the lookup side. Where
    Spark doesn't divide a hot key's rows itself, they are spread over ``sub_keys``
    tasks at most; equal rows stay together.
    """
    if lookup_small is None:
        lookup_small = has_at_most(lookup, broadcast_max_rows)
    if lookup_small:
        return fact.join(F.broadcast(lookup), key, how)
    if fact_unique or _splits_hot_keys(fact):
        return fact.join(lookup.hint("merge"), key, how)
    spread_fact = fact.withColumn("_sub_key", F.pmod(F.xxhash64(*fact.columns), F.lit(sub_keys)))
    copies = lookup.withColumn("_sub_key", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(sub_keys - 1).cast("bigint"))))
    return spread_fact.join(copies.hint("merge"), [key, "_sub_key"], how).drop("_sub_key")
