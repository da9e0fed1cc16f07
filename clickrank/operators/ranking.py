"""Per-member ranking, top-k and ordered list building.

All of these order a member's scored candidates by descending score (the
model's linear margin; equivalently ascending no-click probability), with
the item id breaking ties where an order must be total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.operators.joins import HOT_KEY_MIN_ROWS, hot_keys

# Score ranges a hot member's rows are split into for ranking.
RANK_SPLITS = 64


def score_ranges(rows: DataFrame, score: str, key: str, splits: int = RANK_SPLITS) -> DataFrame:
    """Add ``_range`` to rows of a few hot members: 0 holds the highest scores.

    Cut points are approximate quantiles of each member's scores (a
    mergeable sketch, so computing them never gathers a member's rows in
    one place). A range number is the count of cut points above the score,
    so equal scores always share a range and every row of range ``r`` scores
    strictly higher than every row of a later range.
    """
    probs = [i / splits for i in range(1, splits)]
    cuts = rows.groupBy(key).agg(F.percentile_approx(score, probs, 10_000).alias("_cuts"))
    # Worked out once: the rows of the few hot members must meet the same cuts wherever the plan reads them.
    cuts = rows.sparkSession.createDataFrame(cuts.collect(), cuts.schema)
    return (
        rows.join(F.broadcast(cuts), key)
        .withColumn("_range", F.size(F.filter("_cuts", lambda c: c > F.col(score))))
        .drop("_cuts")
    )


def rank_per_user(
    scored: DataFrame,
    score: str = "margin",
    key: str = "uid",
    hot_min_rows: int = HOT_KEY_MIN_ROWS,
    splits: int = RANK_SPLITS,
    hot: list | None = None,
) -> DataFrame:
    """Add ``rank``: 1 + the number of the member's rows with a strictly higher score.

    Equal scores share a rank and leave a gap (scores 3, 3, 1 rank 1, 1, 3).

    Most members are ranked with one window per member. A member holding
    more rows than a task should sort alone is split into score ranges
    (:func:`score_ranges`): each range is ranked in its own task and shifted
    by the number of rows in the higher ranges, which is exact. ``hot``
    names the hot members when the caller already knows them (for example
    from stored list lengths); otherwise they are counted here.
    """
    by_member = Window.partitionBy(key).orderBy(F.desc(score))
    if hot is None:
        hot = hot_keys(scored, key, hot_min_rows)
    if not hot:
        return scored.withColumn("rank", F.rank().over(by_member).cast("int"))
    is_hot = F.col(key).isin(hot)
    cold = scored.where(~is_hot | F.col(key).isNull()).withColumn("rank", F.rank().over(by_member).cast("int"))

    split = score_ranges(scored.where(is_hot), score, key, splits)
    sizes = split.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_range = Window.partitionBy(key, "_range").orderBy(F.desc(score))
    ranked_hot = (
        split.join(F.broadcast(offsets), [key, "_range"])
        .withColumn("rank", (F.rank().over(in_range) + F.col("_offset")).cast("int"))
        .drop("_range", "_offset")
    )
    return cold.unionByName(ranked_hot)


def top_k_per_user(scored: DataFrame, k: int = 3, score: str = "margin", key: str = "uid") -> DataFrame:
    """Keep each member's ``k`` best rows (score descending, item id ascending).

    Adds ``position`` 1..k without gaps; a repeated candidate takes two
    positions. Spark plans the filtered ``row_number`` as a window group
    limit, trimming each member to ``k`` rows before the shuffle, so a member
    with a huge list costs no more than ``k`` rows per map task.
    """
    w = Window.partitionBy(key).orderBy(F.desc(score), F.asc("itemid"))
    return scored.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)


def _sorted_ids(score: str):
    pairs = F.collect_list(F.struct((-F.col(score)).alias("s"), F.col("itemid").alias("i")))
    return F.array_sort(pairs).getField("i")


def ordered_item_lists(
    scored: DataFrame,
    score: str = "margin",
    key: str = "uid",
    hot_min_rows: int = HOT_KEY_MIN_ROWS,
    splits: int = RANK_SPLITS,
    hot: list | None = None,
) -> DataFrame:
    """One ``(uid, itemlist)`` row per member, items by score descending then item id.

    The order is built inside the aggregate by sorting (score, item) pairs,
    never by relying on a sort placed before ``collect_list``. Repeated
    items stay, next to each other.

    A member's list is one value, but its sort need not run in one task: a
    hot member's rows are cut into score ranges (:func:`score_ranges`),
    each range is sorted in its own group, and the sorted pieces are then
    concatenated in range order. ``hot`` works as in :func:`rank_per_user`.
    """
    if hot is None:
        hot = hot_keys(scored, key, hot_min_rows)
    if not hot:
        return scored.groupBy(key).agg(_sorted_ids(score).alias("itemlist"))
    is_hot = F.col(key).isin(hot)
    cold = scored.where(~is_hot | F.col(key).isNull()).groupBy(key).agg(_sorted_ids(score).alias("itemlist"))
    pieces = score_ranges(scored.where(is_hot), score, key, splits).groupBy(key, "_range").agg(
        _sorted_ids(score).alias("_piece")
    )
    joined = pieces.groupBy(key).agg(
        F.flatten(
            F.array_sort(F.collect_list(F.struct(F.col("_range").alias("r"), F.col("_piece").alias("p")))).getField("p")
        ).alias("itemlist")
    )
    return cold.unionByName(joined)


def positioned_item_lists(rows: DataFrame, key: str = "uid") -> DataFrame:
    """One ``(uid, itemlist)`` row per member from rows carrying ``position``."""
    pairs = F.collect_list(F.struct(F.col("position").alias("p"), F.col("itemid").alias("i")))
    return rows.groupBy(key).agg(F.array_sort(pairs).getField("i").alias("itemlist"))


def ascending_item_lists(pairs: DataFrame, key: str = "uid") -> DataFrame:
    """One ``(uid, itemlist)`` row per member with item ids ascending, repeats kept."""
    return pairs.groupBy(key).agg(F.array_sort(F.collect_list("itemid")).alias("itemlist"))


def sort_by_user(df: DataFrame, key: str = "uid") -> DataFrame:
    """Global sort by member id as text (``"10"`` before ``"2"``), then by item id.

    The item id lets the sort's ranges cut through a member with many rows.
    """
    return df.orderBy(F.col(key).cast("string"), *(c for c in df.columns if c == "itemid"))
