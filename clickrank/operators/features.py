"""Labelled plays, training rows and candidate feature rows.

The two feature tables share one layout: ``itemid``, ``uid``, (``label``),
then the 18 model slots ``user_feature1..5`` and ``item_feature1..13`` in the
fixed order of :data:`clickrank.schemas.FEATURE_SLOTS`. Identifier columns
such as ``area_id`` or ``actor_id`` enter the model as raw numbers, exactly as
stored; the model is linear with no crossed features, so user features shift
a member's probabilities but never change the order of that member's items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.functions.cells import click_label
from clickrank.operators.joins import bounded_broadcast, lookup_join
from clickrank.schemas import CLICK_THRESHOLD_SECONDS, SLOT_SOURCES
from clickrank.sources.candidates import explode_candidates


def known_members(actions: DataFrame) -> DataFrame:
    """Plays of identified members: drops NULL and the anonymous member -1."""
    return actions.where(F.col("member_id").isNotNull() & (F.col("member_id") != -1))


def label_plays(
    actions: DataFrame,
    catalogue: DataFrame,
    threshold: int = CLICK_THRESHOLD_SECONDS,
    keep: tuple[str, ...] = (),
    catalogue_small: bool | None = None,
) -> DataFrame:
    """Label each identified play as click (1) or not (0) by its length.

    Asset codes resolve to video ids by exact match (case and spaces count);
    an unmatched play drops, and a code held by two videos gives two rows.
    ``click`` is NULL for an unknown duration. Extra action columns named in
    ``keep`` (such as ``action_time``) are carried along.

    The catalogue is broadcast when its size is proven small, so popular
    videos never concentrate the play log in one task.
    """
    plays = known_members(actions).select("member_id", "parent_asset_id", "play_duration", *keep)
    videos = catalogue.select(F.col("id").alias("itemid"), F.col("asset_id").alias("parent_asset_id"))
    matched = plays.join(bounded_broadcast(videos, small=catalogue_small), "parent_asset_id")
    return matched.select(
        F.col("member_id").cast("string").alias("uid"),
        F.col("itemid").cast("bigint").alias("itemid"),
        click_label("play_duration", threshold).alias("click"),
        *keep,
    )


def feature_slots() -> list:
    """The decoded profile columns under the model's slot names, in their order."""
    return [F.col(src).alias(slot) for slot, src in SLOT_SOURCES.items()]


def attach_features(
    pairs: DataFrame,
    users: DataFrame,
    items: DataFrame,
    users_small: bool | None = None,
    items_small: bool | None = None,
) -> DataFrame:
    """Inner-join member and item features onto ``(uid, itemid, ...)`` rows.

    Pairs whose member or item has no usable profile drop; two item profiles
    for one id give two rows. ``users_small`` / ``items_small`` pass proven
    size bounds of the profile tables.
    """
    with_users = lookup_join(pairs, users, "uid", lookup_small=users_small)
    return lookup_join(with_users, items, "itemid", lookup_small=items_small)


def build_training_set(
    labelled: DataFrame,
    users: DataFrame,
    items: DataFrame,
    keep: tuple[str, ...] = (),
    users_small: bool | None = None,
    items_small: bool | None = None,
) -> DataFrame:
    """Training rows: ``itemid, uid, label`` and the 18 slots for each labelled play.

    Plays with an unknown label drop, as do plays without usable profiles.
    Repeated plays stay separate rows.
    """
    rows = labelled.where(F.col("click").isNotNull()).withColumnRenamed("click", "label")
    joined = attach_features(rows, users, items, users_small, items_small)
    return joined.select(*keep, "itemid", "uid", "label", *feature_slots())


def build_candidate_features(
    lists: DataFrame,
    users: DataFrame,
    items: DataFrame,
    users_small: bool | None = None,
    items_small: bool | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Candidate rows: ``itemid, uid`` and the 18 slots for each stored candidate.

    Lists join member profiles before they are exploded: both sides then
    hold one row per member, so a member with a huge list cannot skew the
    join. Items join after the explode.
    """
    with_users = lookup_join(
        lists.where(F.col("itemlist").isNotNull()), users, "uid", fact_unique=True, lookup_small=users_small
    )
    pairs = with_users.select("*", F.explode("itemlist").alias("itemid")).drop("itemlist")
    joined = lookup_join(pairs, items, "itemid", lookup_small=items_small)
    return joined.select(*keep, "itemid", "uid", *feature_slots())


def enrich_candidates_strict(
    lists: DataFrame,
    users: DataFrame,
    items: DataFrame,
    users_small: bool | None = None,
    items_small: bool | None = None,
) -> DataFrame:
    """Like :func:`build_candidate_features`, but a candidate without a usable
    member or item profile fails the job, naming its uid and itemid.

    The check sits in a filter, so every action over the result enforces it.
    """
    pairs = explode_candidates(lists.where(F.col("itemlist").isNotNull()))
    users_m = users.withColumn("_user_found", F.lit(True))
    items_m = items.withColumn("_item_found", F.lit(True))
    with_users = lookup_join(pairs, users_m, "uid", how="left", lookup_small=users_small)
    joined = lookup_join(with_users, items_m, "itemid", how="left", lookup_small=items_small)
    missing = F.col("_user_found").isNull() | F.col("_item_found").isNull()
    message = F.concat(
        F.lit("candidate without a usable profile: uid="),
        F.col("uid"),
        F.lit(" itemid="),
        F.col("itemid").cast("string"),
        F.when(F.col("_user_found").isNull(), F.lit(" (member profile)")).otherwise(F.lit(" (item profile)")),
    )
    checked = joined.where(F.when(missing, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select("itemid", "uid", *feature_slots())

