"""The ranking job's input tables, read once per job with declared schemas.

``JobInputs`` reads the six tables from one folder (``<name>.parquet``
each) and derives the shared intermediate frames lazily: decoded profiles,
parsed candidate lists, labelled plays, training rows and candidate rows.
Nothing here runs a Spark job until an action does, except one size check
per lookup table (its stored row count, a bound on any filter of it) that
decides whether it may be broadcast.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators import features as feat
from pyspark.sql import functions as F

from clickrank.operators.joins import (
    BROADCAST_MAX_ROWS,
    HOT_KEY_MIN_ROWS,
    has_at_most,
    hot_keys_from_counts,
    spread,
)
from clickrank.schemas import CLICK_THRESHOLD_SECONDS, LIST_PREFIX, LIST_SUFFIX
from clickrank.sources.candidates import ParsedLists, parse_list_cells
from clickrank.sources.profiles import Decoded, decode_item_profiles, decode_user_profiles
from clickrank.sources.tables import read_table


class JobInputs:
    """Input tables of one job run.

    With ``cache_lookups`` the decoded profile tables, when proven small
    enough to broadcast, are persisted so the training and candidate sides
    decode them once; use the object as a context manager so they are
    released when the job's writes are done. ``tables`` names inputs that are
    read from the catalogue instead of the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        threshold: int = CLICK_THRESHOLD_SECONDS,
        cache_lookups: bool = False,
        tables: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.threshold = threshold
        self.cache_lookups = cache_lookups
        self.table_names = tables or {}
        self._persisted: list[DataFrame] = []

    def __enter__(self) -> "JobInputs":
        return self

    def __exit__(self, *exc) -> None:
        self.release()

    def release(self) -> None:
        """Unpersist what this object persisted."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    def _lookup(self, decoded: Decoded, table: str) -> Decoded:
        if self.cache_lookups and self.small(table):
            usable = decoded.usable.persist()
            self._persisted.append(usable)
            return Decoded(usable, decoded.quarantine)
        return decoded

    def table(self, name: str) -> DataFrame:
        """Table ``name``, read (and its footer checked) once per job."""
        tables = self.__dict__.setdefault("_tables", {})
        if name not in tables:
            tables[name] = read_table(self.spark, self.data_dir, name, self.table_names.get(name))
        return tables[name]

    LOOKUP_TABLES = ("video_content", "user_profile", "item_profile")

    def small(self, name: str) -> bool:
        """Whether table ``name`` (and so any filter of it) may be broadcast.

        The lookup tables are checked together in one job: each contributes
        at most ``BROADCAST_MAX_ROWS + 1`` rows to a union that is counted
        per table.
        """
        cache = self.__dict__.setdefault("_small", {})
        if name not in cache:
            names = [n for n in self.LOOKUP_TABLES if n not in cache] if name in self.LOOKUP_TABLES else [name]
            if len(names) == 1:
                cache[name] = has_at_most(self.table(name), BROADCAST_MAX_ROWS)
            else:
                parts = [self.table(n).limit(BROADCAST_MAX_ROWS + 1).select(F.lit(n).alias("_t")) for n in names]
                union = parts[0]
                for part in parts[1:]:
                    union = union.unionByName(part)
                counts = {r["_t"]: r["n"] for r in union.groupBy("_t").agg(F.count(F.lit(1)).alias("n")).collect()}
                for n in names:
                    cache[n] = counts.get(n, 0) <= BROADCAST_MAX_ROWS
        return cache[name]

    @cached_property
    def actions(self) -> DataFrame:
        return spread(self.table("user_action"))

    @cached_property
    def catalogue(self) -> DataFrame:
        return self.table("video_content")

    @cached_property
    def user_decoding(self) -> Decoded:
        return self._lookup(decode_user_profiles(self.table("user_profile")), "user_profile")

    @cached_property
    def item_decoding(self) -> Decoded:
        return self._lookup(decode_item_profiles(self.table("item_profile")), "item_profile")

    @property
    def users(self) -> DataFrame:
        return self.user_decoding.usable

    @property
    def items(self) -> DataFrame:
        return self.item_decoding.usable

    def candidate_parsing(self, strategy: str = "als") -> ParsedLists:
        return parse_list_cells(spread(self.table("recall_history")), strategy)

    @cached_property
    def candidate_lists(self) -> DataFrame:
        return self.candidate_parsing("als").lists

    @cached_property
    def hot_candidate_members(self) -> list:
        """Members whose stored list alone exceeds a fair share of all candidates.

        A member's scored rows are bounded by its list length (times the few
        profiles an item id can have), so list lengths, read in one pass over
        the list table, find the members whose ranking must be split.

        First a cheaper bound: every id takes at least one digit and one
        separator, so the longest stored cell caps any list's length. When
        even that cap is below the hot threshold no member can be hot and the
        lists need not be parsed for this.
        """
        longest = self.table("recall_history").agg(F.max(F.length("als"))).first()[0] or 0
        cap = (longest - len(LIST_PREFIX) - len(LIST_SUFFIX) + 1) // 2
        if cap < HOT_KEY_MIN_ROWS:
            return []
        sizes = self.candidate_lists.where(F.col("itemlist").isNotNull()).select(
            "uid", F.size("itemlist").alias("_n")
        )
        return hot_keys_from_counts(sizes, "uid", "_n")

    def labelled(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return feat.label_plays(
            self.actions, self.catalogue, self.threshold, keep=keep, catalogue_small=self.small("video_content")
        )

    def training(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return feat.build_training_set(
            self.labelled(keep),
            self.users,
            self.items,
            keep=keep,
            users_small=self.small("user_profile"),
            items_small=self.small("item_profile"),
        )

    def candidates(self, strategy: str = "als") -> DataFrame:
        return feat.build_candidate_features(
            self.candidate_lists if strategy == "als" else self.candidate_parsing(strategy).lists,
            self.users,
            self.items,
            users_small=self.small("user_profile"),
            items_small=self.small("item_profile"),
        )
