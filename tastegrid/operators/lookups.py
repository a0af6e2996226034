"""Skew-aware joins of a large DataFrame to a lookup table with one row per key."""

import math
import re
from collections.abc import Mapping
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.runtime.limits import (
    Limits,
    estimate_hashed_row_bytes,
    is_broadcast_by_spark,
    is_plain_scan,
)
from tastegrid.runtime.scratch import materialize, scratch_scope

SAMPLE_FRACTION = 0.01

# A key with fewer sampled rows than this is too small to overload a task, regardless of its share.
_MIN_SAMPLED_ROWS = 3
# Types that cannot be hashed, or whose exact bits or element order may change on a task retry.
_UNSALTABLE_TYPES = re.compile("double|float|array|map|variant")


class HotKeys:
    """Skewed values of ``key``, including null, with over a quarter of the average rows per task.

    They are detected lazily from a sample of ``rows``. There can be at most four per task, which
    bounds the data collected and broadcast. They affect only a join's plan, never its result.
    """

    def __init__(self, rows: DataFrame, key: str, fraction: float = SAMPLE_FRACTION):
        self._rows = rows
        self._key = key
        self._fraction = fraction

    @classmethod
    def of_sides(
        cls, pairs: DataFrame, fraction: float = SAMPLE_FRACTION
    ) -> dict[str, Self]:
        """Return the hot keys of ``user_id`` and ``song_id``, keyed by column name."""
        return {key: cls(pairs, key, fraction) for key in ("user_id", "song_id")}

    @cached_property
    def salts(self) -> DataFrame | None:
        """The hash and salt bucket count of each hot key, or None if there are no hot keys."""
        spark = self._rows.sparkSession
        hashes = self._rows.select(F.xxhash64(self._key).alias("_hot_hash"))
        with scratch_scope(spark):
            sample = materialize(hashes.sample(self._fraction, seed=0))
            rows_per_task = sample.count() / Limits.of(spark).shuffle_tasks
            threshold = max(rows_per_task / 4, _MIN_SAMPLED_ROWS)
            counts = (
                sample.groupBy("_hot_hash")
                .count()
                .where(F.col("count") > threshold)
                .collect()
            )
        hot_keys = [
            (key_hash, math.ceil(count / threshold)) for key_hash, count in counts
        ]
        return (
            create_small_dataframe(spark, hot_keys, "_hot_hash bigint, _salts int")
            if hot_keys
            else None
        )


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    size: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``lookup_df`` to ``rows``, using a broadcast or key salting to avoid skew.

    A small lookup table is broadcast; if its rows are fixed-width, pass the row count as ``size``
    to check whether it fits. Otherwise rows with hot keys are salted and the matching lookup rows
    are replicated for each salt. Detecting hot keys recomputes the lineage of ``rows``. If that is
    expensive or the join is repeated, pass the ``hot`` keys of a materialized table with a similar
    key distribution.
    """
    broadcast_limit = Limits.of(rows.sparkSession).broadcast_bytes
    if (
        size is not None
        and size * estimate_hashed_row_bytes(lookup_df) <= broadcast_limit
    ):
        return rows.join(F.broadcast(lookup_df), key, how)
    salts = (
        None if is_broadcast_by_spark(lookup_df) else (hot or HotKeys(rows, key)).salts
    )
    if salts is None:
        return rows.join(lookup_df, key, how)

    def add_salt_counts(df: DataFrame) -> DataFrame:
        is_hot = F.xxhash64(F.col(key).cast(dict(rows.dtypes)[key])) == F.col(
            "_hot_hash"
        )
        return df.join(F.broadcast(salts), is_hot, "left").fillna(1, "_salts")

    stable_columns = [
        name for name, dtype in rows.dtypes if not _UNSALTABLE_TYPES.search(dtype)
    ]
    salt = F.when(
        F.col("_salts") > 1, F.pmod(F.hash(*stable_columns), "_salts")
    ).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted_df = add_salt_counts(rows).select(*rows.columns, salt.alias("_salt"))
    replicated_df = add_salt_counts(lookup_df).select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def join_side_lookups(
    pairs: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    how: str,
    has_duplicates: bool = False,
    hot: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Join ``pairs`` to ``users`` on ``user_id`` and then to ``songs`` on ``song_id``.

    Set ``has_duplicates`` if a pair can occur more than once. Distinct pairs have at most one row
    per song for each user, so with a small catalogue no user can be a hot key and skew detection is
    skipped. If sampling is needed and no ``hot`` keys are given, ``pairs`` is materialized first to
    avoid recomputing its lineage.
    """
    can_broadcast_songs = is_broadcast_by_spark(songs)
    if can_broadcast_songs and (not has_duplicates or is_broadcast_by_spark(users)):
        return pairs.join(users, "user_id", how).join(songs, "song_id", how)
    if hot is None:
        pairs = pairs if is_plain_scan(pairs) else materialize(pairs)
        hot = HotKeys.of_sides(pairs)
    pairs_with_users = look_up(pairs, users, "user_id", how, hot=hot["user_id"])
    return look_up(pairs_with_users, songs, "song_id", how, hot=hot["song_id"])
