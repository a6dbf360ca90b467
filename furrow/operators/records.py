"""Key-based operations on the long table: deduplication, upserts and revision history.

The key is (normalised state, district, year, crop). The table does not record load order, so deduplication
keeps the greatest row per key, ordered by area, production and yield.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    rank,
    row_number,
    shiftright,
    struct,
    when,
)

from furrow.functions.names import state_key
from furrow.functions.numbers import all_of
from furrow.operators.ranking import max_row_per_key, may_be_skewed
from furrow.schemas import CROP_KEY, LONG_COLUMNS, MEASURES, RECORD_KEY
from furrow.workspace import materialize

# Spark sorts on a prefix of the first column, so the most selective key column goes first.
_SORTED_KEY = ["district", "state", "crop", "year"]
OFFSET_BLOCK_BITS = 19


def deduplicate_by_key(df: DataFrame, by: list[str] = MEASURES) -> DataFrame:
    """Normalise state names and keep the greatest row per key, ordered by the `by` columns."""
    return max_row_per_key(_normalise_states(df), _SORTED_KEY, by)


def harvests(records: DataFrame) -> DataFrame:
    """Return the rows used for analysis: those with finite, positive measures, deduplicated by key."""
    measures = map(col, MEASURES)
    return deduplicate_by_key(
        records.filter(all_of((value > 0) & (value < math.inf) for value in measures))
    )


def count_versions(records: DataFrame) -> DataFrame:
    """Return each key's versions (distinct combinations of measures), with their row counts in `copies`.

    `key_copies` and `versions` count the key's rows and versions, and `is_greatest` flags its greatest version.
    """
    # Adding zero normalises -0.0 to 0.0, matching groupBy behaviour.
    df = _normalise_states(records).select(
        *CROP_KEY, *((col(name) + 0).alias(name) for name in MEASURES)
    )
    is_skewed = may_be_skewed(df, CROP_KEY)
    return _count_versions_by_sorting(df.filter(~is_skewed)).unionByName(
        _count_versions_by_grouping(df.filter(is_skewed))
    )


def resolve(versions: DataFrame) -> DataFrame:
    """Reduce `count_versions` output to the greatest row per key, with total `copies` and distinct `versions`."""
    return versions.filter("is_greatest").select(
        *LONG_COLUMNS, col("key_copies").alias("copies"), "versions"
    )


def disputed_versions(versions: DataFrame) -> DataFrame:
    """Filter `count_versions` output to keys with conflicting versions, excluding keys that contain a null."""
    return (
        versions.filter(col("versions") > 1)
        .dropna(subset=CROP_KEY)
        .select(*LONG_COLUMNS, "copies")
    )


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the update with the highest `log_offset` for each key."""
    return deduplicate_by_key(updates_df, by=["log_offset", *MEASURES]).drop(
        "log_offset"
    )


def with_upsert_actions(updates_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Label each update as 'inserted', 'updated' or 'unchanged'. Both inputs must have unique keys."""
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    joined_df = _full_join_on_key(
        target_df.join(updates_df, _SORTED_KEY, "left_semi"), updates_df
    )
    return joined_df.select(*CROP_KEY, "new.*", action.alias("action"))


def diff_delivery(target_df: DataFrame, delivery_df: DataFrame) -> DataFrame:
    """Return the keys that a delivery would add, change or remove within the districts and years it covers."""
    new_df = materialize(deduplicate_by_key(delivery_df), "delivery")
    in_scope_df = _normalise_states(target_df).join(
        new_df.select(RECORD_KEY), RECORD_KEY, "left_semi"
    )
    old, new = col("old"), col("new")
    change = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    measure_cols = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in MEASURES
    ]
    diff_df = _full_join_on_key(
        max_row_per_key(in_scope_df, _SORTED_KEY, MEASURES), new_df
    ).filter(~old.eqNullSafe(new))
    return diff_df.select(*CROP_KEY, change.alias("change"), *measure_cols)


def build_revision_history(updates_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: numbered versions per key, each with the offset range in which it was current.

    A hot key can account for much of the log, so versions are first detected within blocks of offsets. A window
    over one row per key and block then reconciles versions across block boundaries.
    """
    starts_df = materialize(
        _find_version_starts_in_blocks(updates_df), "version-starts"
    )
    versions_df = starts_df.join(
        _summarise_block_boundaries(starts_df), [*_SORTED_KEY, "block"]
    )
    version_in_block = col("local_number") - col("continued")
    return versions_df.filter(version_in_block > 0).select(
        *CROP_KEY,
        (col("earlier_versions") + version_in_block).cast("int").alias("version"),
        "figures.*",
        col("log_offset").alias("from_offset"),
        coalesce("local_end", "later_change").alias("to_offset"),
    )


def _count_versions_by_sorting(df: DataFrame) -> DataFrame:
    """Count versions with window functions: one shuffle and one sort, but all rows of a key go to one task."""
    desc_window = Window.partitionBy(_SORTED_KEY).orderBy(*map(desc, MEASURES))
    unbounded_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Duplicates tie in this ordering, so a version spans the row numbers from its rank to the running count.
    ranked_df = df.withColumns(
        {
            "place": row_number().over(desc_window),
            "first_place": rank().over(desc_window),
            "last_place": count("*").over(desc_window),
        }
    )
    return ranked_df.filter(col("place") == col("first_place")).select(
        *LONG_COLUMNS,
        (col("last_place") - col("first_place") + 1).alias("copies"),
        F.max("last_place").over(unbounded_window).alias("key_copies"),
        count("*").over(unbounded_window).alias("versions"),
        (col("first_place") == 1).alias("is_greatest"),
    )


def _count_versions_by_grouping(df: DataFrame) -> DataFrame:
    """Count versions with groupBy: several shuffles, but pre-aggregates duplicates and spreads a key across tasks."""
    key = struct(*CROP_KEY)
    measures = struct(*MEASURES)
    versions_df = df.groupBy(LONG_COLUMNS).agg(count("*").alias("copies"))
    totals_df = versions_df.groupBy(CROP_KEY).agg(
        F.max(measures).alias("greatest"),
        F.sum("copies").alias("key_copies"),
        count("*").alias("versions"),
    )
    # Join on a struct so that keys containing nulls also match.
    joined_df = versions_df.join(
        totals_df.withColumn("key", key).drop(*CROP_KEY), key == col("key")
    )
    is_greatest = (measures == col("greatest")).alias("is_greatest")
    return joined_df.select(
        *LONG_COLUMNS, "copies", "key_copies", "versions", is_greatest
    )


def _find_version_starts_in_blocks(updates_df: DataFrame) -> DataFrame:
    offset = col("log_offset")
    measures = col("figures")
    block = shiftright(offset, OFFSET_BLOCK_BITS).alias("block")
    df = _normalise_states(updates_df).select(
        *CROP_KEY, offset, block, struct(*MEASURES).alias("figures")
    )
    block_window = Window.partitionBy(*_SORTED_KEY, "block").orderBy(
        offset, measures.desc()
    )
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Keep the greatest measures per key and offset, then drop rows whose measures match the previous row.
    for dedup_col in (offset, measures):
        flagged_df = df.withColumn(
            "is_repeat", dedup_col.eqNullSafe(lag(dedup_col).over(block_window))
        )
        df = flagged_df.filter(~col("is_repeat")).drop("is_repeat")
    return df.withColumns(
        {
            "local_number": row_number().over(block_window),
            "local_end": lead(offset).over(block_window),
            "local_count": count("*").over(unbounded_window),
            "closing_figures": last(measures).over(unbounded_window),
        }
    )


def _summarise_block_boundaries(starts_df: DataFrame) -> DataFrame:
    """Per key and block, flag a version `continued` from earlier, count prior versions and find the next change."""
    asc_window = Window.partitionBy(_SORTED_KEY).orderBy("block")
    desc_window = Window.partitionBy(_SORTED_KEY).orderBy(desc("block"))
    is_continued = col("figures").eqNullSafe(lag("closing_figures").over(asc_window))
    blocks_df = starts_df.filter(col("local_number") == 1).withColumn(
        "continued", is_continued.cast("int")
    )
    new_versions = col("local_count") - col("continued")
    first_change = when(col("continued") == 1, col("local_end")).otherwise(
        col("log_offset")
    )
    earlier_versions = (
        F.sum(new_versions).over(asc_window.rowsBetween(Window.unboundedPreceding, 0))
        - new_versions
    )
    later_change = F.min(first_change).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return blocks_df.select(
        *CROP_KEY,
        "block",
        "continued",
        earlier_versions.alias("earlier_versions"),
        later_change.alias("later_change"),
    )


def _normalise_states(df: DataFrame) -> DataFrame:
    return df.withColumn("state", state_key("state"))


def _full_join_on_key(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    left_df = old_df.select(*CROP_KEY, struct(*MEASURES).alias("old"))
    right_df = new_df.select(*CROP_KEY, struct(*MEASURES).alias("new"))
    return left_df.join(right_df, _SORTED_KEY, "full")
