"""Parse the state rainfall sheet, join it to crop rows and diagnose unmatched rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    isnotnull,
    length,
    levenshtein,
    lit,
    nanvl,
    pmod,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from furrow.functions.names import state_key
from furrow.functions.numbers import (
    WHITESPACE_PATTERN,
    all_of,
    is_finite,
    to_number,
    to_year,
    sum_columns,
)
from furrow.schemas import LONG_COLUMNS, RAINFALL_TOTALS
from furrow.small_tables import broadcast_if_small

# The kharif, or monsoon, season.
KHARIF_MONTHS = ["jun_mm", "jul_mm", "aug_mm", "sep_mm"]
STATE_YEAR = ["state", "year"]

NAMES_PER_BLOCK = 1000
# Maximum edit distance, as a fraction of the name's length, for trusting a suggestion without manual review.
MAX_EDIT_SHARE = 0.15


def compute_season_totals(
    raw_rainfall: DataFrame, months: Sequence[str] = KHARIF_MONTHS
) -> DataFrame:
    """Cast the rainfall sheet's columns and add the monsoon total, which is null if any month is null."""
    typed = raw_rainfall.select(
        state_key("state_name").alias("state"),
        to_year("year_text").alias("year"),
        *(to_number(month).alias(month) for month in months),
        to_number("annual_mm").alias("annual_rainfall"),
    )
    return typed.withColumn(
        "kharif_rainfall", nanvl(sum_columns(map(col, months)), lit(None))
    )


def join_rainfall(crops: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Left join crop rows to typed rainfall on state and year; `matched` is false for unmatched rows.

    State names are normalised in the output, and duplicate rainfall rows duplicate the crop rows they match.
    """
    totals = rainfall.select(*STATE_YEAR, *RAINFALL_TOTALS, lit(True).alias("found"))
    joined = crops.withColumn("state", state_key("state")).join(
        broadcast_if_small(totals), STATE_YEAR, "left"
    )
    return joined.select(
        *LONG_COLUMNS, *RAINFALL_TOTALS, isnotnull("found").alias("matched")
    )


def get_monsoon_totals(rainfall: DataFrame) -> DataFrame:
    """Return the maximum `kharif` total per state and year among rows with four finite, non-negative months."""
    has_valid_months = all_of(
        is_finite(month) & (col(month) >= 0) for month in KHARIF_MONTHS
    )
    valid_rainfall = rainfall.dropna(subset=STATE_YEAR).filter(has_valid_months)
    return valid_rainfall.groupBy(STATE_YEAR).agg(
        F.max("kharif_rainfall").alias("kharif")
    )


def audit_join(crops: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Count the crop rows that enrichment keeps, drops or duplicates per state. Only aggregates are joined."""
    is_complete = all_of(map(isnotnull, [*KHARIF_MONTHS, "annual_rainfall"]))
    rainfall_counts = rainfall.groupBy(STATE_YEAR).agg(
        count_if(is_complete).alias("complete")
    )
    crop_counts = _count_rows_by_state(crops, "year")
    row_count = col("row_count")
    complete_count = col("complete")
    state_counts = (
        crop_counts.join(rainfall_counts, STATE_YEAR, "left")
        .groupBy("state")
        .agg(
            F.sum(row_count).alias("crop_rows"),
            F.sum(when(complete_count.isNull(), row_count).otherwise(0)).alias(
                "unmatched_rows"
            ),
            F.sum(when(complete_count == 0, row_count).otherwise(0)).alias(
                "incomplete_rows"
            ),
            F.sum(when(complete_count > 0, row_count).otherwise(0)).alias("kept_rows"),
            F.sum(row_count * coalesce(complete_count, lit(0))).alias("enriched_rows"),
        )
    )
    known_states = _distinct_states(rainfall).withColumn("found", lit(True))
    flagged = state_counts.join(known_states, "state", "left")
    return flagged.select(
        "state", isnotnull("found").alias("state_known"), *state_counts.columns[1:]
    )


def suggest_states(crops: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Suggest the closest rainfall state by edit distance for each crop state missing from the rainfall data."""
    return _fuzzy_match_states(crops, rainfall, lambda name: name).drop("next_distance")


def suggest_state_aliases(crops: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Like `suggest_states`, but normalise whitespace and treat `&` as "and" before matching.

    A suggestion is `trusted` if it is within `MAX_EDIT_SHARE` and the next best match is over twice as distant.
    """
    distance = col("distance")
    is_close = distance <= MAX_EDIT_SHARE * length(_normalise_spelling(col("state")))
    is_unambiguous = col("next_distance").isNull() | (
        col("next_distance") > 2 * distance
    )
    matches = _fuzzy_match_states(crops, rainfall, _normalise_spelling)
    return matches.withColumn(
        "trusted", distance.isNotNull() & is_close & is_unambiguous
    )


def apply_state_aliases(crops: DataFrame, aliases: DataFrame) -> DataFrame:
    """Normalise states and replace those in `aliases` with their `suggestion`, the first in sort order if several."""
    alias_lookup = aliases.groupBy(state_key("state").alias("state")).agg(
        F.min("suggestion").alias("suggestion")
    )
    joined = crops.withColumn("state", state_key("state")).join(
        broadcast_if_small(alias_lookup), "state", "left"
    )
    return joined.withColumn("state", coalesce("suggestion", "state")).select(
        *crops.columns
    )


def _normalise_spelling(name: Column) -> Column:
    return trim(
        regexp_replace(
            replace(name, lit("&"), lit(" and ")), f"{WHITESPACE_PATTERN}+", " "
        )
    )


def _fuzzy_match_states(
    crops: DataFrame, rainfall: DataFrame, normalise: Callable[[Column], Column]
) -> DataFrame:
    """Match each unknown state by edit distance, comparing it once with known names batched into bounded arrays.

    If several known names normalise to the same value, only the one with the most rainfall rows is a candidate.
    """
    known_states = rainfall.dropna(subset="state").groupBy("state").count()
    most_frequent = F.max(struct("count", "state"))["state"].alias("state")
    candidates = known_states.groupBy(normalise(col("state")).alias("spelled")).agg(
        most_frequent
    )
    block_count = known_states.count() // NAMES_PER_BLOCK + 1
    block = pmod(F.hash("state"), lit(block_count)).alias("block")
    blocks = candidates.groupBy(block).agg(collect_list("state").alias("candidates"))
    unknown_states = (
        _count_rows_by_state(crops)
        .join(known_states, "state", "left_anti")
        .withColumn("spelled", normalise(col("state")))
    )
    replicated = unknown_states.withColumn(
        "block", explode(sequence(lit(0), lit(block_count - 1)))
    )
    distances = transform(
        "candidates",
        lambda name: struct(
            levenshtein("spelled", normalise(name)).alias("distance"),
            name.alias("suggestion"),
        ),
    )

    def take_closest_two(matches: Column) -> Column:
        return F.slice(sort_array(matches), 1, 2)

    grouped = replicated.join(blocks, "block", "left").groupBy("state", "row_count")
    best = get("best", 0)
    second_best = get("best", 1)
    return grouped.agg(
        take_closest_two(flatten(collect_list(take_closest_two(distances)))).alias(
            "best"
        )
    ).select(
        "state",
        "row_count",
        best["suggestion"].alias("suggestion"),
        best["distance"].alias("distance"),
        second_best["distance"].alias("next_distance"),
    )


def _distinct_states(rainfall: DataFrame) -> DataFrame:
    return rainfall.select("state").dropna().distinct()


def _count_rows_by_state(crops: DataFrame, *by: str) -> DataFrame:
    return crops.groupBy(state_key("state").alias("state"), *by).agg(
        count("*").alias("row_count")
    )
