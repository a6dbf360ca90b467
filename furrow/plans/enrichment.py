"""Jobs that build the training table and backfill it with late-arriving rainfall data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from furrow.functions.draws import SEED
from furrow.operators.enrich import enrich_crops
from furrow.operators.rainfall import (
    suggest_state_aliases,
    apply_state_aliases,
    compute_season_totals,
)
from furrow.schemas import LONG_TABLE_SCHEMA, STATE_ALIASES_SCHEMA
from furrow.sources.csv_files import read_rainfall
from furrow.sources.files import validate_output_paths
from furrow.sources.tables import read_table, write_partitions, write_table
from furrow.workspace import materialize

_log = logging.getLogger(__name__)

_EARLIEST_YEAR, _LATEST_YEAR = -(2**31), 2**31 - 1


@validate_output_paths("output", "report")
def match_states(
    spark: SparkSession, *, records: str, rainfall: str, output: str, report: str
) -> DataFrame:
    """Write aliases for states with a confident spelling match in the rainfall data, and report unmatched states."""
    crops_df = read_table(spark, records, LONG_TABLE_SCHEMA)
    season_totals_df = compute_season_totals(read_rainfall(spark, rainfall))
    suggestions_df = materialize(
        suggest_state_aliases(crops_df, season_totals_df), "state-spellings"
    )
    state_count, row_count = (
        write_table(suggestions_df.filter("NOT trusted"), report)
        .agg(count("*"), F.sum("row_count"))
        .first()
    )
    if state_count:
        _log.warning(
            "%d states with %d rows find no rainfall; they are listed in %s",
            state_count,
            row_count,
            report,
        )
    return write_table(suggestions_df.filter("trusted"), output)


@validate_output_paths("output")
def enrich_records(
    spark: SparkSession,
    *,
    records: str,
    rainfall: str,
    output: str,
    aliases: str | None = None,
    by_year: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Rebuild the training table from the long table and the rainfall data.

    `aliases` recovers rows whose state is spelled differently in the rainfall data. `by_year` partitions the
    output by year, which enables per-year backfills and partition pruning.
    """
    return write_table(
        _build_training_rows(spark, records, rainfall, aliases, seed),
        output,
        ["year"] if by_year else [],
    )


@validate_output_paths("output")
def backfill_years(
    spark: SparkSession,
    *,
    records: str,
    rainfall: str,
    output: str,
    first_year: int = _EARLIEST_YEAR,
    last_year: int = _LATEST_YEAR,
    aliases: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Backfill a range of years in a training table partitioned by year, leaving other partitions untouched.

    The year filter is pushed down to the long table scan. The whole range is overwritten, even years now without rows.
    """
    training_df = _build_training_rows(spark, records, rainfall, aliases, seed).filter(
        col("year").between(first_year, last_year)
    )
    return write_partitions(
        training_df, output, "year", lambda year: first_year <= year <= last_year
    )


def _build_training_rows(
    spark: SparkSession, records: str, rainfall: str, aliases: str | None, seed: int
) -> DataFrame:
    crops_df = read_table(spark, records, LONG_TABLE_SCHEMA)
    if aliases:
        crops_df = apply_state_aliases(
            crops_df, read_table(spark, aliases, STATE_ALIASES_SCHEMA)
        )
    return enrich_crops(
        crops_df, compute_season_totals(read_rainfall(spark, rainfall)), seed
    )
