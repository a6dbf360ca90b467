"""Queries that enrich crop records with rainfall and build the training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from furrow.operators import rainfall
from furrow.plans.enrichment import backfill_years, enrich_records, match_states
from furrow.queries import sql_fragments as sql
from furrow.queries.folder import DataFolder
from furrow.small_tables import get_cutoff_year
from furrow.workspace import new_folder

LATE_YEARS = 5


def rainfall_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rainfall table with typed columns, normalised state names and monsoon totals."""
    return DataFolder(spark, data_dir).rainfall()


RAINFALL_SEASON_TOTALS_SQL = f"WITH {sql.RAINFALL_CTE} SELECT * FROM rainfall"


def crop_rainfall_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join crop records to rainfall on state and year, keeping unmatched records."""
    data = DataFolder(spark, data_dir)
    return rainfall.join_rainfall(data.records(), data.rainfall())


CROP_RAINFALL_JOIN_SQL = f"""
WITH {sql.RAINFALL_CTE}
SELECT c.*, annual_rainfall, kharif_rainfall, r.year IS NOT NULL AS matched
FROM (SELECT * REPLACE ({sql.STATE_KEY} AS state) FROM crop_records) c
LEFT JOIN rainfall r ON r.state = c.state AND r.year = c.year"""


def enrich_crop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table: crop records with complete rainfall data, plus their soil indices."""
    data = DataFolder(spark, data_dir)
    output = new_folder(spark, "features")
    return enrich_records(
        spark, records=data.crop_records, rainfall=data.rainfall_monthly, output=output
    )


def backfill_late_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table without the last five rainfall years, backfill them and aggregate by state and year."""
    data = DataFolder(spark, data_dir)
    cutoff_year = get_cutoff_year(data.rainfall(), LATE_YEARS)
    paths = {
        "records": data.crop_records,
        "rainfall": data.rainfall_monthly,
        "output": new_folder(spark, "features"),
    }
    backfill_years(spark, **paths, last_year=cutoff_year - 1)
    features_df = backfill_years(spark, **paths, first_year=cutoff_year)
    return features_df.groupBy("state", "year").agg(
        count("*").alias("row_count"),
        avg("kharif_rainfall").alias("mean_kharif_rainfall"),
        avg("annual_rainfall").alias("mean_annual_rainfall"),
        (col("year") >= cutoff_year).alias("backfilled"),
    )


BACKFILL_LATE_RAINFALL_SQL = f"""
WITH {sql.RAINFALL_CTE},
late AS (SELECT DISTINCT year FROM rainfall WHERE year IS NOT NULL ORDER BY year DESC LIMIT {LATE_YEARS})
SELECT state, year, count(*) AS row_count, avg(kharif_rainfall) AS mean_kharif_rainfall,
       avg(annual_rainfall) AS mean_annual_rainfall, year IN (SELECT year FROM late) AS backfilled
FROM (SELECT {sql.STATE_KEY} AS state, year FROM crop_records) JOIN rainfall USING (state, year)
WHERE kharif_rainfall IS NOT NULL AND annual_rainfall IS NOT NULL
GROUP BY state, year"""


def rainfall_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crop records that the rainfall join drops or duplicates, by state and cause."""
    data = DataFolder(spark, data_dir)
    return rainfall.audit_join(data.records(), data.rainfall())


RAINFALL_JOIN_AUDIT_SQL = f"""
WITH {sql.RAINFALL_CTE},
matches AS (
    SELECT c.id, c.state, count(r.year) AS found,
           count(*) FILTER (list_count([jun_mm, jul_mm, aug_mm, sep_mm, annual_rainfall]) = 5) AS complete
    FROM (SELECT row_number() OVER () AS id, {sql.STATE_KEY} AS state, year FROM crop_records) c
    LEFT JOIN rainfall r ON r.state = c.state AND r.year = c.year
    GROUP BY ALL
)
SELECT state, state IN (SELECT state FROM rainfall WHERE state IS NOT NULL) AS state_known, count(*) AS crop_rows,
       count(*) FILTER (found = 0) AS unmatched_rows, count(*) FILTER (found > 0 AND complete = 0) AS incomplete_rows,
       count(*) FILTER (complete > 0) AS kept_rows, CAST(sum(complete) AS BIGINT) AS enriched_rows
FROM matches GROUP BY state"""


def state_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest rainfall state name for each unmatched state in the crop records."""
    data = DataFolder(spark, data_dir)
    return rainfall.suggest_states(data.records(), data.rainfall())


def enrich_with_state_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, using aliases to retain rows with slightly misspelled state names."""
    data = DataFolder(spark, data_dir)
    output_dir = new_folder(spark, "features")
    inputs = {"records": data.crop_records, "rainfall": data.rainfall_monthly}
    match_states(
        spark,
        **inputs,
        output=f"{output_dir}/aliases",
        report=f"{output_dir}/unmatched",
    )
    return enrich_records(
        spark, **inputs, output=f"{output_dir}/table", aliases=f"{output_dir}/aliases"
    )
