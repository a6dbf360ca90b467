"""Data quality queries for the long table and the reading log."""

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import quality, series
from furrow.plans.ingestion import decode_log
from furrow.queries import sql_fragments as sql
from furrow.queries.folder import DataFolder
from furrow.schemas import READING_COLUMNS
from furrow.sources.message_log import FolderLog
from furrow.workspace import new_folder


def crop_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each crop's measures, including counts of zeros and negative sentinel values."""
    return quality.profile_measures(DataFolder(spark, data_dir).records())


CROP_MEASURE_PROFILE_SQL = f"""
SELECT crop, measure, count(*) AS row_count, count(*) FILTER (NOT isfinite(amount)) AS infinite_count,
       count(*) FILTER (isfinite(amount) AND amount < 0) AS negative_count,
       count(*) FILTER (amount = 0) AS zero_count, count(usable) AS positive_count,
       {sql.snap_to_zero_sql("min(usable)")} AS min_value, {sql.snap_to_zero_sql("max(usable)")} AS max_value,
       {sql.snap_to_zero_sql("avg(usable)")} AS mean_value, {sql.snap_to_zero_sql("stddev_samp(usable)")} AS std_value
FROM (
    SELECT *, CASE WHEN isfinite(amount) AND amount > 0 THEN amount END AS usable
    FROM (UNPIVOT crop_records ON area, production, yield INTO NAME measure VALUE amount)
)
GROUP BY crop, measure"""


def yield_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose yield is inconsistent with their area and production."""
    return quality.find_inconsistent_rows(DataFolder(spark, data_dir).records())


YIELD_CONSISTENCY_CHECK_SQL = """
SELECT * EXCLUDE (implied), CASE WHEN problem = 'mismatch' THEN implied END AS implied_yield
FROM (
    SELECT *, 1000 * production / area AS implied,
           CASE WHEN NOT (isfinite(area) AND isfinite(production) AND isfinite(yield)) THEN 'not_finite'
                WHEN area < 0 OR production < 0 OR yield < 0 THEN 'negative'
                WHEN area = 0 AND (production > 0 OR yield > 0) THEN 'no_area'
                WHEN area > 0 AND abs(yield - implied) > 1 + 0.05 * implied THEN 'mismatch' END AS problem
    FROM crop_records
)
WHERE problem IS NOT NULL"""


def yield_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find yield outliers within each state and crop using the interquartile range."""
    return quality.find_outliers(DataFolder(spark, data_dir).harvests())


YIELD_OUTLIERS_SQL = f"""
WITH {sql.HARVESTS_CTE},
quartiles AS (
    SELECT state, crop, list(yield ORDER BY yield)[(count(*) + 3) // 4] AS q1,
           list(yield ORDER BY yield)[(3 * count(*) + 3) // 4] AS q3
    FROM harvests GROUP BY state, crop HAVING count(*) >= 8
)
SELECT state, district, year, crop, yield, q1, q3, CASE WHEN yield < q1 THEN 'low' ELSE 'high' END AS side
FROM harvests JOIN quartiles USING (state, crop)
WHERE yield < q1 - 3 * (q3 - q1) OR yield > q3 + 3 * (q3 - q1)"""


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing years in each district's crop time series, with linearly interpolated yields."""
    return series.interpolate_gaps(DataFolder(spark, data_dir).harvests())


FILL_SERIES_GAPS_SQL = f"""
WITH {sql.HARVESTS_CTE},
neighbours AS (
    SELECT state, district, crop, year AS previous_year, yield,
           lead(year) OVER series AS next_year, lead(yield) OVER series AS next_yield
    FROM harvests WINDOW series AS (PARTITION BY state, district, crop ORDER BY year)
)
SELECT state, district, CAST(missing AS INTEGER) AS year, crop, previous_year, next_year,
       yield + (next_yield - yield) * (missing - previous_year) / (next_year - previous_year) AS estimated_yield
FROM (SELECT *, unnest(range(previous_year + 1, next_year)) AS missing FROM neighbours)"""


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message in the reading log and return its fields and validation status."""
    log_path = DataFolder(spark, data_dir).reading_messages
    output_dir = new_folder(spark, "readings")
    decoded_df = decode_log(
        spark,
        log=log_path,
        output=f"{output_dir}/decoded",
        quarantine=f"{output_dir}/quarantine",
    )
    return decoded_df.select("log_offset", "status", *READING_COLUMNS)


DECODE_READINGS_SQL = f"WITH {sql.READINGS_CTE} SELECT log_offset, status, {', '.join(READING_COLUMNS)} FROM decoded"


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lateness of out-of-order readings by `sent_at` hour."""
    return quality.compute_hourly_lateness(
        FolderLog(spark, DataFolder(spark, data_dir).reading_messages).stored()
    )


LATE_READING_AUDIT_SQL = f"""
SELECT date_trunc('hour', {sql.to_utc_sql("sent_at")}) AS hour_start, count(*) AS message_count,
       count(*) FILTER (lateness > 60e6) AS over_minute, count(*) FILTER (lateness > 3600e6) AS over_hour,
       max(lateness) // 1000 AS max_lateness_ms
FROM (
    SELECT sent_at, max(epoch_us(sent_at)) OVER (ORDER BY log_offset) - epoch_us(sent_at) AS lateness
    FROM reading_messages
)
GROUP BY ALL"""
