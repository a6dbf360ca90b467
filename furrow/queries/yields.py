"""Harvest reports: totals, rankings, trends and the effects of rainfall and soil."""

from pyspark.sql import DataFrame, SparkSession

from furrow.models.effects import compute_yearly_index
from furrow.operators import comparisons, series, sketches
from furrow.operators.rainfall import get_monsoon_totals
from furrow.queries import sql_fragments as sql
from furrow.queries.folder import DataFolder


def production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up area, production and weighted yield by crop, year and state, with subtotals."""
    return comparisons.production_totals(DataFolder(spark, data_dir).harvests())


PRODUCTION_ROLLUP_SQL = f"""
WITH {sql.HARVESTS_CTE}
SELECT CASE grouping(crop, year, state) WHEN 0 THEN 'state' WHEN 1 THEN 'year' WHEN 3 THEN 'crop'
            ELSE 'all' END AS level,
       crop, year, state, count(*) AS harvest_count, sum(area) AS total_area, sum(production) AS total_production,
       1000 * sum(production) / sum(area) AS weighted_yield
FROM harvests GROUP BY ROLLUP (crop, year, state) HAVING count(*) > 0"""


def top_districts_by_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-yielding districts for each crop and year."""
    return comparisons.top_districts(DataFolder(spark, data_dir).harvests())


TOP_DISTRICTS_BY_YIELD_SQL = f"""
WITH {sql.HARVESTS_CTE}
SELECT crop, year,
       CAST(row_number() OVER (PARTITION BY crop, year ORDER BY yield DESC, state, district) AS INTEGER) AS rank,
       state, district, area, yield, production / sum(production) OVER (PARTITION BY crop, year) AS production_share
FROM harvests QUALIFY rank <= 10"""


def yield_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each yield with the previous year and the trailing five-year average for its district and crop."""
    return series.compute_year_over_year(DataFolder(spark, data_dir).harvests())


YIELD_YEAR_OVER_YEAR_SQL = f"""
WITH {sql.HARVESTS_CTE}
SELECT h.state, h.district, h.year, h.crop, h.yield, max(p.yield) FILTER (p.year = h.year - 1) AS previous_yield,
       h.yield / previous_yield AS yield_ratio, CAST(count(p.yield) AS INTEGER) AS prior_count,
       avg(p.yield) AS prior_mean
FROM harvests h
LEFT JOIN harvests p ON p.state = h.state AND p.district = h.district AND p.crop = h.crop
                    AND p.year BETWEEN h.year - 5 AND h.year - 1
GROUP BY h.state, h.district, h.year, h.crop, h.yield"""


def production_growth_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the yearly production change for each state and crop into area and yield effects."""
    return series.decompose_production_growth(DataFolder(spark, data_dir).harvests())


PRODUCTION_GROWTH_SOURCES_SQL = f"""
WITH {sql.HARVESTS_CTE},
totals AS (
    SELECT h.state, h.crop, h.year, count(*) AS district_count, sum(h.production - p.production) AS growth,
           sum((h.area - p.area) * (h.production / h.area + p.production / p.area) / 2) AS from_area
    FROM harvests h
    JOIN harvests p ON p.state = h.state AND p.district = h.district AND p.crop = h.crop AND p.year = h.year - 1
    GROUP BY ALL
)
SELECT state, crop, year, district_count, {sql.snap_to_zero_sql("from_area")} AS area_effect,
       {sql.snap_to_zero_sql("growth - from_area")} AS yield_effect, {sql.snap_to_zero_sql("growth")} AS production_change
FROM totals"""


def yield_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a long-term linear yield trend for each district and crop."""
    return series.fit_yield_trends(DataFolder(spark, data_dir).harvests())


YIELD_TRENDS_SQL = f"""
WITH {sql.HARVESTS_CTE}
SELECT state, district, crop, CAST(count(*) AS INTEGER) AS harvest_count, min(year) AS first_year,
       max(year) AS last_year, avg(yield) AS mean_yield, {sql.snap_to_zero_sql("regr_slope(yield, year)")} AS slope,
       CASE WHEN min(yield) < max(yield) THEN {sql.snap_to_zero_sql("regr_r2(yield, year)")} END AS r2
FROM harvests GROUP BY state, district, crop HAVING count(*) >= 5"""


def yield_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yield gaps and forgone production against the 90th-percentile yield per state, crop and year."""
    return comparisons.shortfalls(DataFolder(spark, data_dir).harvests())


YIELD_GAPS_SQL = f"""
WITH {sql.HARVESTS_CTE},
peers AS (
    SELECT state, crop, year, count(*) AS peer_count,
           list(yield ORDER BY yield)[(9 * count(*) + 9) // 10] AS attainable_yield
    FROM harvests GROUP BY state, crop, year
)
SELECT state, district, year, crop, yield, peer_count, attainable_yield,
       greatest(attainable_yield - yield, 0) AS gap, gap * area / 1000 AS forgone_production
FROM harvests JOIN peers USING (state, crop, year)"""


def rainfall_yield_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of yield to monsoon rainfall for each state and crop."""
    data = DataFolder(spark, data_dir)
    return comparisons.monsoon_sensitivity(
        data.harvests(), get_monsoon_totals(data.rainfall())
    )


RAINFALL_YIELD_SENSITIVITY_SQL = f"""
WITH {sql.HARVESTS_CTE}, {sql.MONSOONS_CTE}
SELECT state, crop, count(*) AS pair_count,
       CASE WHEN min(kharif) < max(kharif) THEN {sql.snap_to_zero_sql("regr_slope(yield, kharif)")} END AS slope,
       CASE WHEN min(kharif) < max(kharif) AND min(yield) < max(yield)
            THEN {sql.snap_to_zero_sql("corr(yield, kharif)")} END AS correlation
FROM harvests JOIN monsoons USING (state, year) GROUP BY state, crop HAVING count(*) >= 10"""


def drought_yield_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean yield in deficient-monsoon years with other years for each state and crop."""
    data = DataFolder(spark, data_dir)
    return comparisons.drought_losses(
        data.harvests(), get_monsoon_totals(data.rainfall())
    )


DROUGHT_YIELD_LOSS_SQL = f"""
WITH {sql.HARVESTS_CTE}, {sql.MONSOONS_CTE}
SELECT state, crop, count(*) FILTER (dry) AS dry_count, count(*) FILTER (NOT dry) AS other_count,
       avg(yield) FILTER (dry) AS dry_yield, avg(yield) FILTER (NOT dry) AS other_yield,
       dry_yield / other_yield AS yield_ratio
FROM harvests
JOIN (SELECT *, kharif < 0.8 * avg(kharif) OVER (PARTITION BY state) AS dry FROM monsoons) USING (state, year)
GROUP BY state, crop"""


def low_yield_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive low-yield years for each district and crop."""
    return series.find_low_yield_streaks(DataFolder(spark, data_dir).harvests())


LOW_YIELD_SPELLS_SQL = f"""
WITH {sql.HARVESTS_CTE},
low AS (
    SELECT *, median(yield) OVER (PARTITION BY state, district, crop) AS median_yield
    FROM harvests QUALIFY yield < 0.75 * median_yield
)
SELECT state, district, crop, min(year) AS first_year, max(year) AS last_year,
       CAST(count(*) AS INTEGER) AS year_count, min(yield) AS lowest_yield, median_yield
FROM (SELECT *, year - row_number() OVER (PARTITION BY state, district, crop ORDER BY year) AS run FROM low)
GROUP BY state, district, crop, run, median_yield HAVING count(*) >= 2"""


def soil_band_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each crop's yields by soil moisture and soil quality band."""
    return comparisons.yields_by_soil(DataFolder(spark, data_dir).labelled())


SOIL_BAND_YIELDS_SQL = f"""
WITH {sql.LABELLED_CTE}
SELECT crop, CAST(floor(4 * soil_moisture_index) AS BIGINT) AS moisture_band,
       CAST(floor(4 * soil_quality_index) AS BIGINT) AS quality_band, count(*) AS row_count,
       avg(yield) AS mean_yield, median(yield) AS median_yield, avg(yield) / min(crop_mean) AS relative_yield
FROM (SELECT *, avg(yield) OVER (PARTITION BY crop) AS crop_mean FROM labelled) GROUP BY ALL"""


def smoothed_yield_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's yield for each district and crop using double exponential smoothing."""
    return series.forecast_next_yield(DataFolder(spark, data_dir).harvests())


SMOOTHED_YIELD_FORECAST_SQL = f"""
WITH RECURSIVE {sql.HARVESTS_CTE},
steps AS MATERIALIZED (
    SELECT *, CAST(row_number() OVER (PARTITION BY state, district, crop ORDER BY year) AS INTEGER) AS step
    FROM harvests
),
smoothed AS (
    SELECT state, district, crop, step, year, yield AS level, CAST(0 AS DOUBLE) AS trend FROM steps WHERE step = 1
    UNION ALL
    SELECT state, district, crop, step, year, expected + 0.4 * (yield - expected),
           trend + 0.05 * (yield - expected) / gap
    FROM (
        SELECT n.*, s.trend, n.year - s.year AS gap, s.level + (n.year - s.year) * s.trend AS expected
        FROM smoothed s
        JOIN steps n ON n.state = s.state AND n.district = s.district AND n.crop = s.crop AND n.step = s.step + 1
    )
)
SELECT state, district, crop, step AS harvest_count, year + 1 AS forecast_year, level, level + trend AS forecast
FROM smoothed QUALIFY step = max(step) OVER (PARTITION BY state, district, crop)"""


def like_for_like_yield_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly yield index that controls for districts and crops entering or leaving the dataset."""
    return compute_yearly_index(DataFolder(spark, data_dir).harvests())


def approx_yield_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yield percentiles for each crop and decade."""
    return sketches.estimate_yield_quantiles(DataFolder(spark, data_dir).records())
