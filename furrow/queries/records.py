"""Queries that maintain the long table: deduplication, upserts, revision history and delivery diffs."""

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.deliveries import parse_csv_records
from furrow.operators.records import diff_delivery
from furrow.operators.reshape import to_long
from furrow.plans.records import (
    load_keyed_table,
    merge_log,
    resolve_records,
    write_history,
)
from furrow.queries import sql_fragments as sql
from furrow.queries.folder import DataFolder
from furrow.sources.csv_files import read_delivery
from furrow.workspace import new_folder


def resolve_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long table deduplicated by key, with each key's row count and distinct version count."""
    records_path = DataFolder(spark, data_dir).crop_records
    folder = new_folder(spark, "resolved")
    return resolve_records(
        spark,
        records=records_path,
        output=f"{folder}/records",
        disputed=f"{folder}/disputed",
    )


RESOLVE_REPEATED_RECORDS_SQL = f"""
SELECT state, district, year, crop, figures[1] AS area, figures[2] AS production, figures[3] AS yield,
       copies, versions
FROM (
    SELECT {sql.STATE_KEY} AS state, district, year, crop, max([area, production, yield]) AS figures,
           count(*) AS copies, count(DISTINCT [area, production, yield]) AS versions
    FROM crop_records GROUP BY ALL
)"""


def upsert_crop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crop log's latest records into the long table and report the action taken for each key."""
    data = DataFolder(spark, data_dir)
    table_path = new_folder(spark, "keyed-records")
    load_keyed_table(spark, records=data.crop_records, table=table_path)
    return merge_log(spark, log=data.crop_messages, table=table_path)


UPSERT_CROP_RECORDS_SQL = f"""
WITH {sql.MESSAGE_FIELDS_CTE}, {sql.LONG_ROWS_CTE}
SELECT state, district, year, crop, coalesce(n.area, o.area) AS area,
       coalesce(n.production, o.production) AS production, coalesce(n.yield, o.yield) AS yield,
       CASE WHEN o.area IS NULL THEN 'inserted' WHEN n.area IS NULL THEN 'kept'
            WHEN (n.area, n.production, n.yield) = (o.area, o.production, o.yield) THEN 'unchanged'
            ELSE 'updated' END AS action
FROM ({sql.deduplicate_sql("crop_records")}) o
FULL JOIN ({sql.deduplicate_sql("long_rows", "record_id DESC, area DESC")}) n USING (state, district, year, crop)"""


def crop_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every published version of each record with the offset range in which it was current (SCD Type 2)."""
    return write_history(
        spark,
        log=DataFolder(spark, data_dir).crop_messages,
        output=new_folder(spark, "history"),
    )


CROP_REVISION_HISTORY_SQL = f"""
WITH {sql.MESSAGE_FIELDS_CTE}, {sql.LONG_ROWS_CTE},
published AS (
    SELECT {sql.STATE_KEY} AS state, district, year, crop, record_id, max([area, production, yield]) AS figures
    FROM long_rows GROUP BY ALL
),
starts AS (
    SELECT * FROM published
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY state, district, year, crop ORDER BY record_id)
)
SELECT state, district, year, crop, CAST(row_number() OVER by_key AS INTEGER) AS version,
       figures[1] AS area, figures[2] AS production, figures[3] AS yield,
       record_id AS from_offset, lead(record_id) OVER by_key AS to_offset
FROM starts WINDOW by_key AS (PARTITION BY state, district, year, crop ORDER BY record_id)"""


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that loading the CSV delivery would add, change or remove."""
    data = DataFolder(spark, data_dir)
    return diff_delivery(
        data.records(),
        to_long(parse_csv_records(read_delivery(spark, data.crop_csv_lines))),
    )


DELIVERY_CHANGES_SQL = f"""
WITH {sql.CSV_FIELDS_CTE}, {sql.LONG_ROWS_CTE},
delivered AS ({sql.deduplicate_sql("long_rows")}),
covered AS (SELECT * FROM ({sql.deduplicate_sql("crop_records")}) SEMI JOIN delivered USING (state, district, year))
SELECT state, district, year, crop,
       CASE WHEN o.area IS NULL THEN 'added' WHEN n.area IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.area AS old_area, o.production AS old_production, o.yield AS old_yield,
       n.area AS new_area, n.production AS new_production, n.yield AS new_yield
FROM covered o FULL JOIN delivered n USING (state, district, year, crop)
WHERE [o.area, o.production, o.yield] IS DISTINCT FROM [n.area, n.production, n.yield]"""
