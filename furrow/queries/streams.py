"""Streaming jobs that run over the stored logs until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from furrow.plans.scoring import compact_predictions
from furrow.queries import sql_fragments as sql
from furrow.queries.folder import DataFolder
from furrow.schemas import (
    MESSAGES_SCHEMA,
    PREDICTION_COLUMNS,
    READING_COLUMNS,
    TRAINING_TABLE_SCHEMA,
)
from furrow.sources.message_log import FolderLog
from furrow.streaming import monitoring, replay
from furrow.streaming.crop_table import follow_crop_log
from furrow.streaming.learning import update_model
from furrow.streaming.runner import StreamRun
from furrow.streaming.scoring import archive_predictions, raise_alerts, score_stream
from furrow.workspace import new_folder

REPLAY_BATCHES = 3

_SCORED_READINGS = f"WITH {sql.READINGS_CTE}, {sql.scored('readings')}"
_PREDICTION_FIELDS = ", ".join(PREDICTION_COLUMNS)


def score_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the reading log as a stream with the enriched model, and print each batch's first predictions."""
    predictions = score_stream(
        spark,
        **_stream_job_args(spark, data_dir),
        output=new_folder(spark, "predictions"),
        echo=True,
    )
    return predictions.select(PREDICTION_COLUMNS)


SCORE_READING_STREAM_SQL = f"{_SCORED_READINGS} SELECT {_PREDICTION_FIELDS} FROM scored"


def resume_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the log in three runs sharing a checkpoint: partial log, full log, then no new data."""
    job_args = _stream_job_args(spark, data_dir) | {
        "output": new_folder(spark, "predictions")
    }
    for log in replay.replay_in_two_steps(spark, job_args.pop("log")):
        score_stream(spark, **job_args, log=log)
    return score_stream(spark, **job_args, log=log).select(
        "log_offset", *PREDICTION_COLUMNS
    )


RESUME_READING_STREAM_SQL = (
    f"{_SCORED_READINGS} SELECT log_offset, {_PREDICTION_FIELDS} FROM scored"
)


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the log up to its midpoint with the enriched model, then resume with the next model version."""
    data = DataFolder(spark, data_dir)
    work_dir = new_folder(spark, "swap")
    log = f"{work_dir}/log"
    output = f"{work_dir}/predictions"
    run = StreamRun(f"{work_dir}/checkpoint")
    for messages, model_name in zip(
        replay.split_at_midpoint(_read_stored_readings(spark, data_dir)),
        ("enriched", "enriched_next"),
    ):
        replay.replay_messages(messages, log)
        predictions = score_stream(
            spark,
            log=log,
            model=data.model_location(model_name),
            output=output,
            run=run,
        )
    return predictions.select("log_offset", "crop", "model_name", "prediction")


STREAM_MODEL_SWAP_SQL = f"""
WITH {sql.READINGS_CTE},
assigned AS (
    SELECT *, CASE WHEN 2 * log_offset <= (SELECT min(log_offset) + max(log_offset) FROM reading_messages)
                   THEN 'enriched' ELSE 'enriched_next' END AS serving
    FROM readings
),
{sql.scored("assigned", "serving")}
SELECT log_offset, crop, model_name, prediction FROM scored"""


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream so that resent readings are scored only once."""
    predictions = score_stream(
        spark,
        **_stream_job_args(spark, data_dir),
        output=new_folder(spark, "predictions"),
        distinct=True,
    )
    return predictions.select("log_offset", "year", *PREDICTION_COLUMNS)


def store_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream and load the predictions, with their readings and model name, into an archive table."""
    work_dir = new_folder(spark, "archive")
    predictions_path = f"{work_dir}/predictions"
    table_path = f"{work_dir}/table"
    score_stream(spark, **_stream_job_args(spark, data_dir), output=predictions_path)
    return archive_predictions(
        spark,
        predictions=predictions_path,
        table=table_path,
        run=StreamRun(f"{work_dir}/checkpoint"),
    )


STORE_PREDICTIONS_SQL = f"""{_SCORED_READINGS}
SELECT CAST(sent_at AS DATE) AS day, log_offset, sent_at, model_name, {", ".join(READING_COLUMNS)}, prediction
FROM scored"""


def compact_prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream in several micro-batches, compact the output by day, and summarise the compacted table."""
    data = DataFolder(spark, data_dir)
    work_dir = new_folder(spark, "compaction")
    log, batch_limit = replay.prepare_batched_source(
        spark, data.reading_messages, MESSAGES_SCHEMA, REPLAY_BATCHES
    )
    predictions_path = f"{work_dir}/predictions"
    run = StreamRun(f"{work_dir}/checkpoint", batch_limit=batch_limit)
    score_stream(
        spark, log=log, model=data.model_location(), output=predictions_path, run=run
    )
    compacted_df = compact_predictions(
        spark, predictions=predictions_path, output=f"{work_dir}/by-day"
    )
    return compacted_df.groupBy("day", "crop").agg(
        count("*").alias("row_count"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        avg("prediction").alias("mean_prediction"),
    )


COMPACT_PREDICTION_TABLE_SQL = f"""{_SCORED_READINGS}
SELECT CAST(sent_at AS DATE) AS day, crop, count(*) AS row_count, min(prediction) AS min_prediction,
       max(prediction) AS max_prediction, avg(prediction) AS mean_prediction
FROM scored GROUP BY ALL"""


def stream_prediction_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted yield per crop in hourly windows, including late-arriving readings."""
    return monitoring.watch_predictions(
        spark, **_stream_job_args(spark, data_dir), table=new_folder(spark, "hourly")
    )


STREAM_PREDICTION_WINDOWS_SQL = f"""{_SCORED_READINGS}
SELECT date_trunc('hour', sent_at) AS hour_start, crop, count(*) AS reading_count,
       avg(prediction) AS mean_prediction, min(prediction) AS min_prediction, max(prediction) AS max_prediction,
       count(*) FILTER (prediction < 0) AS negative_count
FROM scored GROUP BY ALL"""


def stream_low_yield_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each reading whose predicted yield is below half of its crop's historical mean."""
    records_path = DataFolder(spark, data_dir).crop_records
    return raise_alerts(
        spark,
        **_stream_job_args(spark, data_dir),
        records=records_path,
        output=new_folder(spark, "alerts"),
    )


STREAM_LOW_YIELD_ALERTS_SQL = f"""{_SCORED_READINGS},
usual AS (SELECT crop, avg(yield) AS usual_yield FROM crop_records WHERE yield > 0 AND isfinite(yield) GROUP BY crop)
SELECT log_offset, sent_at, crop, prediction, usual_yield
FROM scored JOIN usual USING (crop) WHERE prediction < usual_yield / 2"""


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift relative to the enriched model's training data."""
    return monitoring.watch_drift(
        spark, **_stream_job_args(spark, data_dir), table=new_folder(spark, "drift")
    )


STREAM_FEATURE_DRIFT_SQL = f"""{_SCORED_READINGS}
SELECT day, feature, count(*) AS reading_count, avg(amount) AS mean_value,
       (avg(amount) - usual) / nullif(deviation, 0) AS shift,
       count(*) FILTER (abs(amount - usual) > 3 * deviation) AS outside_count
FROM (
    SELECT CAST(sent_at AS DATE) AS day, unnest(feature_names) AS feature, unnest(inputs) AS amount,
           unnest(means) AS usual, unnest(stds) AS deviation
    FROM scored
)
WHERE feature <> 'crop_index' GROUP BY day, feature, usual, deviation"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored, rejected and unseen-crop messages per hour."""
    return monitoring.watch_health(
        spark, **_stream_job_args(spark, data_dir), table=new_folder(spark, "health")
    )


STREAM_FEED_HEALTH_SQL = f"""
WITH {sql.READINGS_CTE}, {sql.scored("decoded")}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS message_count,
       count(*) FILTER (status = 'valid') AS reading_count, count(*) FILTER (status <> 'valid') AS rejected_count,
       count(*) FILTER (status = 'valid' AND NOT seen_crop) AS unseen_crop_count
FROM scored GROUP BY ALL"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed into periods of activity and report the outages between them."""
    log = DataFolder(spark, data_dir).reading_messages
    work_dir = new_folder(spark, "sessions")
    return monitoring.watch_sessions(
        spark,
        log=log,
        table=f"{work_dir}/table",
        run=StreamRun(f"{work_dir}/checkpoint"),
    )


STREAM_FEED_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT epoch_us(sent_at) AS micros, micros - lag(micros) OVER (ORDER BY micros) AS gap FROM reading_messages
),
numbered AS (SELECT micros, count(*) FILTER (gap > 600e6) OVER (ORDER BY micros) AS session FROM gaps)
SELECT make_timestamp(min(micros)) AS first_sent_at, make_timestamp(max(micros)) AS last_sent_at,
       count(*) AS message_count, (lead(min(micros)) OVER (ORDER BY session) - max(micros)) // 1000 AS silence_ms
FROM numbered GROUP BY session"""


def stream_crop_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed crop log into the long table, keeping the latest version of each record."""
    log = DataFolder(spark, data_dir).crop_messages
    work_dir = new_folder(spark, "crop-table")
    run = StreamRun(f"{work_dir}/checkpoint")
    return follow_crop_log(
        spark,
        log=log,
        table=f"{work_dir}/table",
        quarantine=f"{work_dir}/quarantine",
        run=run,
    )


STREAM_CROP_UPSERT_SQL = f"""
WITH {sql.MESSAGE_FIELDS_CTE}, {sql.LONG_ROWS_CTE},
identified AS (
    SELECT record_id, max(cell) FILTER (name = 'State Name') AS state,
           max(cell) FILTER (name = 'Dist Name') AS district, {sql.parse_year_sql("max(cell) FILTER (name = 'Year')")} AS year
    FROM fields GROUP BY record_id
),
winners AS (
    SELECT max(record_id) AS record_id FROM identified
    WHERE COLUMNS(*) IS NOT NULL GROUP BY {sql.STATE_KEY}, district, year
)
SELECT * EXCLUDE (record_id), record_id AS log_offset
FROM ({sql.deduplicate_sql("long_rows SEMI JOIN winners USING (record_id)")})"""


def stream_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the enriched model incrementally on micro-batches of the training table and return its coefficients."""
    data = DataFolder(spark, data_dir)
    work_dir = new_folder(spark, "learning")
    features_path, batch_limit = replay.prepare_batched_source(
        spark, data.crop_features, TRAINING_TABLE_SCHEMA, REPLAY_BATCHES
    )
    run = StreamRun(f"{work_dir}/checkpoint", batch_limit=batch_limit)
    return update_model(
        spark, features=features_path, model=f"{work_dir}/model", run=run
    )


def _stream_job_args(spark: SparkSession, data_dir: str) -> dict:
    """Build the arguments for a job that consumes the reading log from the beginning with the enriched model."""
    data = DataFolder(spark, data_dir)
    run = StreamRun(new_folder(spark, "checkpoint"))
    return {"log": data.reading_messages, "model": data.model_location(), "run": run}


def _read_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderLog(spark, DataFolder(spark, data_dir).reading_messages).stored()
