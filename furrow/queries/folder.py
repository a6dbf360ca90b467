"""Paths and readers for the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from furrow.models.linear import YieldModel
from furrow.models.store import load_linear_model
from furrow.operators.rainfall import compute_season_totals
from furrow.operators.readings import get_valid_readings
from furrow.operators.records import harvests
from furrow.plans.training import read_labelled_rows
from furrow.schemas import LONG_TABLE_SCHEMA
from furrow.sources.csv_files import read_rainfall
from furrow.sources.message_log import open_log
from furrow.sources.tables import read_table


class DataFolder:
    """Table paths and the input DataFrames shared by multiple queries."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.crop_csv_lines = f"{path}/crop_csv_lines.parquet"
        self.crop_messages = f"{path}/crop_messages.parquet"
        self.crop_records = f"{path}/crop_records.parquet"
        self.crop_features = f"{path}/crop_features.parquet"
        self.rainfall_monthly = f"{path}/rainfall_monthly.parquet"
        self.reading_messages = f"{path}/reading_messages.parquet"
        self.yield_models = f"{path}/yield_models.parquet"

    def locations(self) -> list[str]:
        return [value for value in vars(self).values() if isinstance(value, str)]

    def model_location(self, name: str = "enriched") -> str:
        return f"{self.yield_models}#{name}"

    def enriched_model(self) -> YieldModel:
        return load_linear_model(self._spark, self.model_location())

    def crop_log(self) -> DataFrame:
        return open_log(self._spark, self.crop_messages).read()

    def records(self) -> DataFrame:
        return read_table(self._spark, self.crop_records, LONG_TABLE_SCHEMA)

    def harvests(self) -> DataFrame:
        return harvests(self.records())

    def rainfall(self) -> DataFrame:
        return compute_season_totals(read_rainfall(self._spark, self.rainfall_monthly))

    def labelled(self) -> DataFrame:
        return read_labelled_rows(self._spark, self.crop_features)

    def readings(self) -> DataFrame:
        return get_valid_readings(open_log(self._spark, self.reading_messages).read())
