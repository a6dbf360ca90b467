"""Build the training table by enriching crop rows with rainfall and two soil indices."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from furrow.functions.draws import SEED, keyed_uniform
from furrow.functions.numbers import all_of
from furrow.operators.rainfall import join_rainfall
from furrow.schemas import CROP_KEY, RAINFALL_TOTALS, TRAINING_COLUMNS


@dataclass(frozen=True)
class SoilIndex:
    """A proxy for soil measurements: scaled rainfall plus uniform noise, rounded to three decimals."""

    name: str
    rainfall: str
    mm_per_unit: float
    noise: float

    def column(self, seed: int) -> Column:
        draw = keyed_uniform(CROP_KEY, self.name, seed)
        return F.round(col(self.rainfall) / self.mm_per_unit + self.noise * draw, 3)


# Saved models depend on these two index definitions.
SOIL_PROXIES = (
    SoilIndex("soil_moisture_index", "kharif_rainfall", mm_per_unit=1000, noise=0.2),
    SoilIndex("soil_quality_index", "annual_rainfall", mm_per_unit=3000, noise=0.3),
)


def enrich_crops(crops: DataFrame, rainfall: DataFrame, seed: int = SEED) -> DataFrame:
    """Join crop rows to typed rainfall, drop incomplete rows and add deterministic soil indices."""
    complete = (
        join_rainfall(crops, rainfall)
        .filter(all_of(map(isnotnull, RAINFALL_TOTALS)))
        .dropna()
    )
    enriched = complete.withColumns(
        {index.name: index.column(seed) for index in SOIL_PROXIES}
    )
    return enriched.select(*TRAINING_COLUMNS)
