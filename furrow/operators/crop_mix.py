"""District crop mixes: area shares as sparse vectors, and frequent itemsets of crops."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from furrow.schemas import DISTRICT_KEY, RECORD_KEY, SERIES_KEY
from furrow.workspace import materialize


def compute_crop_mixes(harvests: DataFrame) -> DataFrame:
    """Return each district's `mix`: a 64-bit hash of each crop and its `share` of the total area over all years."""
    areas = harvests.groupBy(SERIES_KEY).agg(F.sum("area").alias("area"))
    districts = areas.groupBy(DISTRICT_KEY).agg(
        sort_array(collect_list(struct(xxhash64("crop").alias("crop"), "area"))).alias(
            "areas"
        ),
        F.sum("area").alias("total_area"),
    )

    def to_share(entry: Column) -> Column:
        return struct(
            entry["crop"].alias("crop"),
            (entry["area"] / col("total_area")).alias("share"),
        )

    return districts.select(*DISTRICT_KEY, transform("areas", to_share).alias("mix"))


def find_frequent_itemsets(harvests: DataFrame, min_support_pct: int = 5) -> DataFrame:
    """Find every set of two or more crops harvested in at least `min_support_pct` percent of district-years."""
    transactions = (
        harvests.groupBy(RECORD_KEY)
        .agg(collect_list("crop").alias("items"))
        .select("items")
    )
    transactions = materialize(transactions, "seasons")
    num_transactions = transactions.count()
    # Mine slightly below the threshold so floating-point error cannot drop an itemset that is exactly on it.
    itemsets = (
        FPGrowth(minSupport=min_support_pct / 100 * (1 - 1e-9))
        .fit(transactions)
        .freqItemsets
    )
    frequency = col("freq")
    return itemsets.filter(
        (size("items") >= 2) & (100 * frequency >= min_support_pct * num_transactions)
    ).select(
        sort_array("items").alias("crops"),
        size("items").alias("crop_count"),
        frequency.alias("season_count"),
        try_divide(frequency, lit(num_transactions)).alias("support"),
    )
