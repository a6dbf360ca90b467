import pytest
from pyspark.sql.functions import lit

from furrow.llm.tokenizing import TextEncoder

_INTERNAL_COLUMN_NAMES = [
    "row",
    "id",
    "size",
    "draw",
    "bucket",
    "before",
    "group",
    "place",
    "part",
    "folder",
    "a.`b`",
]


@pytest.fixture(scope="session")
def encoder(spark):
    return TextEncoder(spark)


@pytest.fixture(scope="session")
def cluttered():
    """Return a function that adds columns whose names collide with the operators' internal or output columns."""

    def add_columns(df, *extra_names):
        return df.select(
            "*",
            *(
                lit("mine").alias(name)
                for name in [*_INTERNAL_COLUMN_NAMES, *extra_names]
            )
        )

    return add_columns
