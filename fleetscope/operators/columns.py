"""Helper for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    With ``withColumn``, Spark would inline the expression into every filter that references it.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))
