"""CSV reports and the backtest curve file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CURVE_SCHEMA = T.StructType(
    [
        T.StructField("origin_chain", T.LongType()),
        T.StructField("destination_chain", T.LongType()),
        T.StructField("input_symbol", T.StringType()),
        T.StructField("output_symbol", T.StringType()),
        T.StructField("min_amount", T.DoubleType()),
        T.StructField("max_amount", T.DoubleType()),
        T.StructField("simulated_allocation", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("profit_ratio", T.DoubleType()),
    ]
)


def export_csv(df: DataFrame, path: str) -> bool:
    """Write a report as CSV with a header; an empty report writes nothing."""
    if df.isEmpty():
        return False
    df.write.mode("errorifexists").option("header", True).csv(path)
    return True


def read_curve(spark: SparkSession, path: str) -> DataFrame:
    """Read a backtest curve file under its fixed nine-column schema."""
    return spark.read.schema(CURVE_SCHEMA).option("header", True).option("mode", "PERMISSIVE").csv(path)


def reject_inconsistent_curve(curve: DataFrame, tolerance: float = 1e-9) -> tuple[DataFrame, DataFrame]:
    """Split curve rows whose ratio is not profit / allocation (relative tolerance).

    Rows with an allocation of 0 must carry a ratio of 0.
    """
    expected = F.when(F.col("simulated_allocation") > 0, F.col("profit") / F.col("simulated_allocation")).otherwise(
        F.lit(0.0)
    )
    diff = F.abs(F.col("profit_ratio") - expected)
    scale = F.greatest(F.abs(expected), F.lit(1e-300))
    ok = F.coalesce((diff <= tolerance * scale) | (diff == 0), F.lit(False))
    return curve.filter(ok), curve.filter(~ok)
