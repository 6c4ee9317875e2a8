"""Value domains: sorted distinct values used as validation rule inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values in code-point order with their 0-based positions."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    return index_sorted(distinct, [col], "position").select("position", col)


def index_sorted(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Number rows 0, 1, 2... in the order of ``order_cols`` (ties broken arbitrarily).

    The frame is range-partitioned by the sort; each range partition numbers
    its own rows, and a per-partition size table (one row per partition, so
    bounded by the partition count) gives each partition its offset. No task
    ever holds more than its own range.
    """
    sorted_df = df.orderBy(*order_cols).withColumn("_pid", F.spark_partition_id())
    local = sorted_df.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)) - 1)
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_offset"))
