"""Grouped, ranked and summary reports over catalogue-shaped tables.

Every grouped report is one hash aggregation: Spark combines partial counts
on the map side, so a hot key (a region or museum holding a third of all
rows) costs one partial row per task rather than a skewed shuffle.
Top-k reports sort only the aggregated groups and keep k of them per task
before merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import char_length, percent, rounded_mean
from vitrine.functions.common import as_col


def _known(df: DataFrame, *cols: str) -> DataFrame:
    for c in cols:
        df = df.where(F.col(c).isNotNull())
    return df


def row_count(df: DataFrame, name: str = "total") -> DataFrame:
    """Total rows, as one row."""
    return df.agg(F.count(F.lit(1)).alias(name))


def first_rows(df: DataFrame, n: int, order_by: list | None = None) -> DataFrame:
    """The first n rows in an explicit order (each task keeps its own n before merging)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def count_by(df: DataFrame, key, name: str = "records", keep_null: bool = True) -> DataFrame:
    """Rows per value of a column or expression; NULL is one group unless dropped."""
    key = as_col(key)
    if not keep_null:
        df = df.where(key.isNotNull())
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_within(df: DataFrame, parent: str, child: str, name: str = "records") -> DataFrame:
    """Rows per (parent, child) pair, both known."""
    return _known(df, parent, child).groupBy(parent, child).agg(F.count(F.lit(1)).alias(name))


def rank_top(counts: DataFrame, key: str, k: int, count_col: str = "records",
             rank_col: str = "rank") -> DataFrame:
    """The k largest groups, ties by key in code-point order, NULL first, ranked 1..k."""
    order = [F.desc(count_col), F.asc_nulls_first(key)]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, key, count_col)


def top_values(df: DataFrame, col: str, k: int = 10, keep_null: bool = True,
               name: str = "records") -> DataFrame:
    """Most frequent values of a column, NULL competing as a value when kept."""
    return rank_top(count_by(df, col, name, keep_null), col, k, name)


def top_n_per_group(df: DataFrame, group: str, item: str, n: int = 5,
                    name: str = "records") -> DataFrame:
    """The n most frequent items of each group, ties broken by item.

    The window after the aggregation is planned with a partial group limit
    before its shuffle, so each task sends at most n rows per group.
    """
    counts = _known(df, group, item).groupBy(group, item).agg(F.count(F.lit(1)).alias(name))
    w = Window.partitionBy(group).orderBy(F.desc(name), F.asc(item))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(group, "rank", item, name))


def share_of_total(df: DataFrame, key: str, name: str = "records") -> DataFrame:
    """Rows per known key and their percent of all rows with a key.

    NULL keys are removed before the total is taken. The total is a scalar
    subquery, so no window gathers the groups into one task.
    """
    known = _known(df, key)
    total = known.agg(F.count(F.lit(1))).scalar()
    return (known.groupBy(key).agg(F.count(F.lit(1)).alias(name))
            .withColumn("percent", percent(F.col(name), total)))


def diversity_by(df: DataFrame, key: str, col: str, distinct_name: str,
                 name: str = "records") -> DataFrame:
    """Distinct values of ``col`` per group, NULL counting as one value, and rows."""
    return df.groupBy(key).agg(
        F.count_distinct(F.struct(F.col(col))).alias(distinct_name),
        F.count(F.lit(1)).alias(name),
    )


def flag_rate_by(df: DataFrame, key: str, col: str, yes: str = "oui") -> DataFrame:
    """Per group: rows equal to ``yes``, other non-NULL rows, all rows, percent yes of all."""
    c = F.col(col)
    return (df.groupBy(key)
            .agg(F.count_if(c == yes).alias("with_image"),
                 F.count_if(c != yes).alias("without_image"),
                 F.count(F.lit(1)).alias("total"))
            .withColumn("image_percent", percent(F.col("with_image"), F.col("total"))))


def flag_rate_overall(df: DataFrame, col: str, yes: str = "oui") -> DataFrame:
    """Overall yes and no counts and their shares of the flagged rows."""
    c = F.col(col)
    counts = df.agg(F.count_if(c == yes).alias("with_image"), F.count_if(c != yes).alias("without_image"))
    flagged = F.col("with_image") + F.col("without_image")
    return counts.select("with_image", "without_image",
                         percent(F.col("with_image"), flagged).alias("with_percent"),
                         percent(F.col("without_image"), flagged).alias("without_percent"))


def length_stats_by(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per group: unrounded mean, min and max length of ``col`` and all rows."""
    length = char_length(col)
    return df.groupBy(key).agg(
        F.avg(length).alias("mean_length"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        F.count(F.lit(1)).alias("records"),
    )


def text_coverage_by(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per known group: rounded mean length of ``col``, non-NULL count and rows."""
    return (_known(df, key).groupBy(key)
            .agg(F.sum(char_length(col)).alias("_len"), F.count(col).alias("described"),
                 F.count(F.lit(1)).alias("total"))
            .select(key, rounded_mean(F.col("_len"), F.col("described")).alias("mean_length"),
                    "described", "total"))


def presence_by(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per known group: rows, rows without ``col``, rows with it, percent with it."""
    return (_known(df, key).groupBy(key)
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(col).isNull()).alias("without_author"),
                 F.count(col).alias("with_author"))
            .withColumn("percent_with", percent(F.col("with_author"), F.col("total"))))


def group_profile(df: DataFrame, key: str, distinct_cols: dict[str, str], text_col: str) -> DataFrame:
    """Per known group: rows, distinct counts, described rows and rounded mean length."""
    aggs = [F.count(F.lit(1)).alias("records")]
    aggs += [F.count_distinct(F.col(c)).alias(alias) for alias, c in distinct_cols.items()]
    aggs += [F.count(text_col).alias("described"), F.sum(char_length(text_col)).alias("_len")]
    return (_known(df, key).groupBy(key).agg(*aggs)
            .withColumn("mean_length", rounded_mean(F.col("_len"), F.col("described")))
            .drop("_len"))


def length_bucket(col, edges=(50, 100, 200, 500)) -> Column:
    """Bucket 0 for NULL, then 1 + the number of edges at or below the length."""
    length = char_length(col)
    bucket = F.lit(1)
    for edge in edges:
        bucket = bucket + F.when(length >= edge, 1).otherwise(0)
    return F.when(length.isNull(), 0).otherwise(bucket).cast("int")


def length_histogram(df: DataFrame, col: str, edges=(50, 100, 200, 500)) -> DataFrame:
    """Rows per length bucket and their percent of all rows; empty buckets absent."""
    total = df.agg(F.count(F.lit(1))).scalar()
    return (df.groupBy(length_bucket(col, edges).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("records"))
            .withColumn("percent", percent(F.col("records"), total)))


def unpivot_one_row(row: DataFrame, label: str, value: str, columns: list[str]) -> DataFrame:
    """Turn the columns of a one-row frame into (label, value) rows."""
    return row.unpivot([], columns, label, value)


def numeric_summary(df: DataFrame, col, prefix: str = "year") -> DataFrame:
    """Min, max, unrounded mean and exact interpolated median of a numeric column."""
    c = as_col(col)
    return df.agg(F.min(c).alias(f"{prefix}_min"), F.max(c).alias(f"{prefix}_max"),
                  F.avg(c).alias(f"{prefix}_mean"), F.median(c).cast("double").alias(f"{prefix}_median"))
