"""What the corpus jobs share: stored steps, row keys, and connected components of a graph held as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import scratch_path


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so later steps survive lost executors."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hold_columns(docs: DataFrame, used: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """``docs`` with all columns but the ``used`` ones named by their place, so that no step's own columns clash."""
    return docs.toDF(*(c if c in used else f"column {k}" for k, c in enumerate(docs.columns)))


def restore_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The given ``columns`` of rows from ``hold_columns`` under their first names."""
    held = ((f"column {k}", c) for k, c in enumerate(columns))
    return rows.select(*(F.col(f"`{h}`").alias(c) if h in rows.columns else F.col(c) for h, c in held))


def with_row_keys(spark: SparkSession, docs: DataFrame, used: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """``docs`` with an id in ``doc_id`` that no other row has, and the id given to it in ``given_id``.

    Columns that are not ``used`` are held under other names.

    Ids that are unique and not NULL stay, and nothing is stored. Otherwise the rows are stored with
    their places: the first row of each id keeps it, and all others come after the largest id.
    """
    docs = hold_columns(docs, used)
    counts = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if counts.isEmpty():
        return docs.withColumn("given_id", F.col("doc_id"))
    rows = stored(spark, docs.withColumn("row_place", F.monotonically_increasing_id()), "row-keys")
    most = rows.agg(F.max("doc_id")).first()[0] or 0
    later = F.col("row_place") + F.lit(most + 1)
    named, unnamed = rows.where("doc_id is not null"), rows.where("doc_id is null")
    repeated = (named.groupBy("doc_id").agg(F.min("row_place").alias("first_place"), F.count("*").alias("n"))
                .where("n > 1").select("doc_id", "first_place"))
    keyed = (named.join(repeated, "doc_id", "left")
             .withColumn("row_key", F.when(F.coalesce(F.col("first_place") == F.col("row_place"), F.lit(True)),
                                           F.col("doc_id")).otherwise(later)).drop("first_place"))
    return (keyed.unionByName(unnamed.withColumn("row_key", later)).drop("row_place")
            .withColumnsRenamed({"doc_id": "given_id", "row_key": "doc_id"}))


def without_row_keys(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The given ``columns`` of rows from ``with_row_keys``, with the names and ids that they came with."""
    return restore_columns(rows.drop("doc_id").withColumnRenamed("given_id", "doc_id"), columns)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach: ``node, component``.

    Each pass links the neighbours of a node to the smallest of them, first
    the larger ones and then the smaller ones, until every component is a star
    around its smallest node. The number of edges never grows, a hub's rows are
    reduced before they are exchanged, and each pass is stored. Edges of a node
    with itself and NULL ends are ignored.
    """
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct())
    edges, state = stored(spark, edges, "edges"), None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state or found[0] == 0:
            break
        state = tuple(found)
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", "low")).distinct())
        edges = stored(spark, small, "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
