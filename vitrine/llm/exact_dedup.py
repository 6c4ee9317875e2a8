"""Exact duplicates by a tree-merge of digest runs, in DataFrame operations only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import stored, with_row_keys, without_row_keys

FAN_IN = 16
SPACES = " \t\n\x0b\f\r"


def without_spaces(text: Column) -> Column:
    """The text without spaces and the characters 0x09 to 0x0D."""
    return reduce(lambda out, space: F.replace(out, F.lit(space)), SPACES, text)


def exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Which row of each group of equal texts stays: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Takes ``doc_id`` and ``text``; further columns are ignored. NULL counts as
    an empty text. Texts are equal when they agree after deleting spaces and
    0x09-0x0D. The row with the most code points in its original text stays,
    then the one with the smallest ``doc_id`` (NULL last); of rows that tie in
    both, exactly one stays.

    Each scan partition first reduces its rows to a run with one entry per
    digest. In every round ``FAN_IN`` neighbouring runs merge into one, which
    keeps the best entry and the sum of the sizes, until one run is left. A
    digest shared by a third of all rows therefore arrives as a few entries,
    never as its rows. Entries are equal only if both the SHA-256 digest and the length of the
    stripped text agree.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(spark, (
        docs.select("doc_id", F.length(text).alias("points"), without_spaces(text).alias("stripped"))
        .select("doc_id", "points", F.unhex(F.sha2("stripped", 256)).alias("digest"),
                F.length("stripped").alias("size"), F.spark_partition_id().alias("run"),
                F.monotonically_increasing_id().alias("row"))), "digests")
    runs = rows.agg(F.max("run")).first()[0] or 0
    best = F.struct((-F.col("points")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    merged = rows.groupBy("run", "digest", "size").agg(F.min(best).alias("best"), F.count("*").alias("group_size"))
    while runs:
        runs //= FAN_IN
        merged = (merged.groupBy(F.floor(F.col("run") / FAN_IN).alias("run"), "digest", "size")
                  .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size")))
    groups = merged.where("group_size > 1").select("digest", "size", "best", "group_size")
    return (rows.join(groups, ["digest", "size"], "left")
            .select("doc_id", F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id"))
                    .alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("best").isNull() | (F.col("best.row") == F.col("row"))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns.

    Each row stays or goes by itself, also where ids repeat or are NULL.
    """
    rows = with_row_keys(spark, docs)
    gone = exact_duplicates(spark, rows).where("not kept").select("doc_id")
    return without_row_keys(rows.join(gone, "doc_id", "left_anti"), docs.columns)
