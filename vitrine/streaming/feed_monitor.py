"""Daily figures of the folder feed, kept up to date while files arrive.

    python -m vitrine feed-monitor /data/incoming --tables /data/tables --figures /data/figures --checkpoint /data/state \\
        --clock 2025-06-01 --every "1 minute"

Every batch publishes the figures of all days anew, so they can be read at any
time, and a file that comes late counts on the day that it arrived. The state
is one row per day and lies in the checkpoint.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions import utc_date
from vitrine.operators.quality import ANOMALY_RULES, flag_anomalies, region_domain_from
from vitrine.sources.tables import territories
from vitrine.sources.versioned import VersionedTable
from vitrine.streaming.folder_feed import parse_drops, watch_folder

FIGURES_SCHEMA = ("arrival_date date, files long, unreadable_files long, records long, rejected_records long, "
                  "flagged_records long, last_arrival timestamp")


def daily_figures(files: DataFrame, domain: DataFrame, current_year: int) -> DataFrame:
    """Files, records and those with faults per UTC date of arrival, from ``file_name, arrived_at, content``."""
    elements = flag_anomalies(parse_drops(files), domain, current_year)
    kind = F.col("kind")
    # A file without elements has one row; the others are counted by their first element.
    return elements.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
        F.count_if(F.coalesce(F.col("position"), F.lit(0)) == 0).alias("files"),
        F.count_if(kind == "file").alias("unreadable_files"), F.count_if(kind == "object").alias("records"),
        F.count_if(kind == "record").alias("rejected_records"),
        F.count_if((kind == "object") & F.greatest(*(F.coalesce(rule, F.lit(False)) for rule in ANOMALY_RULES))).alias("flagged_records"),
        F.max("arrived_at").alias("last_arrival"))


def start_monitor(files: DataFrame, domain: DataFrame, current_year: int, figures: VersionedTable, checkpoint: str,
                  every: str | None = None) -> StreamingQuery:
    """Keep ``figures`` up to date with a stream of files.

    With ``every``, an interval, the stream runs until it is stopped; otherwise it ends once the waiting files are read.
    """
    writer = (daily_figures(files, domain, current_year).writeStream.outputMode("complete")
              .foreachBatch(lambda batch, batch_id: figures.publish(batch) and None).option("checkpointLocation", checkpoint))
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def figures_table(spark: SparkSession, base: str) -> VersionedTable:
    return VersionedTable(spark, base, "feed_figures", empty=spark.createDataFrame([], FIGURES_SCHEMA))


def main(spark: SparkSession, argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="vitrine feed-monitor", description="Count what arrives in a watched folder, day by day.")
    parser.add_argument("folder", help="the watched folder")
    parser.add_argument("--tables", required=True, help="folder holding territories.parquet, the valid regions")
    parser.add_argument("--figures", required=True, help="where the figures are published")
    parser.add_argument("--checkpoint", required=True, help="where the stream keeps its place and its sums")
    parser.add_argument("--clock", type=dt.date.fromisoformat, default=dt.date.today(), help="later years of creation are faults")
    parser.add_argument("--every", help="run until stopped, looking for files at this interval")
    args = parser.parse_args(argv)
    figures = figures_table(spark, args.figures)
    start_monitor(watch_folder(spark, args.folder), region_domain_from(territories(spark, args.tables)), args.clock.year, figures,
                  args.checkpoint, args.every).awaitTermination()
    figures.read().orderBy("arrival_date").show(1000, truncate=False)
