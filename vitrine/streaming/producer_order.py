"""Which files of a numbered series arrived after later ones, however the stream delivers them.

File names read ``SERIES_NUMBER_DATE_TIME.json``. The stream only enters each
file in a register; whether one is late depends on files that may still be on their way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_NAME = r"(?s)\A([^/]*)_([0-9]{1,18})_[0-9]{8}_[0-9]{6}\.json\z"
REGISTER_SCHEMA = "drop_id long, file_name string, series string, file_number long, arrived_at timestamp"
NUMBERS_IN_BLOCK = 4096


def start_register(drops: DataFrame, register: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Append the numbered files of a stream with ``drop_id, file_name, arrived_at`` to a table.

    With ``every``, an interval, the stream runs until it is stopped; otherwise it ends with the waiting drops.
    """
    numbered = drops.where(F.col("file_name").rlike(_NAME)).select(
        "drop_id", "file_name", F.regexp_extract("file_name", _NAME, 1).alias("series"),
        F.regexp_extract("file_name", _NAME, 2).cast("long").alias("file_number"), "arrived_at")
    writer = numbered.writeStream.format("parquet").option("path", register).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def late_files(register: DataFrame, numbers_in_block: int = NUMBERS_IN_BLOCK) -> DataFrame:
    """The registered files that came after a greater number of their series, with ``delay_seconds``.

    The delay counts from the earliest arrival among all greater numbers. Numbers are compared within blocks, and blocks by
    their earliest arrivals, so that a long series is not gathered in one task.
    """
    key = ["series", "block"]
    numbers = (register.groupBy("series", "file_number").agg(F.min("arrived_at").alias("arrival"))
               .withColumn("block", F.floor(F.col("file_number") / F.lit(numbers_in_block))))
    greater = Window.partitionBy(*key).orderBy(F.desc("file_number")).rowsBetween(Window.unboundedPreceding, -1)
    later_blocks = Window.partitionBy("series").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (numbers.groupBy(*key).agg(F.min("arrival").alias("arrival"))
              .select(*key, F.min("arrival").over(later_blocks).alias("later")))
    earliest = (numbers.withColumn("within", F.min("arrival").over(greater)).join(blocks, key)
                .select("series", "file_number", F.least("within", "later").alias("earliest")))
    delay = (F.unix_micros("arrived_at") - F.unix_micros("earliest")) / 1_000_000
    return (register.join(earliest, ["series", "file_number"]).where("earliest < arrived_at")
            .select("drop_id", "file_name", "file_number", "arrived_at", delay.alias("delay_seconds")))
