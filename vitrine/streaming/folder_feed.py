"""Ingest a watched folder of dropped JSON-array files with Structured Streaming.

One ingest query reads each new ``*.json`` file directly in the folder as a
whole text, parses it element by element and appends one landing row per
element to a Parquet table through the exactly-once file sink: good records
(kind ``object``), elements that are not objects (``record``), files that are
not a valid JSON array (``file``) and empty arrays (``empty``). A bad file
never stops the stream. Processed files are moved to an archive folder.

Everything downstream reads the landing table as a stream with its own
checkpoint, so restarts neither lose nor repeat rows: the target table (the
nine fields of each good record) and the reject table are file-sink streams,
the running counts and the keyed latest-record table are stateful or
merging streams; rows per file is an aggregation of the landing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions import char_length, json_array_elements, trim_spaces
from vitrine.operators.quality import bad_date_flag
from vitrine.sources.paths import move_to_archive, source_file_name
from vitrine.sources.versioned import VersionedTable

RECORD_FIELDS = ["item_key", "item_name", "author", "created_text", "object_type", "region", "department", "city",
                 "description"]
RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
FILES_PER_BATCH = 10_000
LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("position", T.IntegerType()), T.StructField("kind", T.StringType()),
    *RECORD_SCHEMA.fields,
])

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def watch_folder(spark: SparkSession, folder: str, archive_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of whole files (name, modification time, text) for new ``*.json`` files in one folder.

    The glob is case-sensitive and subfolders are not read. With
    ``archive_dir`` each file is moved there once a later batch has committed;
    ``archive_landed`` moves those of the last one.
    Files are read whatever their age: the stream remembers every name it has
    read, which takes some hundred bytes of the Spark driver's memory a file.
    A batch that runs again after a stop passes over files that were archived in the meantime.

    Spark looks up a batch's files in one task each, up to thousands, which takes longer than reading them.
    The session is therefore set to a few such tasks per core, unless it has a setting of its own.
    It reads at most some thirty small files in one task, and every task first unpacks the list of the whole batch.
    A batch is therefore read in a few tasks per core too, which also keeps the files written from it few.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, str(tasks))
    reader = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", "*.json")
              .option("maxFileAge", "36500d").option("ignoreMissingFiles", True))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        source_file_name().alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("content").cast("string").alias("content")).coalesce(tasks)


def parse_drops(files: DataFrame) -> DataFrame:
    """One landing row per array element of each file, classified by kind.

    Each object element is parsed with the declared record schema: a missing
    field is NULL and extra fields are dropped.
    """
    parsed = files.select("file_name", "arrived_at", json_array_elements("content").alias("_elements"))
    exploded = parsed.select("file_name", "arrived_at", F.col("_elements").isNull().alias("_bad_file"),
                             F.posexplode_outer("_elements").alias("position", "_element"))
    is_object = F.col("_element.is_object")
    kind = (F.when(F.col("_bad_file"), F.lit("file")).when(F.col("position").isNull(), F.lit("empty"))
            .when(is_object, F.lit("object")).otherwise(F.lit("record")))
    # A column of its own: taken from the expression itself, every field would parse the element again.
    record = F.when(kind == "object", F.from_json("_element.text", RECORD_SCHEMA)).alias("_record")
    return exploded.select("file_name", "arrived_at", F.col("position").cast("int").alias("position"),
                           kind.alias("kind"), record).select(
        "file_name", "arrived_at", "position", "kind", *[F.col(f"_record.{f}").alias(f) for f in RECORD_FIELDS])


def start_ingest(spark: SparkSession, folder: str, landing: str, checkpoint: str, archive_dir: str | None = None,
                 available_now: bool = True, processing_time: str | None = None,
                 max_files_per_trigger: int | None = FILES_PER_BATCH) -> StreamingQuery:
    """Start the ingest query: watched folder to the landing table (one commit per micro-batch).

    A backlog is read in several batches, oldest files first, so that Spark archives the files of one
    while the next is read, and few are left for ``archive_landed``.
    """
    writer = (parse_drops(watch_folder(spark, folder, archive_dir, max_files_per_trigger)).writeStream.format("parquet")
              .option("path", landing).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def archive_landed(spark: SparkSession, folder: str, landing: str, archive_dir: str) -> int:
    """Move the files whose rows the landing table holds out of the watched folder; returns their number.

    The stream itself archives a batch's files when a later batch ends, so the last ones stay behind
    when it stops. Call this after the stream has ended. Files that are still to be read stay.
    """
    waiting = (spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
               .select("path", F.element_at(F.split("path", "/"), -1).alias("file_name")))
    landed = waiting.join(read_landing(spark, landing).select("file_name"), "file_name", "left_semi")
    # The names are fetched with one job per partition, and a scan of small files has very many of these.
    names = landed.select("file_name").repartition(spark.sparkContext.defaultParallelism)
    return move_to_archive(spark, folder, (r.file_name for r in names.toLocalIterator()), archive_dir)


TARGET_SCHEMA = RECORD_SCHEMA
REJECT_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("position", T.IntegerType()),
                              T.StructField("kind", T.StringType())])


def start_split(spark: SparkSession, landing: str, target: str, rejects: str, checkpoint: str) -> list[StreamingQuery]:
    """Append good records to the target table and rejects to the reject table (one file sink each)."""
    stream = spark.readStream.schema(LANDING_SCHEMA).parquet(landing)
    queries = []
    for frame, path, name in ((target_rows(stream), target, "target"), (reject_rows(stream), rejects, "rejects")):
        queries.append(frame.writeStream.format("parquet").option("path", path)
                       .option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append")
                       .trigger(availableNow=True).start())
    return queries


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A file-sink table as committed (only files recorded in its sink log)."""
    return spark.read.schema(schema).parquet(path)


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The landing table as committed by the file sink."""
    return spark.read.schema(LANDING_SCHEMA).parquet(landing)


def target_rows(landing: DataFrame) -> DataFrame:
    """The appended catalogue rows: the nine fields of every object element."""
    return landing.where(F.col("kind") == "object").select(*RECORD_FIELDS)


def reject_rows(landing: DataFrame) -> DataFrame:
    """Bad elements (with their position) and unreadable files (position NULL)."""
    return landing.where(F.col("kind").isin("record", "file")).select("file_name", "position", "kind")


def rows_per_file(landing: DataFrame) -> DataFrame:
    """Rows each read file added to the target (0 for empty arrays and unreadable files)."""
    return landing.groupBy("file_name").agg(F.count_if(F.col("kind") == "object").alias("row_count"))


def _publish_each_batch(table: VersionedTable):
    def publish(batch: DataFrame, batch_id: int) -> None:
        table.publish(batch)
    return publish


def _start_with_state_width(spark: SparkSession, state_partitions: int | None, start) -> StreamingQuery:
    """Start a stateful query with a given number of state partitions.

    The width is read from the session when a query first starts and kept in
    its checkpoint afterwards, so restarts keep the original width.
    """
    if state_partitions is None:
        return start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def start_running_counts(spark: SparkSession, landing: str, counts: VersionedTable, checkpoint: str,
                         key: str = "region", state_partitions: int | None = None) -> StreamingQuery:
    """Running record count per value of ``key``; the state lives in the checkpoint.

    Every micro-batch publishes the complete counts as a new version of the
    counts table, so a replayed batch republishes the same rows. Size
    ``state_partitions`` to the number of keys expected (the session's
    shuffle width by default).
    """
    stream = spark.readStream.schema(LANDING_SCHEMA).parquet(landing).where(F.col("kind") == "object")
    agg = stream.groupBy(key).agg(F.count(F.lit(1)).alias("records"))
    return _start_with_state_width(spark, state_partitions, lambda: (
        agg.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(counts))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()))


ANOMALY_RULES = ("missing_key", "bad_date", "unknown_region", "short_description")


def no_anomalies(spark: SparkSession) -> DataFrame:
    """The anomaly counts before any record has arrived."""
    return spark.createDataFrame([(rule, 0) for rule in ANOMALY_RULES], "rule string, rows_flagged long")


def start_anomaly_counts(spark: SparkSession, landing: str, domain: DataFrame, current_year: int,
                         counts: VersionedTable, checkpoint: str,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Running count of rule violations among streamed records (stream-static join with the domain)."""
    stream = spark.readStream.schema(LANDING_SCHEMA).parquet(landing).where(F.col("kind") == "object")
    marked = domain.select(F.col("_domain_value"), F.lit(True).alias("_in_domain"))
    joined = stream.join(marked, stream["region"] == marked["_domain_value"], "left")
    flags = {
        "missing_key": F.col("item_key").isNull(),
        "bad_date": bad_date_flag("created_text", -3000, current_year),
        "unknown_region": F.col("region").isNotNull() & F.col("_in_domain").isNull(),
        "short_description": char_length("description") < 10,
    }
    agg = joined.agg(*[F.count_if(expr).alias(name) for name, expr in flags.items()])
    pairs = [F.struct(F.lit(n).alias("rule"), F.col(n).alias("rows_flagged")) for n in ANOMALY_RULES]

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts.publish(batch.select(F.inline(F.array(*pairs))))

    return _start_with_state_width(spark, state_partitions, lambda: (
        agg.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()))


ORDER_FIELDS = ["arrived_at", "file_name", "position"]


def latest_per_key(rows: DataFrame) -> DataFrame:
    """For each trimmed non-NULL key, the record from the latest file, last position within it."""
    keyed = rows.where(F.col("item_key").isNotNull()).withColumn("item_key", trim_spaces("item_key"))
    others = [f for f in RECORD_FIELDS if f != "item_key"]
    best = F.max(F.struct(*[F.col(c) for c in ORDER_FIELDS], *[F.col(c) for c in others])).alias("_last")
    return keyed.groupBy("item_key").agg(best).select(
        "item_key", *[F.col(f"_last.{c}").alias(c) for c in ORDER_FIELDS + others])


def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per key, the row with the greater (arrival, file, position) of two one-row-per-key tables.

    A full outer join on the key: when ``existing`` is bucketed by key, only
    ``incoming`` is shuffled.
    """
    cols = existing.columns
    e = existing.select(*[F.col(c).alias(f"_e_{c}") for c in cols])
    i = incoming.select(*[F.col(c).alias(f"_i_{c}") for c in cols])
    joined = e.join(i, e["_e_item_key"] == i["_i_item_key"], "full_outer")
    order_e = F.struct(*[F.col(f"_e_{c}") for c in ORDER_FIELDS])
    order_i = F.struct(*[F.col(f"_i_{c}") for c in ORDER_FIELDS])
    take_incoming = F.col("_i_item_key").isNotNull() & (F.col("_e_item_key").isNull() | (order_i > order_e))
    return joined.select(*[F.when(take_incoming, F.col(f"_i_{c}")).otherwise(F.col(f"_e_{c}")).alias(c)
                           for c in cols])


def start_upsert_latest(spark: SparkSession, landing: str, table: VersionedTable, checkpoint: str) -> StreamingQuery:
    """Keep the latest record per trimmed key; each micro-batch merges into a new table version.

    The merge keeps the greatest (arrival, file, position) per key, which is
    idempotent: replaying a batch publishes the same rows again. Give the
    table ``bucket_by="item_key"`` so the merge reads it without a shuffle.
    """
    stream = spark.readStream.schema(LANDING_SCHEMA).parquet(landing).where(F.col("kind") == "object")

    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = latest_per_key(batch)
        if table.latest() is not None:
            existing = table.read()
            incoming = merge_latest(existing, incoming.select(*existing.columns))
        table.publish(incoming)

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
