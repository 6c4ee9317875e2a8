"""Tables kept as immutable Parquet versions under a base folder.

Each publish writes a complete new version to a fresh folder and only then
records a commit, so a reader that follows the newest commit sees either the
old rows or the new ones, never a half-written table, and a failed job
leaves the previous version in place. Commits are small JSON files written
with Spark, so the same layout works on any file system Spark can reach.
Only one writer per table is assumed; it keeps the commit log in memory
after reading it once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.paths import exists

_COMMIT_SCHEMA = "version long, path string, committed_at string"


class VersionedTable:
    def __init__(self, spark: SparkSession, base: str, name: str, fresh: bool = False,
                 bucket_by: str | None = None, buckets: int | None = None, empty: DataFrame | None = None):
        """Open the table ``name`` under ``base``; ``fresh`` promises the folder is new.

        With ``bucket_by`` and ``buckets`` every version is written bucketed by
        that column as a catalog table over its folder, so joins on the column
        read it without a shuffle; a later session registers it again.
        ``empty`` is what ``read`` returns before the first version.
        """
        self.spark = spark
        self.base = f"{base.rstrip('/')}/{name}"
        self.name = name
        self.bucket_by = bucket_by
        self.buckets = buckets
        self.empty = empty
        self._log = [] if fresh else None
        self._tables: dict[str, str] = {}

    def commits(self) -> list[dict]:
        if self._log is None:
            pattern = f"{self.base}/_commits/*"
            rows = (self.spark.read.schema(_COMMIT_SCHEMA).json(pattern).collect()
                    if exists(self.spark, pattern) else [])
            self._log = sorted((r.asDict() for r in rows), key=lambda r: r["version"])
        return list(self._log)

    def latest(self) -> dict | None:
        """The newest commit as a dict (version, path, committed_at), or None."""
        commits = self.commits()
        return commits[-1] if commits else None

    def publish(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version, commit it, and point the SQL name at it."""
        latest = self.latest()
        version = (latest["version"] + 1) if latest else 1
        path = f"{self.base}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.buckets:
            table = f"vitrine_{self.name}_{uuid.uuid4().hex[:12]}"
            writer.bucketBy(self.buckets, self.bucket_by).sortBy(self.bucket_by).option("path", path).saveAsTable(table)
            self._tables[path] = table
        else:
            writer.parquet(path)
        committed_at = dt.datetime.now(dt.timezone.utc).isoformat()
        commit = self.spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(path).alias("path"),
                                            F.lit(committed_at).alias("committed_at"))
        commit.write.mode("errorifexists").json(f"{self.base}/_commits/v{version:08d}")
        self._log.append({"version": version, "path": path, "committed_at": committed_at})
        self.spark.read.parquet(path).createOrReplaceTempView(self.name)
        return path

    def read(self) -> DataFrame:
        """The newest committed version."""
        latest = self.latest()
        if latest is None and self.empty is not None:
            return self.empty
        if latest is None:
            raise LookupError(f"table {self.name} has no committed version under {self.base}")
        if self.buckets:
            return self.spark.table(self._bucketed_table(latest["path"]))
        return self.spark.read.parquet(latest["path"])

    def _bucketed_table(self, path: str) -> str:
        table = self._tables.get(path)
        if table is None or not self.spark.catalog.tableExists(table):
            schema = self.spark.read.parquet(path).schema
            table = f"vitrine_{self.name}_{uuid.uuid4().hex[:12]}"
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet CLUSTERED BY ({self.bucket_by}) "
                           f"SORTED BY ({self.bucket_by}) INTO {self.buckets} BUCKETS LOCATION '{path}'")
            self._tables[path] = table
        return table
