"""A current table and an append-only archive kept under one base folder.

Every step (a load and the withdrawals that follow it) is written by one job
to a fresh version folder, partitioned into ``state=current`` (the whole new
current table) and ``state=closed`` (versions closed by this step only).
A small JSON commit recorded after the write names the version, the loads it
applied and the time applied through, so readers follow the newest commit, a failed step leaves
the previous state readable, and a restarted replay resumes after the last
committed step. Closed versions are never rewritten: the archive is the
union of the closed parts of all committed versions, but for those that a
correction has replaced: it writes their rows anew and names them in its commit.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitrine.operators import history
from vitrine.sources.named_views import publish_view
from vitrine.sources.paths import exists

_COMMIT_SCHEMA = ("version long, path string, applied_through timestamp, loads array<timestamp>, committed_at string, "
                  "replaces array<string>")


def instant(t: dt.datetime) -> dt.datetime:
    """An aware UTC datetime; naive values (as collected from Spark) are local time."""
    return t.astimezone(dt.timezone.utc)


class StaleLoadError(RuntimeError):
    """A load or withdrawal came in after a later load had been applied."""


class HistoryStore:
    def __init__(self, spark: SparkSession, base: str, schema: StructType, fresh: bool = False,
                 names: tuple[str, str] | None = None, buckets: int | None = None):
        """Open the store at ``base``; ``fresh`` promises the folder is new, skipping the commit scan.

        With ``names`` (current, archive), each commit republishes the two
        tables under those SQL names. With ``buckets``, every version is
        written bucketed by key (``bucketBy``) as a catalog table over its
        folder: a step's join then reads the current table already
        partitioned by key and shuffles only the incoming load. Tables of
        earlier sessions are registered again from their folders.
        """
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema
        self.names = names
        self.buckets = buckets
        self._log = [] if fresh else None
        self._tables: dict[str, str] = {}

    def _read(self, paths: list[str]) -> DataFrame:
        stored = StructType(self.schema.fields + [StructField("version", StringType()),
                                                  StructField("state", StringType())])
        return self.spark.read.schema(stored).option("basePath", self.base).parquet(*paths)

    def commits(self) -> list[dict]:
        """Committed steps in order. Read once; this process is the only writer afterwards."""
        if self._log is None:
            pattern = f"{self.base}/_commits/*"
            rows = (self.spark.read.schema(_COMMIT_SCHEMA).json(pattern).collect()
                    if exists(self.spark, pattern) else [])
            self._log = sorted((r.asDict() for r in rows), key=lambda r: r["version"])
        return list(self._log)

    def applied_through(self):
        commits = self.commits()
        return commits[-1]["applied_through"] if commits else None

    def applied_loads(self) -> set[dt.datetime]:
        """The instants of all loads applied so far."""
        return {instant(t) for commit in self.commits() for t in commit["loads"] or []}

    def _bucketed_table(self, path: str) -> str:
        """The catalog table over a bucketed version folder, registered again if this session lacks it."""
        name = self._tables.get(path)
        if name is None or not self.spark.catalog.tableExists(name):
            name = f"vitrine_history_{uuid.uuid4().hex[:12]}"
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            self.spark.sql(f"CREATE TABLE {name} ({cols}, state STRING) USING parquet PARTITIONED BY (state) "
                           f"CLUSTERED BY ({history.KEY}) SORTED BY ({history.KEY}) INTO {self.buckets} BUCKETS "
                           f"LOCATION '{path}'")
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            self._tables[path] = name
        return name

    def current(self) -> DataFrame:
        commits = self.commits()
        if not commits:
            return self.spark.createDataFrame([], self.schema)
        path = commits[-1]["path"]
        if self.buckets:
            table = self.spark.table(self._bucketed_table(path))
            return table.where(F.col("state") == "current").select(*history.VERSION_COLUMNS)
        return (self._read([path]).where(F.col("state") == "current")
                .select(*history.VERSION_COLUMNS))

    def _archive_paths(self) -> list[str]:
        replaced = {path for commit in self.commits() for path in commit.get("replaces") or []}
        return [c["path"] for c in self.commits() if c["path"] not in replaced]

    def archive(self) -> DataFrame:
        if not self.commits():
            return self.spark.createDataFrame([], self.schema)
        return (self._read(self._archive_paths()).where(F.col("state") == "closed")
                .select(*history.VERSION_COLUMNS))

    def publish_names(self, current: str, archive: str) -> None:
        """Make the two tables readable under names of the catalog, which may outlive the session."""
        now = self.commits()[-1]["path"]
        for name, paths, state in ((current, [now], "current"), (archive, self._archive_paths(), "closed")):
            folders = [f for f in (f"{p}/state={state}" for p in paths) if exists(self.spark, f)]
            if folders:
                publish_view(self.spark, name, folders, history.VERSION_COLUMNS)
            else:
                # No rows, no folder: an empty selection of the table's other state stands in.
                publish_view(self.spark, name, [now], history.VERSION_COLUMNS, "false")

    def current_at(self, commit: dict) -> DataFrame:
        """The current table as committed by one step (an element of ``commits()``)."""
        return (self._read([commit["path"]]).where(F.col("state") == "current")
                .select(*history.VERSION_COLUMNS))

    def closed_by_last_step(self) -> DataFrame:
        """Versions closed by the most recent committed step only."""
        commits = self.commits()
        if not commits:
            return self.spark.createDataFrame([], self.schema)
        return (self._read([commits[-1]["path"]]).where(F.col("state") == "closed")
                .select(*history.VERSION_COLUMNS))

    def versions(self) -> DataFrame:
        return self.current().unionByName(self.archive())

    def _commit(self, out: DataFrame, applied_through, loads: list, replaces: list[str] | None = None) -> str:
        commits = self.commits()
        version = commits[-1]["version"] + 1 if commits else 1
        path = f"{self.base}/version={version:08d}-{uuid.uuid4().hex[:8]}"
        if self.buckets:
            name = f"vitrine_history_{uuid.uuid4().hex[:12]}"
            (out.write.mode("errorifexists").partitionBy("state").bucketBy(self.buckets, history.KEY)
             .sortBy(history.KEY).option("path", path).saveAsTable(name))
            self._tables[path] = name
        else:
            out.write.mode("errorifexists").partitionBy("state").parquet(path)
        commit = self.spark.range(1).select(
            F.lit(version).cast("long").alias("version"), F.lit(path).alias("path"),
            F.lit(applied_through).cast("timestamp").alias("applied_through"),
            F.array(*[F.lit(t) for t in loads]).cast("array<timestamp>").alias("loads"),
            F.lit(dt.datetime.now(dt.timezone.utc).isoformat()).alias("committed_at"),
            F.array(*map(F.lit, replaces or [])).cast("array<string>").alias("replaces"))
        commit.write.mode("errorifexists").json(f"{self.base}/_commits/v{version:08d}")
        self._log.append({"version": version, "path": path, "applied_through": applied_through, "loads": loads,
                          "replaces": replaces})
        if self.names:
            self.current().createOrReplaceTempView(self.names[0])
            self.archive().createOrReplaceTempView(self.names[1])
        return path

    def backfill(self, versions: DataFrame, loads: list) -> str:
        """Fill an empty store with the history of ``loads`` (ascending) in one job: open versions become current."""
        if self.commits():
            raise ValueError("backfill needs an empty store")
        state = F.when(F.col(history.END).isNull(), F.lit("current")).otherwise(F.lit("closed"))
        return self._commit(versions.select(*history.VERSION_COLUMNS).withColumn("state", state), loads[-1], loads)

    def apply(self, load_time, incoming: DataFrame | None, withdrawals: DataFrame | None,
              applied_through) -> str:
        """Apply one load (may be None) then a batch of withdrawals (may be None) and commit.

        A load must be later than the last applied one: every current version
        started at or before that time, so an earlier load would close a
        version before it began.
        """
        last = self.applied_through()
        if load_time is not None and last is not None and instant(load_time) <= instant(last):
            raise StaleLoadError(f"load at {load_time} is not later than the last applied step at {last}")
        current = self.current()
        closed_parts = []
        if incoming is not None:
            current, closed = history.apply_load(current, incoming, load_time)
            closed_parts.append(closed)
        if withdrawals is not None:
            current, retired = history.retire(current, withdrawals)
            closed_parts.append(retired)
        out = current.withColumn("state", F.lit("current"))
        for part in closed_parts:
            out = out.unionByName(part.withColumn("state", F.lit("closed")))
        return self._commit(out, applied_through, [] if load_time is None else [load_time])

    def replace_keys(self, keys: DataFrame, versions: DataFrame) -> str:
        """Give the keys in ``keys`` the history ``versions``, whatever it was before, and commit.

        The current table is written anew, as in every step. Of the archive, only the parts that hold closed versions of these
        keys are written again.
        """
        closed = F.col("state") == "closed"
        archive = self._read(self._archive_paths()).where(closed)
        touched = {r.version for r in archive.join(keys, history.KEY, "left_semi").select("version").distinct().collect()}
        replaces = [p for p in self._archive_paths() if p.rsplit("version=", 1)[1] in touched]
        kept = self.current().withColumn("state", F.lit("current"))
        if replaces:
            rest = self._read(replaces).where(closed).select(*history.VERSION_COLUMNS, "state")
            kept = kept.unionByName(rest)
        state = F.when(F.col(history.END).isNull(), F.lit("current")).otherwise(F.lit("closed"))
        out = kept.join(keys, history.KEY, "left_anti").select(*history.VERSION_COLUMNS, "state").unionByName(
            versions.select(*history.VERSION_COLUMNS).withColumn("state", state))
        return self._commit(out, self.applied_through(), [], replaces)
