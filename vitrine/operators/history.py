"""Versioned row history (type-2 slowly changing dimension) as DataFrame operators.

A version is a row with a validity period [sys_start_time, sys_end_time);
an open version has sys_end_time NULL. Two ways to build history are offered:

* step operators (``apply_load``, ``retire``) that move a current table and
  an archive forward by one load or one batch of withdrawals, for the daily
  job; each step is one join of the incoming rows with the current table;
* ``version_history``, which derives every version of every key from all
  loads (and withdrawals) at once with window functions partitioned by key,
  for backfills and reports. A key has at most one event per load, so no
  window partition grows with the data.

Both follow the same rules and are tested against each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import leading_year, trim_spaces

KEY = "item_key"
START, END = "sys_start_time", "sys_end_time"
VERSION_COLUMNS = ["item_key", "item_name", "author", "created_year", "department", "description",
                   "date_import_utc", "source_system", START, END]
TRACKED_TEXT = ["item_name", "author", "department", "description"]
LOAD_TS = "load_timestamp_utc"


def shape_versions(rows: DataFrame) -> DataFrame:
    """Staging rows with a key as version rows opening at their load time.

    Key, name, author and department lose outer spaces; the year comes from
    the first four characters of the untrimmed creation text; the
    description is kept in full.
    """
    return rows.where(F.col(KEY).isNotNull()).select(
        trim_spaces(KEY).alias(KEY),
        trim_spaces("item_name").alias("item_name"),
        trim_spaces("author").alias("author"),
        leading_year("created_text", trim=False).alias("created_year"),
        trim_spaces("department").alias("department"),
        F.col("description"),
        F.col(LOAD_TS).alias("date_import_utc"),
        F.col("source_system"),
        F.col(LOAD_TS).alias(START),
        F.lit(None).cast("timestamp").alias(END),
    )


def repeated_in_load(shaped: DataFrame) -> DataFrame:
    """(load time, trimmed key) pairs held by more than one row of the same load."""
    return (shaped.groupBy(START, KEY).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(START, KEY))


def prepare_loads(staging_rows: DataFrame) -> DataFrame:
    """Open versions of one or more loads, keys repeated within a load set aside."""
    shaped = shape_versions(staging_rows)
    return shaped.join(repeated_in_load(shaped), [START, KEY], "left_anti").select(*VERSION_COLUMNS)


def tracked(prefix: str = "") -> Column:
    """The compared values: NULL text reads as '' and a NULL year as -1."""
    parts = [F.coalesce(F.col(f"{prefix}{c}"), F.lit("")).alias(c) for c in TRACKED_TEXT]
    parts.append(F.coalesce(F.col(f"{prefix}created_year"), F.lit(-1)).alias("created_year"))
    return F.struct(*parts)


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def label_changes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Each incoming key labelled 'new', 'changed' or 'unchanged' against the current table."""
    cur = _prefixed(current.select(KEY, *TRACKED_TEXT, "created_year"), "_c_")
    joined = incoming.join(cur, incoming[KEY] == cur[f"_c_{KEY}"], "left")
    change = (F.when(F.col(f"_c_{KEY}").isNull(), F.lit("new"))
              .when(tracked() != tracked("_c_"), F.lit("changed")).otherwise(F.lit("unchanged")))
    return joined.select(*[incoming[c] for c in incoming.columns], change.alias("change"))


def apply_load(current: DataFrame, incoming: DataFrame, load_time) -> tuple[DataFrame, DataFrame]:
    """Apply one prepared load to the current table.

    Returns (new current, closed versions). New keys are inserted; a key
    whose tracked values differ is overwritten entirely and its old version
    closes at ``load_time``; unchanged and absent keys keep their rows. The
    caller checks that no closed version started at or after ``load_time``
    (see ``closing_violations``).
    """
    cur = _prefixed(current.select(*VERSION_COLUMNS), "_c_")
    inc = _prefixed(incoming.select(*VERSION_COLUMNS), "_i_")
    j = cur.join(inc, cur[f"_c_{KEY}"] == inc[f"_i_{KEY}"], "full_outer")
    has_cur, has_inc = F.col(f"_c_{KEY}").isNotNull(), F.col(f"_i_{KEY}").isNotNull()
    changed = has_cur & has_inc & (tracked("_c_") != tracked("_i_"))
    take_incoming = (has_inc & ~has_cur) | changed
    new_current = j.select(*[F.when(take_incoming, F.col(f"_i_{c}")).otherwise(F.col(f"_c_{c}")).alias(c)
                             for c in VERSION_COLUMNS])
    closed = j.where(changed).select(*[F.col(f"_c_{c}").alias(c) for c in VERSION_COLUMNS if c != END],
                                     F.lit(load_time).cast("timestamp").alias(END))
    return new_current, closed.select(*VERSION_COLUMNS)


def closing_violations(closed: DataFrame) -> Column:
    """Count of closed versions whose period would not start before it ends."""
    return F.count_if(F.col(END) <= F.col(START))


def earliest_withdrawals(current: DataFrame, withdrawals: DataFrame, key: str = KEY,
                         at: str = "withdrawn_at") -> DataFrame:
    """Per current key, the earliest withdrawal at or after its version's start.

    Withdrawal keys lose outer spaces and identical requests collapse first
    (a partial aggregation); requests for unknown keys or before the
    version's start drop out in the join. The minimum is again a partial
    aggregation, so a key with many requests never gathers them in one task.
    """
    w = withdrawals.select(trim_spaces(key).alias("_w_key"), F.col(at).alias("_w_at")).distinct()
    joined = current.select(KEY, START).join(w, (current[KEY] == w["_w_key"]) & (w["_w_at"] >= current[START]))
    return joined.groupBy(KEY).agg(F.min("_w_at").alias("_retire_at"))


def retire(current: DataFrame, withdrawals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Withdraw rows from the current table: returns (new current, retired versions).

    A current row is retired when a withdrawal of its key takes effect at or
    after the row's start; its period closes at the earliest such time.
    """
    ends = earliest_withdrawals(current, withdrawals)
    marked = current.join(ends, KEY, "left")
    retired = (marked.where(F.col("_retire_at").isNotNull())
               .select(*[F.col(c) for c in VERSION_COLUMNS if c != END], F.col("_retire_at").alias(END)))
    remaining = marked.where(F.col("_retire_at").isNull()).select(*VERSION_COLUMNS)
    return remaining, retired.select(*VERSION_COLUMNS)


def _events(prepared: DataFrame, withdrawals: DataFrame | None) -> DataFrame:
    loads = prepared.select(*VERSION_COLUMNS, F.col(START).alias("_t"), F.lit(0).alias("_kind"))
    if withdrawals is None:
        return loads
    w = withdrawals.select(trim_spaces(KEY).alias(KEY), F.col("withdrawn_at").alias("_t")).distinct()
    w = w.select(*[F.col(KEY) if c == KEY else F.lit(None).cast(prepared.schema[c].dataType).alias(c)
                   for c in VERSION_COLUMNS], "_t", F.lit(1).alias("_kind"))
    return loads.unionByName(w)


def version_history(prepared: DataFrame, withdrawals: DataFrame | None = None) -> DataFrame:
    """Every version of every key from all prepared loads (and withdrawals), with change labels.

    Events of a key are ordered by time, a withdrawal after a load at the
    same instant. A load is 'new' when no version of the key is open (first
    sight, or after a withdrawal), 'changed' when its tracked values differ
    from the previous load's, else 'unchanged'. A withdrawal takes effect
    only right after a load. Returned columns: the version columns plus
    ``change`` for load rows; closed periods end at the key's next opening
    load or effective withdrawal.
    """
    ev = _events(prepared, withdrawals)
    order = Window.partitionBy(KEY).orderBy("_t", "_kind")
    prev_kind = F.lag("_kind").over(order)
    prev_tracked = F.lag(tracked()).over(order)
    ev = ev.select("*", prev_kind.alias("_prev_kind"), prev_tracked.alias("_prev_tracked"))
    change = (F.when(F.col("_prev_kind").isNull() | (F.col("_prev_kind") == 1), F.lit("new"))
              .when(tracked() != F.col("_prev_tracked"), F.lit("changed")).otherwise(F.lit("unchanged")))
    labelled = ev.withColumn("change", F.when(F.col("_kind") == 0, change))
    effective = ((F.col("_kind") == 0) & (F.col("change") != "unchanged")) | (
        (F.col("_kind") == 1) & (F.col("_prev_kind") == 0))
    boundaries = labelled.where(effective)
    next_t = F.lead("_t").over(Window.partitionBy(KEY).orderBy("_t", "_kind"))
    versions = boundaries.withColumn(END, next_t).where(F.col("_kind") == 0)
    return versions.select(*VERSION_COLUMNS, "change")


def load_changes(prepared: DataFrame) -> DataFrame:
    """Every prepared key of every load with its change label against the state before the load."""
    order = Window.partitionBy(KEY).orderBy(START)
    prev = F.lag(tracked()).over(order)
    return prepared.select("*", prev.alias("_prev")).select(
        *prepared.columns,
        F.when(F.col("_prev").isNull(), F.lit("new")).when(tracked() != F.col("_prev"), F.lit("changed"))
        .otherwise(F.lit("unchanged")).alias("change"))


def as_of(versions: DataFrame, instant, key: str | None = None) -> DataFrame:
    """Versions valid at an instant: start <= instant < end (an open end is later than any instant)."""
    t = F.lit(instant).cast("timestamp")
    out = versions.where((F.col(START) <= t) & (F.col(END).isNull() | (t < F.col(END))))
    if key is not None:
        out = out.where(F.col(KEY) == key)
    return out


def check_periods(versions: DataFrame) -> DataFrame:
    """Broken periods: repeated (key, start), empty periods, and overlaps within a key.

    An overlap is a row starting before the latest end among the key's
    earlier-starting rows; that running maximum is a window aggregate, so
    no pairs of rows are formed. An open end counts as later than any
    instant.
    """
    v = versions.select(KEY, START, END)
    repeated = (v.groupBy(KEY, START).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select(KEY, START, F.lit("repeated_start").alias("kind")))
    empty = v.where(F.col(END) <= F.col(START)).select(KEY, START, F.lit("empty_period").alias("kind"))
    far = F.lit("9999-12-31 23:59:59").cast("timestamp")
    # A range frame needs a numeric order key: microseconds since the epoch.
    micros = F.unix_micros(F.col(START))
    earlier = Window.partitionBy(KEY).orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    latest_end = F.max(F.coalesce(F.col(END), far)).over(earlier)
    overlap = (v.select("*", latest_end.alias("_latest_end")).where(F.col(START) < F.col("_latest_end"))
               .select(KEY, START, F.lit("overlap").alias("kind")))
    return repeated.unionByName(empty).unionByName(overlap)


LOGGED_FIELDS = ["item_name", "author", "created_year", "department", "description"]


def change_log(versions: DataFrame) -> DataFrame:
    """One row per field in which a version differs from the one that ended when it started.

    NULL and '' are the same. A key's first version, and one that starts after a withdrawal, follow no other.
    """
    before = F.lag(F.struct(END, *LOGGED_FIELDS)).over(Window.partitionBy(KEY).orderBy(START))
    fields = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f"before.{f}").cast("string").alias("old_value"),
                                F.col(f).cast("string").alias("new_value")) for f in LOGGED_FIELDS))
    differing = F.filter(fields, lambda f: F.coalesce(f["old_value"], F.lit("")) != F.coalesce(f["new_value"], F.lit("")))
    return (versions.withColumn("before", before).where(F.col(f"before.{END}") == F.col(START))
            .select(KEY, F.col(START).alias("changed_at"), F.inline(differing), "source_system"))
