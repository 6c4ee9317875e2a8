"""Staging, dimension and production-table operators.

Production is rebuilt from one staging load: keyed rows with a plausible
year, trimmed text and a derived year. Keys repeated after trimming are set
aside (quarantined) rather than failing the load, and width checks run
before anything is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import ellipsize, leading_year, plausible_year, trim_spaces
from vitrine.operators.cleaning import PLACEHOLDER
from vitrine.operators.quality import check_contract

STAGED_COLUMNS = ["item_key", "item_name", "author", "created_text", "region", "department", "description"]
AUDIT_COLUMNS = ["load_timestamp_utc", "source_system", "load_process"]
PRODUCTION_COLUMNS = ["item_key", "item_name", "author", "created_year", "department", "description",
                      "date_import_utc", "source_system"]
# Column widths of the production table, in code points.
PRODUCTION_WIDTHS = {"key_too_long": ("item_key", 20), "department_too_long": ("department", 30),
                     "source_too_long": ("source_system", 20)}


def latest_load(staging: DataFrame, ts: str = "load_timestamp_utc") -> DataFrame:
    """Rows of the most recent load.

    The greatest load time is a scalar subquery; on a table partitioned by
    load time it prunes every other partition at scan time.
    """
    newest = staging.agg(F.max(ts)).scalar()
    return staging.where(F.col(ts) == newest)


def dimension_pairs(df: DataFrame, key: str = "department", attr: str = "region",
                    unknown: str = PLACEHOLDER) -> DataFrame:
    """Distinct (key, attribute) pairs with NULL replaced, no trimming or case change."""
    return df.select(F.coalesce(F.col(key), F.lit(unknown)).alias(key),
                     F.coalesce(F.col(attr), F.lit(unknown)).alias(attr)).distinct()


def build_dimension(df: DataFrame, key: str = "department", attr: str = "region",
                    unknown: str = PLACEHOLDER) -> DataFrame:
    """One row per key: the number of distinct attributes and the attribute when it is unique."""
    pairs = dimension_pairs(df, key, attr, unknown)
    return (pairs.groupBy(key).agg(F.count(F.lit(1)).alias("regions"), F.max(attr).alias("_any"))
            .select(key, F.when(F.col("regions") == 1, F.col("_any")).alias(attr), "regions"))


def dimension_violations(dimension: DataFrame) -> DataFrame:
    """Keys filed under more than one attribute value: a key violation of the dimension."""
    return dimension.where(F.col("regions") > 1)


def match_dimension(df: DataFrame, dim: DataFrame, key: str = "department", unknown: str = PLACEHOLDER,
                    attach: tuple[str, ...] = ()) -> DataFrame:
    """Keep rows whose key (NULL read as ``unknown``) equals a dimension key exactly.

    Without ``attach`` this is a semi-join; with it, the named dimension
    columns are added (the dimension keys must then be unique). Spark
    broadcasts the dimension when its measured size is under the broadcast
    threshold and otherwise shuffles both sides.
    """
    probe = F.coalesce(df[key], F.lit(unknown))
    if not attach:
        d = dim.select(F.col(key).alias("_dim_key"))
        return df.join(d, probe == d["_dim_key"], "left_semi")
    d = dim.select(F.col(key).alias("_dim_key"), *[F.col(c).alias(f"_dim_{c}") for c in attach])
    joined = df.join(d, probe == d["_dim_key"], "inner")
    for c in attach:
        joined = joined.withColumn(c, F.col(f"_dim_{c}"))
    return joined.drop("_dim_key", *[f"_dim_{c}" for c in attach])


def orphans(df: DataFrame, dim: DataFrame, key: str = "department", name: str = "records") -> DataFrame:
    """Distinct non-NULL keys absent from the dimension, with their row counts."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    d = dim.select(F.col(key).alias("_dim_key"))
    return counts.join(d, counts[key] == d["_dim_key"], "left_anti")


def production_candidates(load: DataFrame, current_year: int, dimension: DataFrame | None = None) -> DataFrame:
    """Rows of one load that may enter production, already shaped as production rows.

    Keeps keyed rows whose trimmed creation text starts with a year from
    1000 to ``current_year`` and, when a dimension is given, whose
    untrimmed department (NULL as 'inconnu') is a dimension member.
    """
    year = plausible_year("created_text", current_year)
    kept = load.where(F.col("item_key").isNotNull() & year.isNotNull())
    if dimension is not None:
        kept = match_dimension(kept, dimension)
    return kept.select(
        trim_spaces("item_key").alias("item_key"),
        trim_spaces("item_name").alias("item_name"),
        trim_spaces("author").alias("author"),
        leading_year("created_text", trim=True).alias("created_year"),
        trim_spaces("department").alias("department"),
        ellipsize("description", 1000).alias("description"),
        F.col("load_timestamp_utc").alias("date_import_utc"),
        "source_system",
    )


def repeated_keys(rows: DataFrame, key: str = "item_key") -> DataFrame:
    """Key values held by more than one row (already trimmed)."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)


def without_repeated_keys(rows: DataFrame, key: str = "item_key") -> DataFrame:
    """Set aside every row whose key occurs more than once.

    The repeated keys are aggregated first; an anti-join removes them. The
    repeated-key set is normally tiny, so adaptive execution broadcasts it;
    otherwise its skew handling splits a hot key across tasks.
    """
    return rows.join(repeated_keys(rows, key), key, "left_anti")


def load_contract_violations(candidates: DataFrame) -> DataFrame:
    """Constraint violations of the production table among candidate rows."""
    return check_contract(candidates, "item_key", {n: (F.col(c), w) for n, (c, w) in PRODUCTION_WIDTHS.items()})
