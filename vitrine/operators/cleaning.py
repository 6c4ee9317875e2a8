"""Projection, cleaning, deduplication and enrichment of catalogue records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from vitrine.functions import RunClock, ellipsize, first_year, is_present, prefix, strict_date, title_case

PLACEHOLDER = "inconnu"


def project_existing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order; absent ones are skipped."""
    present = set(df.columns)
    return df.select(*[c for c in cols if c in present])


def conform(df: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """Fit rows to a target schema in one projection.

    Fields absent from the input become the column default or NULL, extra
    fields are dropped and present ones are cast to the target type.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def stringify_scalars(df: DataFrame) -> DataFrame:
    """Cast every non-list column to text; list columns pass through untouched."""
    return df.select(*[F.col(f.name) if isinstance(f.dataType, ArrayType)
                       else F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields])


def with_audit(df: DataFrame, source_system: str, load_process: str, clock: RunClock,
               ts_col: str = "load_timestamp_utc") -> DataFrame:
    """Stamp the load: source, process and one timestamp shared by every row."""
    return df.withColumns({
        ts_col: clock.timestamp,
        "source_system": F.lit(source_system),
        "load_process": F.lit(load_process),
    })


def require_present(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any of the columns is NULL; empty strings stay."""
    for c in cols:
        df = df.where(F.col(c).isNotNull())
    return df


def fill_missing(df: DataFrame, cols: list[str], value: str = PLACEHOLDER) -> DataFrame:
    """Replace NULL by a placeholder in the given text columns."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def keep_first(df: DataFrame, keys: list[str], order: list[str], count_name: str | None = None) -> DataFrame:
    """Keep, for each key (NULL equal to NULL), the first row in the given order.

    A single aggregation takes the minimum of a struct led by the order
    columns: partial minima are combined before the shuffle, so a hot key
    sends one row per task and no group is ever sorted or gathered.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("_first")
    aggs = [first] + ([F.count(F.lit(1)).alias(count_name)] if count_name else [])
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in order + others]
    if count_name:
        out.append(F.col(count_name))
    return grouped.select(*out)


def lookup_ignore_case(df: DataFrame, col: str, value, cols: list[str]) -> DataFrame:
    """Rows whose lower-cased column equals a lower-case value (text or Column); accents and spaces matter."""
    wanted = F.lit(value) if isinstance(value, str) else value
    return df.where(F.lower(F.col(col)) == wanted).select(*cols)


def with_code_prefix(df: DataFrame, code: str, name: str, n: int = 2) -> DataFrame:
    """Add the first n characters of a code (a department from a commune code)."""
    return df.withColumn(name, prefix(code, n))


def changed_since(df: DataFrame, text_col: str, cutoff, name: str = "updated") -> DataFrame:
    """Rows whose strictly parsed date is after the cutoff, with the date added."""
    return df.withColumn(name, strict_date(text_col)).where(F.col(name) > F.lit(cutoff))


def enrich(df: DataFrame, clock: RunClock, summary_length: int = 200) -> DataFrame:
    """Add year, title-cased region, summary, rights flag and import date."""
    return df.withColumns({
        "created_year": first_year("created_text"),
        "region_normalised": title_case("region"),
        "description_summary": ellipsize("description", summary_length),
        "rights_protected": is_present("rights_note"),
        "import_date": clock.date,
    })


CLEANED_TEXT_COLUMNS = ["item_name", "author", "created_text", "region", "department"]


def cleaned_model(staged: DataFrame, require_key: bool = True, description_length: int = 300) -> DataFrame:
    """Keyed rows, placeholders for missing text, descriptions cut without ellipsis."""
    if require_key:
        staged = staged.where(F.col("item_key").isNotNull())
    return staged.select(*[F.coalesce(F.col(c), F.lit(PLACEHOLDER)).alias(c) for c in CLEANED_TEXT_COLUMNS],
                         prefix("description", description_length).alias("description"))
