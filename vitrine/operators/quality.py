"""Data-quality rules, profiles and checks.

Flags are three-valued on purpose: a rule that cannot be evaluated (a NULL
input, a date that is not an integer) yields NULL, and summaries count only
true flags with ``count_if``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import char_length, date_or_bare_year, is_signed_integer_text, percent, trim_spaces

ANOMALY_RULES = ("missing_key", "bad_date", "unknown_region", "short_description")


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and percent of all rows for every column, in one scan."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
             for i, c in enumerate(cols)]
    return (counts.select("_total", F.inline(F.array(*pairs)))
            .select("column_name", "nulls", percent(F.col("nulls"), F.col("_total")).alias("percent")))


def region_domain_from(territories: DataFrame, col: str = "region") -> DataFrame:
    """Distinct valid region values, the validation domain."""
    return territories.select(F.col(col).alias("_domain_value")).where(F.col("_domain_value").isNotNull()).distinct()


def with_domain_flag(df: DataFrame, col: str, domain: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: NULL when ``col`` is NULL, else whether it is outside the domain.

    The domain is distinct, so the left join never duplicates rows; Spark
    broadcasts it when its measured size is under the broadcast threshold and
    shuffles both sides otherwise.
    """
    marked = domain.select(F.col("_domain_value"), F.lit(True).alias("_in_domain"))
    joined = df.join(marked, df[col] == marked["_domain_value"], "left")
    return (joined.withColumn(flag, F.when(F.col(col).isNotNull(), F.col("_in_domain").isNull()))
            .drop("_domain_value", "_in_domain"))


def bad_date_flag(col, lo: int, hi: int):
    """NULL unless the whole text is a signed integer; then whether it is outside lo..hi.

    A digit string too long for 64 bits is necessarily outside the range.
    """
    c = F.col(col) if isinstance(col, str) else col
    value = c.try_cast("long")
    return F.when(is_signed_integer_text(c), F.coalesce(~value.between(lo, hi), F.lit(True)))


def flag_anomalies(df: DataFrame, domain: DataFrame, current_year: int,
                   key: str = "item_key", date: str = "created_text", region: str = "region",
                   description: str = "description", min_description: int = 10) -> DataFrame:
    """Add the four anomaly flags of the catalogue rules."""
    flagged = with_domain_flag(df, region, domain, "unknown_region")
    return flagged.withColumns({
        "missing_key": F.col(key).isNull(),
        "bad_date": bad_date_flag(date, -3000, current_year),
        "short_description": char_length(description) < min_description,
    })


def anomaly_summary(flagged: DataFrame, rules=ANOMALY_RULES) -> DataFrame:
    """True count per rule and its percent of all rows, in one aggregation."""
    counts = flagged.agg(F.count(F.lit(1)).alias("_total"),
                         *[F.count_if(F.col(r)).alias(r) for r in rules])
    pairs = [F.struct(F.lit(r).alias("rule"), F.col(r).alias("flagged")) for r in rules]
    return (counts.select("_total", F.inline(F.array(*pairs)))
            .select("rule", "flagged", percent(F.col("flagged"), F.col("_total")).alias("percent")))


def quality_score(flagged: DataFrame, rules=ANOMALY_RULES) -> DataFrame:
    """100 - 100 * true flags / (rows * rules), rounded half up; NULL without rows."""
    total_flags = sum((F.count_if(F.col(r)) for r in rules), F.lit(0))
    counts = flagged.agg(F.count(F.lit(1)).alias("total_rows"), total_flags.cast("long").alias("total_flags"))
    slots = F.col("total_rows") * len(rules)
    return counts.select("total_rows", "total_flags",
                         percent(slots - F.col("total_flags"), slots).alias("score"))


def first_offenders(flagged: DataFrame, rules, order_by: list[str], n: int = 5,
                    cols: list[str] | None = None) -> DataFrame:
    """The first n rows, in the given order, whose flag is true, per rule.

    Each row is exploded once per failed rule; the ranking window is planned
    with a partial group limit, so every task forwards at most n rows per
    rule however many rows fail.
    """
    cols = cols or flagged.columns
    failed = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]), lambda x: x.isNotNull())
    exploded = flagged.select(F.explode(failed).alias("rule"), *cols)
    w = Window.partitionBy("rule").orderBy(*[F.asc(c) for c in order_by])
    return (exploded.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("rule", "rank", *cols))


def values_outside(df: DataFrame, col: str, domain: DataFrame, name: str = "records") -> DataFrame:
    """Distinct non-NULL values outside the domain, with their row counts."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    return counts.join(domain, counts[col] == domain["_domain_value"], "left_anti")


def joint_missing(df: DataFrame, a: str, b: str) -> DataFrame:
    """All rows, rows without a, without b, without both, and percent without both."""
    return (df.agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.col(a).isNull()).alias("without_author"),
                   F.count_if(F.col(b).isNull()).alias("without_description"),
                   F.count_if(F.col(a).isNull() & F.col(b).isNull()).alias("without_both"))
            .withColumn("percent_without_both", percent(F.col("without_both"), F.col("total"))))


def duplicate_keys(df: DataFrame, keys: list[str], keep_null: bool = False,
                   name: str = "occurrences") -> DataFrame:
    """Key values held by more than one row, with their counts."""
    if not keep_null:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def max_lengths(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with the longest code-point length of each column (NULL if all NULL)."""
    return df.agg(*[F.max(char_length(c)).alias(f"max_{c}") for c in cols])


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows violating a not-null test."""
    return df.where(F.col(col).isNull())


def check_not_future(df: DataFrame, col: str, today) -> DataFrame:
    """Rows whose text reads as a date after ``today`` (a bare year reads as 1 January).

    Text that does not read as a date passes.
    """
    return df.where(date_or_bare_year(col) > F.lit(today))


def test_verdicts(df: DataFrame, tests: dict) -> DataFrame:
    """Failing-row count and verdict per named test predicate, in one scan."""
    counts = df.agg(*[F.count_if(pred).alias(name) for name, pred in tests.items()])
    pairs = [F.struct(F.lit(n).alias("test"), F.col(n).alias("failing_rows")) for n in tests]
    return (counts.select(F.inline(F.array(*pairs)))
            .withColumn("passed", F.col("failing_rows") == 0))


def check_contract(df: DataFrame, key: str, widths: dict) -> DataFrame:
    """Violation counts: distinct trimmed keys held twice, and values wider than allowed.

    ``widths`` maps a check name to (column expression, maximum code points).
    NULL values never violate a width.
    """
    trimmed = trim_spaces(key)
    dup = (df.where(F.col(key).isNotNull()).groupBy(trimmed.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
           .agg(F.count_if(F.col("_n") > 1).alias("violations"))
           .select(F.lit("duplicate_key").alias("check_name"), "violations"))
    width_counts = df.agg(*[F.count_if(char_length(expr) > limit).alias(name)
                            for name, (expr, limit) in widths.items()])
    pairs = [F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations")) for n in widths]
    return dup.unionByName(width_counts.select(F.inline(F.array(*pairs))))
