"""Delimited text: reading exports that keep codes as text, and writing reports as CSV.

NULL and the empty string stay apart in both directions: a NULL is written
as an empty unquoted field and read back as NULL; an empty string is
written as ``""`` and read back as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Control characters that no text holds, so that only unquoted empty fields read as NULL.
_NO_NULL_MARKER = "\x01\x02"


def _reader(spark: SparkSession, sep: str):
    return (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("nullValue", _NO_NULL_MARKER).option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def read_delimited(spark: SparkSession, path: str, sep: str = ";", text_columns: list[str] = (),
                   infer: bool = True) -> DataFrame:
    """Read a delimited file with a header, inferring types except for ``text_columns``.

    Inference would turn codes with leading zeros into numbers, so the
    inferred schema is patched and the file read again with it.
    """
    if not infer:
        return _reader(spark, sep).option("inferSchema", False).csv(path)
    inferred = _reader(spark, sep).option("inferSchema", True).option("samplingRatio", 1.0).csv(path).schema
    patched = T.StructType([T.StructField(f.name, T.StringType() if f.name in text_columns else f.dataType)
                            for f in inferred.fields])
    return _reader(spark, sep).schema(patched).csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a report as one UTF-8 CSV file with a header; fields with sep, quote or line break are quoted."""
    (df.repartition(1).write.mode("errorifexists").option("header", True).option("sep", sep).option("quote", '"')
     .option("escape", '"').option("emptyValue", '""').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    return _reader(spark, sep).schema(schema).csv(path)


def export_reports_csv(reports: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each named report under ``root/<name>`` and count the data rows read back."""
    counts = None
    for name, df in reports.items():
        path = f"{root.rstrip('/')}/{name}"
        write_csv(df, path)
        back = read_csv_report(df.sparkSession, path, df.schema)
        row = back.agg(F.count(F.lit(1)).alias("data_rows")).select(F.lit(name).alias("report"), "data_rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts
