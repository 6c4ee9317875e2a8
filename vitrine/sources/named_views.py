"""Catalog views over exact folders of Parquet files.

A view outlives the session in the metastore, and replacing it switches all
readers at once. It names the folders that were committed, so files of a
failed job beside them are never read.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def publish_view(spark: SparkSession, name: str, folders: list[str], columns: list[str],
                 condition: str = "true") -> None:
    """Make the rows of ``folders`` that meet ``condition`` readable as ``name``, replacing what the name meant before.

    All folders have the same columns. Several folders lie side by side in one parent folder, at
    the same depth: ``parent/<one of many>/rest``.
    """
    place = folders[0]
    if len(folders) > 1:
        parts = [f.split("/") for f in folders]
        depth = len(os.path.commonprefix(parts))
        place = "/".join([*parts[0][:depth], "{" + ",".join(p[depth] for p in parts) + "}", *parts[0][depth + 1:]])
    listed = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {listed} FROM parquet.`{place.replace('`', '``')}` "
              f"WHERE {condition}")
