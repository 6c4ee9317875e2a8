"""vitrine: Spark jobs for museum-catalogue data.

The package ingests catalogue exports (JSON arrays, delimited text, Parquet,
database tables and folders of dropped files), profiles and cleans the
records, scores their quality, promotes them from audited staging tables to
a validated production table, keeps a versioned row history for
point-in-time queries and produces grouped, ranked and summary reports.

Every operator is a plain function from DataFrame to DataFrame (or Column to
Column) so that jobs compose with ``DataFrame.transform`` and Catalyst sees
one declarative plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
