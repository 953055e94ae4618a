"""Full copies of catalog tables selected by (schema pattern, table pattern) include rules."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from profilekit.operators.changes import wildcard_regex


def matching_tables(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """(database, table) names in the catalog matching any rule; ``%`` matches any run of characters."""
    compiled = [(re.compile(wildcard_regex(s)), re.compile(wildcard_regex(t))) for s, t in rules]
    found = []
    for db in spark.catalog.listDatabases():
        for table in spark.catalog.listTables(db.name):
            if table.isTemporary:
                continue
            if any(s.match(db.name) and t.match(table.name) for s, t in compiled):
                found.append((db.name, table.name))
    return sorted(found)


def snapshot_catalog_tables(spark: SparkSession, rules: Sequence[tuple[str, str]], target: str) -> DataFrame:
    """Copy each matching table in full to ``target/<database>/<table>``; return a manifest.

    The listing is metadata; each copy is a parallel Spark read and write.
    """
    manifest = []
    for db, table in matching_tables(spark, rules):
        path = f"{target.rstrip('/')}/{db}/{table}"
        spark.table(f"`{db}`.`{table}`").write.mode("overwrite").parquet(path)
        manifest.append((db, table, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(manifest, "source_schema string, source_table string, path string, rows long")
