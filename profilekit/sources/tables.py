"""Loading the landed source tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profilekit.session import use_utc

SOURCE_TABLES = (
    "crm_profiles",
    "order_records",
    "web_events",
    "mobile_events",
    "marketing_events",
    "raw_records",
    "upload_files",
    "crm_changes",
    "api_responses",
    "profile_store",
    "lookup_requests",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table. Column pruning and filters reach the Parquet scan."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three event tables keyed by the source name each stands for."""
    return {
        "web": read_table(spark, data_dir, "web_events"),
        "mobile": read_table(spark, data_dir, "mobile_events"),
        "marketing": read_table(spark, data_dir, "marketing_events"),
    }
