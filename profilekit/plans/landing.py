"""Landing jobs: routing uploaded batch files and landing marketing API payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.functions.json_text import element_count, json_array, json_type, strict_json
from profilekit.session import fresh_path
from profilekit.sources.files import write_objects
from profilekit.sources.tables import read_table

BATCH_PREFIX = "batch/"


def route_files(files: DataFrame, path: str = "path", body: str = "body") -> DataFrame:
    """Route files under ``batch/``: to ``raw/`` when the whole text is one JSON array, else ``error/``.

    Only the leading ``batch/`` is rewritten. ``reason`` is ``not_array`` for other valid
    JSON and ``malformed`` for anything unparsable (trailing text, BOM, repeated keys, NaN).
    """
    candidates = files.where(F.col(path).startswith(BATCH_PREFIX))
    v = strict_json(F.col(body))
    kind = json_type(v)
    large = kind.isNull() & json_array(F.col(body)).isNotNull()
    routed = candidates.withColumn("_t", F.when(large, "array").otherwise(kind))
    accepted = F.coalesce(F.col("_t") == "array", F.lit(False))
    rest = F.expr(f"substr({path}, {len(BATCH_PREFIX) + 1})")
    return routed.select(
        path,
        F.concat(F.when(accepted, F.lit("raw/")).otherwise(F.lit("error/")), rest).alias("dest"),
        accepted.alias("accepted"),
        F.when(accepted, F.lit(None)).when(F.col("_t").isNotNull(), "not_array").otherwise("malformed").alias("reason"),
        body,
    )


def route_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing decision for every uploaded file under ``batch/``."""
    return route_files(read_table(spark, data_dir, "upload_files")).drop("body")


def store_upload_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write every uploaded file under ``batch/`` to its destination below ``target`` (default: a
    new folder of the shared work folder), and return the decisions."""
    routed = route_files(read_table(spark, data_dir, "upload_files"))
    write_routed_files(routed, target or fresh_path(spark, "routed-files"))
    return routed.drop("body")


def write_routed_files(routed: DataFrame, target: str) -> None:
    """Write each body unchanged as a file at ``target/<dest>``; originals are left in place.

    A replayed micro-batch writes the same files again.
    """
    write_objects(routed, target, "dest")


def land_payloads(responses: DataFrame) -> DataFrame:
    """Per fetch whose body is one JSON value: its time-stamped object key and record count."""
    v = strict_json(F.col("body"))
    key = F.concat(
        F.lit("marketing/raw/events_"), F.date_format("fetched_at", "yyyyMMdd'T'HHmmss"), F.lit(".json")
    )
    large = F.when(v.isNull(), F.size(json_array(F.col("body")))).cast("bigint")
    parsed = responses.withColumns({"_v": v, "_n": large}).where("_v IS NOT NULL OR _n IS NOT NULL")
    return parsed.select(
        "fetch_id", key.alias("object_key"), F.coalesce(element_count(F.col("_v")), "_n").alias("records"), "fetched_at",
        F.coalesce(F.to_json(F.col("_v")), "body").alias("json"),
    )


def land_api_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object key and record count of every marketing API response that parses as JSON."""
    return land_payloads(read_table(spark, data_dir, "api_responses")).select("fetch_id", "object_key", "records")


def write_landed_payloads(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write each key's latest body (ties: largest fetch id) as a JSON file at ``target/<object_key>``.

    ``target`` defaults to a new folder of the shared work folder. Returns every landed
    response with its key and record count.
    """
    landed = land_payloads(read_table(spark, data_dir, "api_responses"))
    latest = landed.groupBy("object_key").agg(
        F.max_by("json", F.struct("fetched_at", "fetch_id")).alias("body")
    )
    write_objects(latest, target or fresh_path(spark, "payloads"))
    return landed.select("fetch_id", "object_key", "records")
