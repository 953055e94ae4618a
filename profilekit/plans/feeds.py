"""Feeds of JSON records loaded in one run: clean, judge, store what is good, quarantine the rest."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.functions.contact import clean_contacts, normalize_email, normalize_name
from profilekit.functions.json_text import json_array, json_type, member_type, strict_json, text_member, text_or_missing
from profilekit.operators.contracts import MARKETING_EVENT_V1, check_contract
from profilekit.operators.identity import assign_ids
from profilekit.operators.latest import earliest_per_key, latest_per_key
from profilekit.operators.store import STORE_COLUMNS, upsert
from profilekit.plans.landing import route_files, write_routed_files
from profilekit.plans.store import previous_store
from profilekit.session import fresh_path
from profilekit.sources.files import CorruptInputError, scan_optional_source, sink_parquet
from profilekit.sources.tables import read_table
from profilekit.streaming.versioned import VersionedTable

CRM_FEED_TEXTS = [
    "schema_name", "schema_version", "source_system", "user_id", "email", "first_name", "last_name", "phone",
    "loyalty_tier", "created_at", "updated_at", "ingestion_timestamp",
]
ADDRESS_TEXTS = ["line1", "city", "postal_code", "country"]


def contact_feed(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned contacts, unreadable records) of CRM records held as JSON text in ``body``.

    A record is readable when it is one JSON object whose contact members are text and
    whose address is an object; null and absent members are fine, others are ignored.
    """
    parsed = records.withColumn("_v", strict_json(F.col("body")))
    v = F.col("_v")
    readable = F.coalesce(
        (json_type(v) == "object") & text_or_missing(v, CRM_FEED_TEXTS + [f"address.{m}" for m in ADDRESS_TEXTS])
        & ((member_type(v, "address") == "VOID") | member_type(v, "address").startswith("OBJECT")),
        F.lit(False),
    )
    address = F.when(member_type(v, "address").startswith("OBJECT"), F.struct(*[
        text_member(v, f"address.{m}").alias(m) for m in ADDRESS_TEXTS])).alias("address")
    texts = {m: text_member(v, m).alias(m) for m in CRM_FEED_TEXTS}
    before, after = CRM_FEED_TEXTS[:9], CRM_FEED_TEXTS[9:]
    members = parsed.where(readable).select("record_id", *[texts[m] for m in before], address, *[texts[m] for m in after])
    return clean_contacts(members), parsed.where(~readable).drop("_v")


def clean_contact_feed(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean the contact fields of the CRM feed and quarantine records that cannot be read.

    Writes ``contacts`` and ``quarantine`` under ``target`` (default: a new folder of the
    shared work folder) and returns the cleaned table. Fails when the feed holds records
    but none is readable.
    """
    root = target or fresh_path(spark, "contact-feed")
    feed = read_table(spark, data_dir, "raw_records").where(F.col("feed") == "crm_profile")
    cleaned, unreadable = contact_feed(feed)
    sink_parquet(unreadable, f"{root}/quarantine")
    sink_parquet(cleaned, f"{root}/contacts")
    contacts, rejected = spark.read.parquet(f"{root}/contacts"), spark.read.parquet(f"{root}/quarantine")
    if contacts.isEmpty() and not rejected.isEmpty():
        samples = [r.body for r in rejected.select("body").limit(5).collect()]
        raise CorruptInputError(f"the feed holds no readable record; samples: {samples}")
    return contacts


# Date and time as RFC 3339 writes them: full date, T, time, optional fraction, Z or offset.
RFC3339 = r"\A\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]\d\d:\d\d)\z"


def rfc3339_instant(text: Column) -> Column:
    """The instant of an RFC 3339 text; NULL for anything else."""
    return F.when(text.rlike(RFC3339), F.try_to_timestamp(F.upper(text)))


def response_records(responses: DataFrame) -> DataFrame:
    """One row per record of each response: array elements, or the whole value.

    A body that does not parse gives one row with ``_v`` and ``position`` NULL.
    """
    value = strict_json(F.col("body"))
    elements = F.coalesce(json_array(F.col("body")), F.when(value.isNotNull(), F.array(value)))
    split = responses.withColumn("_e", elements)
    records = split.where(F.col("_e").isNotNull()).select("fetch_id", "fetched_at", F.posexplode("_e").alias("position", "_v"))
    bodies = split.where(F.col("_e").isNull()).select(
        "fetch_id", "fetched_at", F.lit(None).cast("int").alias("position"), F.lit(None).cast("variant").alias("_v"))
    return records.withColumn("_v", F.coalesce("_v", F.parse_json(F.lit("null")))).unionByName(bodies)


def ingest_api_events(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Add the new valid events of marketing API responses to the marketing table.

    Each run appends a batch under ``target/marketing_events`` (default: a new folder of
    the shared work folder) and leaves out events in the landed table or in earlier
    batches, so a second run adds nothing. Rejected records and bodies go to this run's
    batch under ``target/rejected`` with their reason. Returns the events added.
    """
    root = target or fresh_path(spark, "api-events")
    run = f"batch={uuid.uuid4().hex}"
    checked = check_contract(response_records(read_table(spark, data_dir, "api_responses")), MARKETING_EVENT_V1)
    first = F.try_element_at("violations", F.lit(1))
    sink_parquet(
        checked.select("fetch_id", "fetched_at", "position", F.to_json("_v").alias("record"), "_v",
                       F.concat(first["path"], F.lit(":"), first["rule"]).alias("reason")),
        f"{root}/checked/{run}")
    judged = spark.read.parquet(f"{root}/checked/{run}")
    sink_parquet(judged.where(F.col("reason").isNotNull()).drop("_v"), f"{root}/rejected/{run}")
    v = F.col("_v")
    texts = ["event_id", "campaign_id", "user_id", "event_type", "channel", "utm_campaign"]
    valid = judged.where(F.col("reason").isNull()).select(
        *[text_member(v, c).alias(c) for c in texts], rfc3339_instant(text_member(v, "event_timestamp")).alias("event_timestamp"),
        "fetched_at", "fetch_id", "position")
    columns = ["event_id", "campaign_id", "user_id", "event_type", "event_timestamp", "channel", "utm_campaign", "fetch_id"]
    once = earliest_per_key(valid, ["event_id"], ["fetched_at", "fetch_id", "position"], columns)
    known = read_table(spark, data_dir, "marketing_events").select("event_id").unionByName(
        scan_optional_source(spark, f"{root}/marketing_events", ["event_id"]).select("event_id")).distinct()
    sink_parquet(once.join(known, "event_id", "left_anti"), f"{root}/marketing_events/{run}")
    return spark.read.parquet(f"{root}/marketing_events/{run}")


CRM_UPLOADS = "batch/crm/"


def publish_crm_uploads(spark: SparkSession, data_dir: str, target: str | None = None, version: int = 1,
                        ingest_date: str | None = None) -> DataFrame:
    """From uploaded CRM files to served profiles: route, standardize, assign ids, update the store.

    Under ``target`` (default: a new folder of the shared work folder) go the routed
    files, all standardized records, the quarantined array elements with path and
    position, and profile store ``version``, built on the version before it. Returns one
    row per uploaded user: the last record wins whole.
    """
    root = target or fresh_path(spark, "crm-uploads")
    uploads = read_table(spark, data_dir, "upload_files").where(F.col("path").startswith(CRM_UPLOADS))
    write_routed_files(route_files(uploads), f"{root}/files")
    elements = uploads.select("path", "uploaded_at", F.posexplode(json_array(F.col("body"))).alias("position", "_v"))
    v = F.col("_v")
    usable = F.coalesce(
        (json_type(v) == "object") & (text_member(v, "user_id") != "") & text_or_missing(v, ["email", "first_name", "last_name"]),
        F.lit(False))
    sink_parquet(elements.where(~usable).select("path", "position", F.to_json(v).alias("element")), f"{root}/quarantine")
    raw = {c: text_member(v, c) for c in ("user_id", "email", "first_name", "last_name")}
    sink_parquet(
        elements.where(usable).select(
            "path", "uploaded_at", "position", *[c.alias(n) for n, c in raw.items()],
            normalize_email(raw["email"]).alias("email_normalized"),
            normalize_name(raw["first_name"]).alias("first_name_std"),
            normalize_name(raw["last_name"]).alias("last_name_std")),
        f"{root}/standardized/crm")
    people = latest_per_key(
        spark.read.parquet(f"{root}/standardized/crm"), ["user_id"], ["uploaded_at", "path", "position"],
        ["email_normalized", "first_name_std", "last_name_std", "path"])
    table = VersionedTable(spark, f"{root}/profile_store")
    previous = previous_store(spark, data_dir, table, version)
    ids = assign_ids(people.select("user_id"), previous.select("user_id", "profile_id"))
    stored = previous.select("user_id", F.lit(True).alias("_stored")).distinct()
    sink_parquet(
        people.join(ids, "user_id").join(stored, "user_id", "left").select(
            "user_id", "profile_id", "email_normalized", "first_name_std", "last_name_std", "path",
            F.col("_stored").isNull().alias("is_new")),
        f"{root}/published/v={version}")
    published = spark.read.parquet(f"{root}/published/v={version}")
    day = F.current_date() if ingest_date is None else F.lit(ingest_date).cast("date")
    items = published.withColumns({"profile_id_str": F.col("profile_id").cast("string"), "ingest_date": day})
    table.commit(upsert(previous, items.select(*STORE_COLUMNS)), version)
    return published
