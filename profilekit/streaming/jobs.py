"""Structured Streaming jobs.

Each ``run_*`` function takes a streaming DataFrame (see ``runner.file_stream``), an
output root and a checkpoint folder, processes everything available, and returns the
job's current result as a batch DataFrame. Restarting with the same checkpoint resumes
where the last committed micro-batch ended: append-only jobs use Spark's exactly-once
file sink; tables and counters per key keep their state in Spark's state store and write
only the keys that a batch changes; the others keep ``VersionedTable`` versions named by
batch id, so a replayed batch recomputes the same version from the same predecessor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit.functions.contact import normalize_email, normalize_name, routing_key
from profilekit.operators.changes import CHANGE_VALUES, apply_changes, match_rules, merge_change_state, select_changes
from profilekit.operators.contracts import check_records
from profilekit.operators.latest import latest_struct
from profilekit.operators.numbering import dense_number
from profilekit.operators.store import STORE_COLUMNS
from profilekit.plans.changes import DEFAULT_RULES, LOAD_AT, write_load
from profilekit.plans.landing import route_files, write_routed_files
from profilekit.plans.marketing import CLICK_TYPES, SEND_TYPES
from profilekit.plans.validation import summarize
from profilekit.streaming.runner import ROCKS_DB, STATE_STORE, batch_path, read_batches, run_batches, run_keyed, run_to_files
from profilekit.streaming.versioned import VersionedTable

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# ---------------------------------------------------------------- routing and landing


def run_route_files(uploads: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Route uploaded files as they arrive; bodies become files below ``target/files``, decisions go under ``target/routes``."""
    spark = uploads.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = route_files(batch).cache()
        try:
            write_routed_files(routed, f"{target}/files")
            routed.drop("body").write.mode("overwrite").parquet(batch_path(f"{target}/routes", batch_id))
        finally:
            routed.unpersist()

    run_batches(uploads, checkpoint, handle)
    schema = T.StructType([T.StructField(n, t) for n, t in (
        ("path", T.StringType()), ("dest", T.StringType()), ("accepted", T.BooleanType()), ("reason", T.StringType()))])
    return read_batches(spark, f"{target}/routes", schema)


def raw_messages(events: DataFrame) -> DataFrame:
    """Each event as a message: its non-NULL columns as a JSON object, timestamps as ISO-8601 UTC.

    ``source_system`` and ``event_id`` are copied from the row as they are.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in events.columns]), {"timestampFormat": ISO_MICROS})
    return events.select(F.col("source_system"), F.col("event_id"), value.alias("value"))


def run_land_stream_raw(web: DataFrame, mobile: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Append every web and mobile message unchanged (no deduplication) as JSON lines."""
    messages = raw_messages(web).unionByName(raw_messages(mobile))
    run_to_files(messages, checkpoint, f"{target}/raw", fmt="json", partition_by=("source_system",))
    schema = "event_id string, value string, source_system string"
    return web.sparkSession.read.schema(schema).json(f"{target}/raw").select("source_system", "event_id", "value")


def run_publish_events(records: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Validate web and mobile records; publish valid ones keyed for the event stream.

    Withheld records go to ``target/rejected`` with their reason; per-batch sent and
    withheld counts to ``target/counts``.
    """
    spark = records.sparkSession
    feeds = records.where(F.col("feed").isin("web_clickstream", "mobile_event"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check_records(batch).cache()
        try:
            v = F.try_parse_json("body")
            key = routing_key(F.try_variant_get(v, "$.user_id", "string"), F.try_variant_get(v, "$.event_id", "string"),
                              F.col("body"))
            sent = checked.where(F.col("status") == "valid").select("record_id", key.alias("key"), F.col("body").alias("value"))
            sent.write.mode("overwrite").parquet(batch_path(f"{target}/published", batch_id))
            checked.where(F.col("status") != "valid").select("record_id", "feed", "body", "status", "reason").write.mode(
                "overwrite"
            ).parquet(batch_path(f"{target}/rejected", batch_id))
            checked.groupBy().agg(
                F.count_if(F.col("status") == "valid").alias("sent"),
                F.count_if(F.col("status") != "valid").alias("withheld"),
            ).write.mode("overwrite").parquet(batch_path(f"{target}/counts", batch_id))
        finally:
            checked.unpersist()

    run_batches(feeds, checkpoint, handle)
    schema = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("key", T.StringType()),
                           T.StructField("value", T.StringType())])
    return read_batches(spark, f"{target}/published", schema)


def run_land_change_feed(changes: DataFrame, target: str, checkpoint: str,
                         rules: Sequence[tuple[str, str]] = (("crm", "%"),)) -> DataFrame:
    """Land changes of the tables matching the include rules, gzip JSON partitioned by table."""
    columns = changes.columns
    selected = changes.where(match_rules("source_schema", "source_table", rules))
    run_to_files(selected, checkpoint, f"{target}/changes", fmt="json", partition_by=("source_table",),
                 options={"compression": "gzip", "timestampFormat": ISO_MICROS})
    landed = changes.sparkSession.read.schema(changes.schema).option("timestampFormat", ISO_MICROS).json(f"{target}/changes")
    return landed.select(*columns)


def run_replicate_tables(changes: DataFrame, log: DataFrame, customers: DataFrame, target: str, checkpoint: str,
                         load_at: str = LOAD_AT, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """Copy the selected source tables in full, then land every later change exactly once.

    The copy records the log position it was taken at, and the feed starts right after it, so
    a change is either in the copy or in the feed, however late or often it is delivered.
    ``log`` is the change table that the copy is taken from, ``customers`` the full load of the
    customer table. Feed files are gzip JSON, partitioned by table. Returns the copy, its rows
    marked ``L``, and the feed.
    """
    spark = changes.sparkSession
    spark.conf.set(STATE_STORE, ROCKS_DB)
    cutover = write_load(log, customers, target, load_at, rules)
    columns = ["source_schema", "source_table", "op", "seq", "user_id", *CHANGE_VALUES]
    later = changes.where((F.col("seq") > cutover) & match_rules("source_schema", "source_table", rules)).select(*columns)
    run_to_files(later.dropDuplicates(["seq"]), checkpoint, f"{target}/feed", fmt="json",
                 partition_by=("source_schema", "source_table"), options={"compression": "gzip", "timestampFormat": ISO_MICROS})
    feed = spark.read.schema(later.schema).option("timestampFormat", ISO_MICROS).json(f"{target}/feed").select(*columns)
    copied = T.StructType([*[later.schema[c] for c in columns if c not in ("op", "seq")], T.StructField("last_seq", T.LongType())])
    load = spark.read.schema(copied).parquet(f"{target}/load").withColumnRenamed("last_seq", "seq").withColumn("op", F.lit("L"))
    return load.select(*columns).unionByName(feed)


# ---------------------------------------------------------------- deduplication


def run_dedupe_events(events: DataFrame, target: str, checkpoint: str, horizon_hours: int = 24) -> DataFrame:
    """Emit each event_id once, at its first arrival; later copies within the horizon are dropped.

    State keeps only ids first seen within ``horizon_hours`` of the newest arrival. Copies
    without an arrival time cannot be placed in time: their ids wait in a small pending
    table and count as first arrivals (with no time) only if no dated copy is ever emitted.
    """
    spark = events.sparkSession
    schema = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("first_ingested", T.TimestampType())])
    state = VersionedTable(spark, f"{target}/state", schema)
    pending = VersionedTable(spark, f"{target}/pending", T.StructType([T.StructField("event_id", T.StringType())]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = state.read_before(batch_id)
        dated = batch.where(F.col("ingestion_timestamp").isNotNull())
        firsts = dated.groupBy("event_id").agg(F.min("ingestion_timestamp").alias("first_ingested"))
        fresh = firsts.join(seen, "event_id", "left_anti")
        out = batch_path(f"{target}/out", batch_id)
        fresh.write.mode("overwrite").parquet(out)
        fresh = spark.read.parquet(out)
        merged = seen.unionByName(fresh)
        newest = merged.select(F.max("first_ingested")).scalar()
        state.commit(merged.where(F.col("first_ingested") >= newest - F.expr(f"INTERVAL {horizon_hours} HOURS")), batch_id)
        undated = batch.where(F.col("ingestion_timestamp").isNull()).select("event_id")
        pending.commit(pending.read_before(batch_id).unionByName(undated).distinct(), batch_id)

    run_batches(events, checkpoint, handle)
    emitted = read_batches(spark, f"{target}/out", schema)
    never_dated = pending.read().join(emitted, "event_id", "left_anti").select(
        "event_id", F.lit(None).cast("timestamp").alias("first_ingested"))
    return emitted.unionByName(never_dated)


# ---------------------------------------------------------------- keyed tables


def _newest_change(changes: DataFrame, values: Sequence[str]) -> DataFrame:
    """Per user the change with the greatest ``seq`` of a stream, delete markers included."""
    ours = changes.where((F.col("source_schema") == "crm") & (F.col("source_table") == "customers"))
    newest = ours.groupBy("user_id").agg(F.max(F.struct("seq", "op", *values)).alias("_c"))
    return newest.select("user_id", "_c.*")


def run_apply_changes(changes: DataFrame, snapshot: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep the current customer table up to date as changes arrive, late and repeated ones included.

    The state holds each changed user's newest change, delete markers included, so a late
    older change never revives a deleted row. A micro-batch writes the users it changes, and
    the returned table is the snapshot with these applied.
    """
    newest = run_keyed(_newest_change(changes, CHANGE_VALUES), ["user_id"], checkpoint, f"{target}/changed")
    return apply_changes(snapshot, newest)


PROFILE_VALUES = ["email", "first_name", "last_name", "arrived_at"]


def run_publish_profiles(changes: DataFrame, stored: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep the served profile store up to date as CRM changes arrive, deletes included.

    ``stored`` is the starting store. The state keeps each changed user's newest change and
    the id given to users the store did not hold, also after their deletion, so a late
    older change revives nobody and no id is given twice. Users are numbered in the order
    in which their first change arrives.
    """
    spark = changes.sparkSession
    schema = T.StructType(
        [T.StructField("user_id", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("op", T.StringType())]
        + [changes.schema[v] for v in PROFILE_VALUES] + [T.StructField("profile_id", T.LongType())]
    )
    state = VersionedTable(spark, f"{target}/state", schema)
    known = stored.select("user_id").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = state.read_before(batch_id)
        rows = select_changes(batch)
        first = rows.groupBy("user_id").agg(F.min(F.struct("arrived_at", "seq")).alias("_first"))
        fresh = first.join(before.select("user_id").unionByName(known), "user_id", "left_anti")
        largest = stored.select("profile_id").unionByName(before.select("profile_id")).agg(F.max("profile_id")).first()[0]
        numbered = dense_number(fresh, [F.col("_first").asc()], name="profile_id", start=(largest or 0) + 1)
        ids = before.where(F.col("profile_id").isNotNull()).select("user_id", "profile_id").unionByName(
            numbered.select("user_id", "profile_id"))
        merged = merge_change_state(before, rows, values=PROFILE_VALUES)
        state.commit(merged.join(ids, "user_id", "left").select(*schema.names), batch_id)

    run_batches(changes, checkpoint, handle)
    return served_profiles(stored, state.read())


def served_profiles(stored: DataFrame, state: DataFrame) -> DataFrame:
    """The starting store with every user's newest change applied."""
    current = state.where(F.col("op") != "D").select(
        "user_id", F.col("profile_id").alias("_new_id"), normalize_email("email").alias("email_normalized"),
        normalize_name("first_name").alias("first_name_std"), normalize_name("last_name").alias("last_name_std"),
        F.to_date("arrived_at").alias("ingest_date"))
    untouched = stored.join(state.select("user_id"), "user_id", "left_anti").select(*STORE_COLUMNS)
    changed = stored.select("user_id", "profile_id_str", "profile_id").join(current, "user_id").select(*STORE_COLUMNS)
    added = current.where(F.col("_new_id").isNotNull()).withColumns(
        {"profile_id": F.col("_new_id"), "profile_id_str": F.col("_new_id").cast("string")}).select(*STORE_COLUMNS)
    return untouched.unionByName(changed).unionByName(added)


def run_order_status(orders: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Latest state of every order; a row replaces the stored one only if it was ingested later."""
    columns = ["user_id", "status", "order_date", "total_amount", "currency"]
    newest = orders.groupBy("order_id").agg(
        latest_struct(["ingestion_timestamp"], columns).alias("_r"), F.count(F.lit(1)).alias("deliveries")
    ).select("order_id", *[F.col(f"_r.{c}").alias(c) for c in columns], "deliveries")
    return run_keyed(newest, ["order_id"], checkpoint, f"{target}/orders")


# ---------------------------------------------------------------- counters


def run_validation_summary(records: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Running per-feed passed, failed and no-contract counts.

    A native streaming aggregation: Spark's state store keeps the running counts in the
    checkpoint, and each micro-batch writes the complete counts as a new table version.
    """
    spark = records.sparkSession
    schema = T.StructType([T.StructField("feed", T.StringType())] + [
        T.StructField(c, T.LongType()) for c in ("passed", "failed", "no_contract")])
    counts = VersionedTable(spark, f"{target}/counts", schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts.commit(batch, batch_id)

    query = (
        summarize(check_records(records)).writeStream.outputMode("complete").foreachBatch(handle)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return counts.read()


def run_campaign_counters(events: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Campaign performance kept current; redeliveries are removed by event_id across the stream.

    The state store keeps the event ids seen and the counts per campaign and user, from which
    the counters and the users reached are summed up when read.
    """
    t = F.col("event_type")
    pairs = events.dropDuplicates(["event_id"]).groupBy("campaign_id", "user_id").agg(
        F.count_if(t.isin(SEND_TYPES)).alias("sends"),
        F.count_if(t == "email_open").alias("opens"),
        F.count_if(t.isin(CLICK_TYPES)).alias("clicks"),
        F.count_if(t == "unsubscribe").alias("unsubscribes"),
    )
    return campaign_counters_from_pairs(run_keyed(pairs, ["campaign_id", "user_id"], checkpoint, f"{target}/pairs"))


def campaign_counters_from_pairs(pairs: DataFrame) -> DataFrame:
    reached = F.col("users_sent")
    out = pairs.groupBy("campaign_id").agg(
        F.sum("sends").alias("sends"), F.sum("opens").alias("opens"), F.sum("clicks").alias("clicks"),
        F.sum("unsubscribes").alias("unsubscribes"),
        F.count_distinct(F.when(F.col("sends") > 0, F.col("user_id"))).alias("users_sent"),
        F.count_distinct(F.when(F.col("opens") > 0, F.col("user_id"))).alias("users_opened"),
        F.count_distinct(F.when(F.col("clicks") > 0, F.col("user_id"))).alias("users_clicked"),
    )
    return out.withColumns({
        "open_rate": F.when(reached > 0, F.col("users_opened") / reached),
        "click_rate": F.when(reached > 0, F.col("users_clicked") / reached),
    })


def run_profile_activity(events: DataFrame, profiles: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Per stored profile: distinct web events and the latest event time, kept current.

    ``profiles`` maps user_id to profile_id (smallest id when a user is stored twice).
    """
    owners = profiles.groupBy("user_id").agg(F.min("profile_id").alias("profile_id"))
    seen = events.join(owners, "user_id").groupBy("profile_id", "event_id").agg(F.max("event_timestamp").alias("last_seen"))
    per_event = run_keyed(seen, ["profile_id", "event_id"], checkpoint, f"{target}/events")
    return per_event.groupBy("profile_id").agg(F.count(F.lit(1)).alias("events"), F.max("last_seen").alias("last_seen"))


# ---------------------------------------------------------------- event-time windows


def _counted(events: DataFrame, lateness_hours: int) -> DataFrame:
    """Events with a time that are not known to be late; a missing arrival time is not lateness."""
    delay = F.unix_micros("ingestion_timestamp") - F.unix_micros("event_timestamp")
    late = F.coalesce(delay > lateness_hours * 3_600_000_000, F.lit(False))
    return events.where(F.col("event_timestamp").isNotNull() & ~late)


def run_active_users_hourly(web: DataFrame, mobile: DataFrame, target: str, checkpoint: str,
                            lateness_hours: int = 6) -> DataFrame:
    """Hourly events and distinct users per source; events landing > ``lateness_hours`` late are dropped.

    Open hours are state, keyed (hour, source, user). Each source keeps its own arrival
    clock (sources advance independently within a micro-batch); an hour of a source is
    closed and moved to the output once that source's newest arrival minus the lateness
    bound has passed its end, so state stays bounded in time.
    """
    spark = web.sparkSession
    cols = ["user_id", "event_timestamp", "ingestion_timestamp"]
    stream = web.select(F.lit("web").alias("source_system"), *cols).unionByName(
        mobile.select(F.lit("mobile").alias("source_system"), *cols)
    )
    schema = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("source_system", T.StringType()),
                           T.StructField("user_id", T.StringType()), T.StructField("events", T.LongType())])
    open_hours = VersionedTable(spark, f"{target}/open", schema)
    clock = VersionedTable(spark, f"{target}/clock", T.StructType(
        [T.StructField("source_system", T.StringType()), T.StructField("newest", T.TimestampType())]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        delta = _counted(batch, lateness_hours).groupBy(
            F.date_trunc("hour", "event_timestamp").alias("window_start"), "source_system", "user_id"
        ).agg(F.count(F.lit(1)).alias("events"))
        both = open_hours.read_before(batch_id).unionByName(delta)
        merged = both.groupBy("window_start", "source_system", "user_id").agg(F.sum("events").alias("events"))
        arrivals = batch.groupBy("source_system").agg(F.max("ingestion_timestamp").alias("newest"))
        clock.commit(clock.read_before(batch_id).unionByName(arrivals).groupBy("source_system").agg(
            F.max("newest").alias("newest")), batch_id)
        horizons = spark.read.parquet(clock.path(batch_id)).select(
            "source_system", (F.col("newest") - F.expr(f"INTERVAL {lateness_hours + 1} HOURS")).alias("_h"))
        judged = merged.join(F.broadcast(horizons), "source_system", "left").withColumn(
            "_closed", F.coalesce(F.col("window_start") < F.col("_h"), F.lit(False)))
        judged = judged.select(*schema.fieldNames(), "_closed").persist()
        try:
            judged.where("_closed").drop("_closed").write.mode("overwrite").parquet(batch_path(f"{target}/closed", batch_id))
            open_hours.commit(judged.where(~F.col("_closed")).drop("_closed"), batch_id)
        finally:
            judged.unpersist()

    run_batches(stream, checkpoint, handle)
    everything = read_batches(spark, f"{target}/closed", schema).unionByName(open_hours.read())
    # An hour reopened by a row arriving after it closed appears in both parts: merge per
    # key first, so every counted row counts once and every user once, in any arrival order.
    per_user = everything.groupBy("window_start", "source_system", "user_id").agg(F.sum("events").alias("events"))
    return per_user.groupBy("window_start", "source_system").agg(
        F.sum("events").alias("events"), F.count("user_id").alias("users"))


def merge_sessions(intervals: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Merge per-user intervals (start, last, events) whose gaps are at most ``gap_seconds``."""
    w = Window.partitionBy("user_id").orderBy("start", "last")
    prev_last = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    flagged = intervals.withColumn("_new", F.when(prev_last.isNull() | (F.col("start") > prev_last + gap), 1).otherwise(0))
    grouped = flagged.withColumn("_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("user_id", "_g").agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.sum("events").alias("events")
    ).drop("_g")


def run_session_windows(web: DataFrame, target: str, checkpoint: str, gap_minutes: int = 30,
                        lateness_hours: int = 6) -> DataFrame:
    """Session windows per signed-in user, closed after ``gap_minutes`` without events.

    Open sessions are state; new events merge into them (and may bridge two of them).
    A session is final once no counted event can still reach it, and moves to the output.
    """
    spark = web.sparkSession
    schema = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("start", T.TimestampType()),
                           T.StructField("last", T.TimestampType()), T.StructField("events", T.LongType())])
    open_sessions = VersionedTable(spark, f"{target}/open", schema)
    clock = VersionedTable(spark, f"{target}/clock", T.StructType([T.StructField("newest", T.TimestampType())]))
    signed_in = web.where(F.col("user_id").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = _counted(batch, lateness_hours).select(
            "user_id", F.col("event_timestamp").alias("start"), F.col("event_timestamp").alias("last"),
            F.lit(1).cast("bigint").alias("events"))
        merged = merge_sessions(open_sessions.read_before(batch_id).unionByName(counted), gap_minutes * 60)
        newest = clock.read_before(batch_id).unionByName(batch.select(F.max("ingestion_timestamp").alias("newest")))
        clock.commit(newest.select(F.max("newest").alias("newest")), batch_id)
        horizon = spark.read.parquet(clock.path(batch_id)).select(
            (F.col("newest") - F.expr(f"INTERVAL {lateness_hours * 60 + gap_minutes} MINUTES")).alias("h")).scalar()
        judged = merged.withColumn("_closed", F.coalesce(F.col("last") < horizon, F.lit(False))).persist()
        try:
            judged.where("_closed").drop("_closed").write.mode("overwrite").parquet(batch_path(f"{target}/closed", batch_id))
            open_sessions.commit(judged.where(~F.col("_closed")).drop("_closed"), batch_id)
        finally:
            judged.unpersist()

    run_batches(signed_in, checkpoint, handle)
    # Sessions closed before a bridging row arrived are merged again when read.
    everything = merge_sessions(
        read_batches(spark, f"{target}/closed", schema).unionByName(open_sessions.read()), gap_minutes * 60)
    return everything.select(
        "user_id", F.col("start").alias("window_start"),
        (F.col("last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("window_end"), "events")


def run_late_event_audit(web: DataFrame, mobile: DataFrame, target: str, checkpoint: str,
                         lateness_hours: int = 6) -> DataFrame:
    """Per source and event hour: rows received, and rows too late to count (landing more than
    ``lateness_hours`` after their event time), to tune the lateness bound of live counters.

    A native streaming aggregation: the state store keeps the running counts, and each
    micro-batch writes the complete counts as a new table version.
    """
    spark = web.sparkSession
    cols = ["event_timestamp", "ingestion_timestamp"]
    stream = web.select(F.lit("web").alias("source_system"), *cols).unionByName(
        mobile.select(F.lit("mobile").alias("source_system"), *cols))
    delay = F.unix_micros("ingestion_timestamp") - F.unix_micros("event_timestamp")
    counts = stream.groupBy(F.date_trunc("hour", "event_timestamp").alias("window_start"), "source_system").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > lateness_hours * 3_600_000_000).alias("late_rows"),
    )
    table = VersionedTable(spark, f"{target}/audit")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch, batch_id)

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(handle)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return table.read()
