"""A live identity map: which source systems know each customer by e-mail.

Three tables grow with the changes, not with the history: each customer's newest row, the
e-mails that each source has shown, and the links per customer. A micro-batch recomputes the
links of the customers it changes and of those who hold an e-mail that a source shows for the
first time, and of nobody else. Links are replaced whole per customer, so a new e-mail takes
those of the old one away and brings those of rows that arrived long before.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit.functions.contact import match_email, normalize_email
from profilekit.streaming.runner import batch_path, read_batches, run_batches
from profilekit.streaming.versioned import VersionedTable

PEOPLE = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("seq", T.LongType()),
                       T.StructField("op", T.StringType()), T.StructField("email_normalized", T.StringType())])
KEYS = T.StructType([T.StructField("source_system", T.StringType()), T.StructField("email_normalized", T.StringType())])
LINKS = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("op", T.StringType()),
                      T.StructField("email_normalized", T.StringType()), T.StructField("sources", T.ArrayType(T.StringType()))])


class _Grown:
    """A table that each micro-batch adds one folder to. A replayed batch replaces its own folder
    and reads only those before it."""

    def __init__(self, spark, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def before(self, batch_id: int | None) -> DataFrame:
        rows = read_batches(self.spark, self.root, T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())]))
        return rows if batch_id is None else rows.where(F.col("batch") < batch_id)

    def newest(self, batch_id: int | None) -> DataFrame:
        """Each user's row of the last batch that wrote one."""
        columns = [c for c in self.schema.names if c != "user_id"]
        chosen = self.before(batch_id).groupBy("user_id").agg(F.max_by(F.struct(*columns), "batch").alias("_r"))
        return chosen.select("user_id", "_r.*")

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        path = batch_path(self.root, batch_id)
        rows.select(*self.schema.names).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)


def run_identity_map(changes: DataFrame, sources: Mapping[str, DataFrame], customers: DataFrame, target: str,
                     checkpoint: str) -> DataFrame:
    """Keep the identity map current while customer changes and rows of the ``sources`` arrive.

    ``customers`` (``user_id``, ``email``) is the state before the first change. Returns one row
    per customer for ``crm`` and one per source that has shown the customer's e-mail.
    """
    spark = changes.sparkSession
    start = VersionedTable(spark, f"{target}/start")
    if start.latest() is None:
        start.commit(customers.select("user_id", normalize_email("email").alias("email_normalized")), 0)
    people, keys, links = (_Grown(spark, f"{target}/{n}", s) for n, s in (("people", PEOPLE), ("keys", KEYS), ("links", LINKS)))

    def current(table: DataFrame) -> DataFrame:
        """The table's rows, and those of customers that it doesn't hold."""
        rest = start.read(0).join(table.select("user_id"), "user_id", "left_anti")
        return table.unionByName(rest, allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        row = F.struct("seq", "op", "email_normalized")
        latest = batch.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max(row).alias("_r")).select("user_id", "_r.*")
        known = people.newest(batch_id).select("user_id", F.col("seq").alias("_seq"))
        newer = latest.join(known, "user_id", "left").where("_seq IS NULL OR seq > _seq")
        changed = people.write(newer, batch_id)
        shown = batch.where("source_system IS NOT NULL AND email_normalized IS NOT NULL").select(*KEYS.names).distinct()
        fresh = keys.write(shown.join(keys.before(batch_id), KEYS.names, "left_anti"), batch_id)

        unchanged = current(people.newest(batch_id)).join(changed, "user_id", "left_anti")
        reached = unchanged.join(fresh, "email_normalized", "left_semi")
        affected = changed.unionByName(reached)
        everywhere = keys.before(batch_id).select(*KEYS.names).unionByName(fresh)
        held = everywhere.join(affected, "email_normalized", "left_semi").groupBy("email_normalized").agg(
            F.collect_set("source_system").alias("sources"))
        links.write(affected.join(held, "email_normalized", "left"), batch_id)

    events = [changes.where("source_schema = 'crm' AND source_table = 'customers'").select(
        "user_id", "seq", "op", normalize_email("email").alias("email_normalized"), F.lit(None).cast("string").alias("source_system"))]
    events += [rows.select(F.lit(None).cast("string").alias("user_id"), F.lit(None).cast("long").alias("seq"),
                           F.lit(None).cast("string").alias("op"), match_email("email").alias("email_normalized"),
                           F.lit(name).alias("source_system")) for name, rows in sources.items()]
    run_batches(reduce(DataFrame.unionByName, events), checkpoint, handle)

    found = current(links.newest(None)).where("op IS NULL OR op <> 'D'")
    systems = F.concat(F.array(F.lit("crm")), F.coalesce("sources", F.array().cast("array<string>")))
    return found.select("user_id", "email_normalized", F.explode(systems).alias("source_system"), F.lit(1.0).alias("match_score"))
