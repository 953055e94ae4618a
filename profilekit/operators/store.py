"""The keyed profile store: sparse documents, set-based upserts and lookups by id.

The store is a Parquet table keyed by ``profile_id_str``. An upsert never overwrites the
version it reads: it writes a new version folder and callers switch to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit.operators.latest import latest_per_key

STORE_COLUMNS = [
    "profile_id_str", "profile_id", "user_id", "email_normalized", "first_name_std", "last_name_std", "ingest_date",
]
NOT_FOUND = '{"error": "Customer not found"}'


def document(row_prefix: str = "") -> Column:
    """The served JSON document: id text, e-mail, names and ingest date; NULL keys omitted."""
    p = row_prefix
    return F.to_json(
        F.struct(
            F.col(f"{p}profile_id_str").alias("profile_id"),
            F.col(f"{p}email_normalized").alias("email_normalized"),
            F.col(f"{p}first_name_std").alias("first_name_std"),
            F.col(f"{p}last_name_std").alias("last_name_std"),
            F.date_format(F.col(f"{p}ingest_date"), "yyyy-MM-dd").alias("ingest_date"),
        )
    )


def profile_documents(store: DataFrame) -> DataFrame:
    """One sparse document per stored id; rows without an id are dropped."""
    return store.where(F.col("profile_id_str").isNotNull()).select("profile_id_str", document().alias("document"))


def upsert(store: DataFrame, items: DataFrame, key: str = "profile_id_str") -> DataFrame:
    """Replace whole items by key and keep stored keys absent from the batch.

    A key repeated in the batch keeps its row with the latest ingest date (ties resolve on
    the values); attributes missing from an item become NULL even if stored before.
    """
    cols = [c for c in STORE_COLUMNS if c in store.columns]
    order = ["ingest_date"] if "ingest_date" in cols else []
    batch = latest_per_key(items.select(*cols), [key], order, [c for c in cols if c != key]).select(*cols)
    kept = store.select(*cols).join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch)


def upsert_documents(stored: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Documents keyed by ``profile_id_str``: fresh ones replace stored ones whole, others stay."""
    if stored is None:
        return fresh
    return stored.join(fresh.select("profile_id_str"), "profile_id_str", "left_anti").unionByName(fresh)


def lookup(store: DataFrame, requests: DataFrame, id_col: str = "customer_id") -> DataFrame:
    """Answer each request: 200 and the document for a stored id, else 404 and an error body.

    Matching is exact; NULL and empty ids never hit.
    """
    docs = profile_documents(store).withColumnRenamed("profile_id_str", id_col)
    hits = requests.join(docs, id_col, "left")
    found = F.col("document").isNotNull() & (F.col(id_col) != "")
    return hits.select(
        "request_id",
        id_col,
        F.when(found, 200).otherwise(404).cast("int").alias("status"),
        F.when(found, F.col("document")).otherwise(F.lit(NOT_FOUND)).alias("body"),
    )


def change_report(old: DataFrame, new: DataFrame, key: str = "profile_id_str") -> DataFrame:
    """Mark each new-store row ``added``, ``changed`` or ``unchanged`` against the old store.

    Compared attributes: user id, e-mail and names (NULL equals NULL); ingest date is ignored.
    """
    compared = ["user_id", "email_normalized", "first_name_std", "last_name_std"]
    before = old.select(key, *[F.col(c).alias(f"_old_{c}") for c in compared], F.lit(True).alias("_stored"))
    joined = new.join(before, key, "left")
    same = None
    for c in compared:
        eq = F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        same = eq if same is None else same & eq
    change = F.when(F.col("_stored").isNull(), "added").when(same, "unchanged").otherwise("changed")
    return joined.select(*new.columns, change.alias("change"))
