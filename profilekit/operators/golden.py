"""Golden records: merge CRM profiles and web contacts by e-mail or phone.

A full outer match on e-mail followed by "CRM e-mail, else web e-mail, else CRM phone,
else web phone" gives every row the same key it would get on its own: a matched pair
shares its e-mail, and an unmatched row keeps its first identifier. The merge is
therefore one aggregation over the union of both sides keyed by each row's first
identifier, with no join whose NULL or very common keys would pile into one task.
``outer_match`` keeps the literal join form, which tests use to check the grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit.functions.contact import clean_contacts, empty_as_null


def contact_rows(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned contacts: e-mail and phone as match keys (empty counts as missing)."""
    cols = [c for c in ("email", "phone", *(keep or [])) if c in df.columns]
    cleaned = clean_contacts(df.select(*cols))
    out = cleaned.withColumns({"email": empty_as_null("email"), "phone": empty_as_null("phone")})
    for missing in {"email", "phone"} - set(df.columns):
        out = out.withColumn(missing, F.lit(None).cast("string"))
    return out


def primary_key(email: str = "email", phone: str = "phone") -> Column:
    return F.coalesce(F.col(email), F.col(phone))


def split_unresolved(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with an identifier, rows with none). The latter are never merged."""
    key = primary_key()
    return contacts.where(key.isNotNull()).withColumn("primary_id", key), contacts.where(key.isNull())


def _first_by_user(name: str) -> Column:
    """The non-NULL value of the smallest CRM user id (ties by the value)."""
    return F.min(F.when(F.col(name).isNotNull(), F.struct(F.col("user_id"), F.col(name))))[name].alias(name)


def golden_record(crm: DataFrame, web: DataFrame) -> DataFrame:
    """Per primary id: first and last name from CRM, and sorted distinct e-mails and phones.

    ``crm`` carries user_id, names, email, phone, primary_id; ``web`` email, phone, primary_id.
    Web contacts are reduced to distinct pairs first, so a very common e-mail costs one row.
    """
    web_pairs = web.select("primary_id", "email", "phone").distinct()
    both = crm.select("primary_id", "user_id", "first_name", "last_name", "email", "phone").unionByName(
        web_pairs, allowMissingColumns=True
    )
    return both.groupBy("primary_id").agg(
        _first_by_user("first_name"),
        _first_by_user("last_name"),
        F.array_sort(F.collect_set("email")).alias("emails"),
        F.array_sort(F.collect_set("phone")).alias("phones"),
    )


def order_lists(orders: DataFrame, crm_keys: DataFrame) -> DataFrame:
    """Per primary id, the sorted order ids of its CRM users' order rows, repeats kept."""
    mapping = crm_keys.select("user_id", "primary_id").distinct()
    return (
        orders.select("user_id", "order_id")
        .join(mapping, "user_id")
        .groupBy("primary_id")
        .agg(F.array_sort(F.collect_list("order_id")).alias("orders"))
    )


def attach_orders(gold: DataFrame, lists: DataFrame) -> DataFrame:
    """Left join of order lists; a record without orders gets NULL, not an empty list."""
    return gold.join(lists, "primary_id", "left")


def flag_high_value(gold: DataFrame, threshold: int = 2) -> DataFrame:
    """``high_value_flag``: strictly more than ``threshold`` orders; a NULL list is false."""
    return gold.withColumn("high_value_flag", F.coalesce(F.size("orders") > threshold, F.lit(False)))


def fill_missing(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Replace NULLs by per-column defaults.

    The merge jobs do not use it for phones: an empty phone would make every row without
    an e-mail share one primary id, so missing identifiers stay NULL there.
    """
    return df.na.fill(defaults)


def choose_primary_id(joined: DataFrame) -> DataFrame:
    """``match_email`` and ``match_phone`` prefer CRM over web; ``primary_id`` is the e-mail, else the phone."""
    out = joined.withColumns(
        {
            "match_email": F.coalesce("crm_email", "web_email"),
            "match_phone": F.coalesce("crm_phone", "web_phone"),
        }
    )
    return out.withColumn("primary_id", F.coalesce("match_email", "match_phone"))


def outer_match(crm: DataFrame, web: DataFrame) -> DataFrame:
    """Literal join form: full outer join on non-NULL e-mail, then choose the primary id."""
    c = crm.select(*[F.col(x).alias(f"crm_{x}") for x in crm.columns])
    w = web.select(*[F.col(x).alias(f"web_{x}") for x in web.columns])
    joined = c.join(w, F.col("crm_email") == F.col("web_email"), "full_outer")
    return choose_primary_id(joined)
