"""Normalizers for e-mails, names, phones and whole records.

Each returns a built-in Column expression, so it runs inside whole-stage codegen and
works the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(_c(col))


def normalize_email(col: Column | str) -> Column:
    """E-mail normal form: trim U+0020 spaces, then lower-case. NULL stays NULL."""
    return F.lower(F.trim(_c(col)))


def normalize_name(col: Column | str) -> Column:
    """Trim spaces, then capitalize each space-separated word and lower-case the rest."""
    return F.initcap(F.trim(_c(col)))


def normalize_phone(col: Column | str) -> Column:
    """Keep ASCII digits only; a value without digits becomes the empty string."""
    return F.regexp_replace(_c(col), "[^0-9]", "")


def empty_as_null(col: Column | str) -> Column:
    """Treat an empty string as missing."""
    c = _c(col)
    return F.when(c != "", c)


def match_email(col: Column | str) -> Column:
    """Normalized e-mail usable as a match key: NULL when missing or empty."""
    return empty_as_null(normalize_email(col))


def match_phone(col: Column | str) -> Column:
    """Digits-only phone usable as a match key: NULL when no digit is left."""
    return empty_as_null(normalize_phone(col))


def name_block_key(col: Column | str) -> Column:
    """Lower-cased first letter of a name, a coarse blocking key."""
    return F.lower(F.substring(_c(col), 1, 1))


def email_well_formed(col: Column | str) -> Column:
    """One '@' with non-empty parts, no white space, and a dot inside the domain."""
    c = _c(col)
    return c.rlike(r"\A[^@\s]+@[^@\s]+\z") & F.substring_index(c, "@", -1).contains(".")


def _trim_value(col: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return F.trim(col)
    if isinstance(data_type, T.StructType):
        members = [_trim_value(col.getField(f.name), f.dataType).alias(f.name) for f in data_type.fields]
        return F.when(col.isNull(), F.lit(None).cast(data_type)).otherwise(F.struct(*members))
    return col


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim every string column and every string member of struct columns in one projection.

    Other types keep their type and value, so numbers are never turned into text.
    """
    return df.select(*[_trim_value(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def clean_contacts(df: DataFrame, email: str = "email", phone: str = "phone") -> DataFrame:
    """Clean contact fields in place: trimmed strings, lower-case e-mail, digits-only phone."""
    out = trim_strings(df)
    changes = {}
    if email in out.columns:
        changes[email] = F.lower(F.col(email))
    if phone in out.columns:
        changes[phone] = normalize_phone(phone)
    return out.withColumns(changes) if changes else out


def routing_key(user_id: Column | str, event_id: Column | str, body: Column | str) -> Column:
    """First non-empty of user id and event id, else a SHA-256 of the record text.

    The digest makes the last-resort key repeatable, so replays land on the same shard.
    """
    return F.coalesce(empty_as_null(user_id), empty_as_null(event_id), F.sha2(_c(body), 256))
