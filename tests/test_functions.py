"""Contact normalizers and strict JSON parsing on hand-written values."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from profilekit.functions.contact import clean_contacts, email_well_formed, normalize_email, normalize_name, normalize_phone
from profilekit.functions.json_text import element_count, json_type, strict_json


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first()["y"]


def test_email_trims_spaces_only(spark):
    assert one(spark, normalize_email("x"), " A@X.Com ") == "a@x.com"
    assert one(spark, normalize_email("x"), "\tA@x.com") == "\ta@x.com"
    assert one(spark, normalize_email("x"), None) is None


def test_email_with_a_final_line_break_is_not_well_formed(spark):
    assert one(spark, email_well_formed("x"), "a@b.com") is True
    assert one(spark, email_well_formed("x"), "a@b.com\n") is False


def test_name_capitalizes_each_space_separated_word(spark):
    assert one(spark, normalize_name("x"), "o'neil mcDONALD anne-marie") == "O'neil Mcdonald Anne-marie"


def test_phone_keeps_digits(spark):
    assert one(spark, normalize_phone("x"), "+1 (555) 010-2000x34") == "1555010200034"
    assert one(spark, normalize_phone("x"), "n/a") == ""


def test_trim_reaches_struct_members_and_keeps_other_types(spark):
    df = spark.createDataFrame(
        [(" a ", 5, (" 00123 ", "City "), " +44 20 7946 0958 ", " X@Y.ORG ")],
        "s string, n int, address struct<postal_code:string,city:string>, phone string, email string",
    )
    row = clean_contacts(df).first()
    assert (row.s, row.n, row.address.postal_code, row.address.city) == ("a", 5, "00123", "City")
    assert (row.phone, row.email) == ("442079460958", "x@y.org")
    assert clean_contacts(df).schema == df.schema


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=" aB\t@.-x1", max_size=12))
def test_normalizers_are_idempotent(spark, text):
    df = spark.createDataFrame([(text,)], "x string")
    once = df.select(normalize_email("x").alias("e"), normalize_name("x").alias("n"), normalize_phone("x").alias("p"))
    twice = once.select(normalize_email("e").alias("e"), normalize_name("n").alias("n"), normalize_phone("p").alias("p"))
    assert once.first() == twice.first()


def test_strict_json(spark):
    cases = {
        "[]": ("array", 0), "[1]": ("array", 1), "{}": ("object", 0), "[1,": (None, None), "[1] junk": (None, None),
        "": (None, None), "﻿[]": (None, None), '{"a":1,"a":2}': (None, None), "[NaN]": (None, None),
        " [1, 2]\n": ("array", 2), "5": ("integer", None), '{"a": 1.0, "b": 2}': ("object", 2),
    }
    df = spark.createDataFrame([(k,) for k in cases], "b string")
    v = strict_json("b")
    got = {r.b: (r.t, r.n) for r in df.select("b", json_type(v).alias("t"), element_count(v).alias("n")).collect()}
    assert got == cases


def test_json_types_without_coercion(spark):
    df = spark.createDataFrame([('{"a": 1.0, "b": 1.5, "c": "1", "d": true, "e": null, "f": 1e2}',)], "b string")
    v = strict_json("b")
    row = df.select(*[json_type(F.try_variant_get(v, f"$.{k}", "variant")).alias(k) for k in "abcdefg"]).first()
    assert row.asDict() == {"a": "integer", "b": "number", "c": "string", "d": "boolean", "e": "null", "f": "integer",
                            "g": None}
