"""Typed decoding of raw order lines.

An order file holds one flat JSON object per line with four declared fields. Lines arrive
dirty: quoted or fractional ids, impossible dates, other date layouts, unknown extra fields,
truncated objects and notice lines. Decoding goes through Spark's VARIANT type so that the
JSON type of every field is known exactly (a quoted ``"5"`` is a string, ``5.0`` a decimal),
which the plain JSON reader hides by coercing values. Everything here is a built-in JVM
expression, so decoding stays inside whole-stage code generation.

Parsed-field rules:

* ``order_id``, ``order_customer_id``: the JSON integer in 64-bit range, else null;
* ``order_date``: the date when the text is ``yyyy-MM-dd`` (optionally a space and
  ``HH:mm:ss`` with a fraction) and names a real calendar day, else null;
* ``order_status``: the JSON string exactly as written, else null;
* a line that is not one complete JSON object gives null in all four;
* of a repeated key the last value counts. Spark only accepts such objects with the session setting
  ``spark.sql.variant.allowDuplicateKeys``, which decoding therefore turns on.

Each field also gets a state: ``valid``, ``missing`` (absent or JSON null) or ``invalid``
(present with a value the rule turns into null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The declared schema of an order record, as a DDL string.
ORDER_SCHEMA = "order_id bigint, order_date date, order_customer_id bigint, order_status string"
ORDER_FIELDS = ("order_id", "order_date", "order_customer_id", "order_status")

# Text accepted as an order date: yyyy-MM-dd, optionally a space and HH:mm:ss with a fraction.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"

# Field states reported by the schema validation report.
VALID, MISSING, INVALID = "valid", "missing", "invalid"

# JSON type each field must have to be valid, as named by schema_of_variant.
_FIELD_TYPES = {"order_id": "BIGINT", "order_date": "STRING", "order_customer_id": "BIGINT",
                "order_status": "STRING"}


def blank_line(value: Column) -> Column:
    """True for an empty line or one made only of white space."""
    return value.rlike(r"^\s*$")


# Stands behind a line while it is parsed, to tell whether the parser got to the line's end.
_LINE_END = "end of line"


def parse_line(value: Column) -> Column:
    """The line and a mark behind it as a VARIANT array, null if that is no JSON.

    Spark's parser ignores what follows a complete value, so a line alone could hold two objects.
    """
    text = F.concat(F.lit("["), value, F.lit(f',"{_LINE_END}"]'))
    return F.when(value.rlike(r"^\s*\{") & value.rlike(r"\}\s*$"), F.try_parse_json(text))


def _only_object(parsed: Column) -> Column:
    """The line's object if the mark follows it directly, else null."""
    end = F.try_variant_get(parsed, "$[1]", "string")
    return F.when(end == _LINE_END, F.try_variant_get(parsed, "$[0]", "variant"))


def _typed(name: str, fv: Column, jtype: Column) -> Column:
    want = _FIELD_TYPES[name]
    if name == "order_date":
        text = F.when(jtype == want, F.try_variant_get(fv, "$", "string"))
        return F.when(text.rlike(DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    sql_type = "bigint" if want == "BIGINT" else "string"
    return F.when(jtype == want, F.try_variant_get(fv, "$", sql_type))


def _state(is_object: Column, jtype: Column, parsed: Column) -> Column:
    return F.when(is_object, F.when(jtype.isNull() | (jtype == "VOID"), F.lit(MISSING))
                  .when(parsed.isNotNull(), F.lit(VALID))
                  .otherwise(F.lit(INVALID)))


def decode_order_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add is_object, the four parsed fields and their states to a frame of raw lines.

    Each JSON text is parsed once per row: the parsed value comes out of a generator, below
    which filters on decoded fields are not moved together with a copy of the parsing.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    base = lines.columns
    parsed = lines.select(*base, F.inline(F.array(F.struct(parse_line(F.col(value)).alias("_line")))))
    parsed = parsed.select(*base, F.inline(F.array(F.struct(_only_object(F.col("_line")).alias("_v")))))
    fields = parsed.select(
        *base, F.col("_v").isNotNull().alias("is_object"),
        *[F.try_variant_get("_v", f"$.{f}", "variant").alias(f"_{f}") for f in ORDER_FIELDS])
    typed = fields.select(
        *base, "is_object",
        *[F.schema_of_variant(f"_{f}").alias(f"_{f}_t") for f in ORDER_FIELDS],
        *[F.col(f"_{f}") for f in ORDER_FIELDS])
    out = typed.select(
        *base, "is_object",
        *[_typed(f, F.col(f"_{f}"), F.col(f"_{f}_t")).alias(f) for f in ORDER_FIELDS],
        *[F.col(f"_{f}_t") for f in ORDER_FIELDS])
    return out.select(
        *base, "is_object", *ORDER_FIELDS,
        *[_state(F.col("is_object"), F.col(f"_{f}_t"), F.col(f)).alias(f"{f}_state")
          for f in ORDER_FIELDS])


def defect_of(decoded: Column) -> Column:
    """'malformed' for a line that is not one JSON object, 'bad_field' when a known field is
    present with a value of the wrong form, else null (a clean record)."""
    bad = None
    for f in ORDER_FIELDS:
        c = decoded[f"{f}_state"] == INVALID
        bad = c if bad is None else (bad | c)
    return (F.when(~decoded["is_object"], F.lit("malformed"))
            .when(bad, F.lit("bad_field")))


def field_texts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``<field>_text`` for each declared field: its string, or its number if written without an
    exponent, as text; null for anything else."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    base = lines.columns
    parsed = lines.select(*base, F.inline(F.array(F.struct(_only_object(parse_line(F.col(value))).alias("_v")))))
    field = lambda f, kind: F.try_variant_get("_v", f"$.{f}", kind)
    plain = lambda f: F.schema_of_variant(field(f, "variant")).rlike("^(STRING|BIGINT|DECIMAL)")
    return parsed.select(*base, *[F.when(plain(f), field(f, "string")).alias(f"{f}_text") for f in ORDER_FIELDS])
