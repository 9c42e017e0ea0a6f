"""Strict JSON decoding of text payloads, evaluated inside the JVM.

A payload is accepted only when it is exactly one standard JSON value (double
quotes, no NaN or Infinity, nothing after it), that value is an object, and
every required field is present, not null and of the declared JSON kind.
Spark's ``try_parse_json`` rejects single quotes, NaN and cut-off text but
ignores trailing text, so the payload is parsed inside a two-element array
``[payload,checksum]``, whose second element is the payload's own hash: text
after the first value cannot hold it, so the array only parses to exactly those
two elements when the payload is one complete value.  Fields that occur twice
are no error; the last one counts.  Field kinds are read from the parsed variant
(``schema_of_variant``), never by casting, so a quoted number is not an
integer and an integer beyond 64 bits (stored as a decimal) is not either.

Variants are costly, and most payloads are good.  So each payload is first read by
``from_json`` into its typed fields; only one that isn't certainly good that way is
judged by the rules above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelpulse.session import prepare

# Rejection reasons, in the order they are tested.
MALFORMED, NOT_OBJECT, MISSING, TYPE = "malformed", "not_object", "missing", "type"

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_SPARK_TYPES = {"integer": "bigint", "string": "string", "number": "double",
                "boolean": "boolean"}


def _kind_ok(kind: Column, json_kind: str) -> Column:
    if json_kind == "integer":
        return kind.isin(*_INTEGER_KINDS)
    if json_kind == "string":
        return kind == "STRING"
    if json_kind == "boolean":
        return kind == "BOOLEAN"
    if json_kind == "number":
        return kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    raise ValueError(f"unknown JSON kind {json_kind!r}")


# How payloads are first read: by the standard, and whatever is wrong anywhere leaves a mark.
_MARK = "_damaged"
_STANDARD = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": _MARK}


def _read_typed(text: Column, fields: dict[str, str]) -> Column:
    """The payload's typed fields as the only element of ``payloads``."""
    names = ", ".join(f"`{name}`: {_SPARK_TYPES[kind]}" for name, kind in fields.items())
    return F.from_json(F.concat(F.lit('{"payloads":['), text, F.lit("]}")),
                       f"payloads array<struct<{names}>>, {_MARK} string", _STANDARD)


def _surely(value: Column, json_kind: str) -> Column:
    """Whether a field read by ``from_json`` is of this kind and has the value that a variant gives."""
    if json_kind == "string":  # other kinds are read as their JSON text
        return value.isNotNull() & ~value.rlike(r"^(?:[\[{0-9-]|true$|false$)")
    if json_kind == "number":  # texts like "NaN" are read as numbers, and -0.0 keeps its sign
        return (F.abs(value) > 0) & (F.abs(value) < float("inf"))
    return value.isNotNull()


def with_decoded_object(df: DataFrame, text: str, fields: dict[str, str],
                        reason_col: str = "reason") -> DataFrame:
    """``df`` plus ``reason_col`` and one decoded column per field.

    ``reason_col`` is null for an accepted payload, else the first failing
    rule: malformed, not_object, missing, type; the field columns are null
    unless the payload is accepted.  The work is staged over several
    projections so the payload is parsed once per row and each field is
    located once, instead of re-evaluating the parse inside every derived
    expression.
    """
    prepare(df.sparkSession)
    base = df.columns
    typed = df.select("*", _read_typed(F.col(text), fields).alias("_json_typed"))
    payloads = F.col("_json_typed.payloads")
    # Without a "]" of its own, the payload can't end the array, so all of it is the one element.
    good = ~F.col(text).contains("]") & F.col(f"_json_typed.{_MARK}").isNull() & (F.size(payloads) == 1)
    firsts = typed.select(*base, good.alias("_json_good"), *[F.get(payloads, F.lit(0))[name].alias(f"_json_t_{name}") for name in fields])
    certain = F.col("_json_good")
    for name, kind in fields.items():
        certain = certain & _surely(F.col(f"_json_t_{name}"), kind)
    sure = firsts.withColumn("_json_good", F.coalesce(certain, F.lit(False)))
    kept = [*base, "_json_good", *[f"_json_t_{name}" for name in fields]]
    doubtful = sure.select(*kept, F.when(~F.col("_json_good"), F.col(text)).alias("_json_text"))
    parsed = doubtful.select(
        "*",
        F.try_parse_json(F.concat(F.lit("["), F.col("_json_text"), F.lit(","), F.xxhash64("_json_text").cast("string"), F.lit("]")))
        .alias("_json_wrapped"),
        F.col("_json_text").rlike(r"^[\t\n\r ]*\{").alias("_json_is_object"))
    complete = (
        F.col("_json_wrapped").isNotNull()
        & (F.try_variant_get("_json_wrapped", "$[1]", "bigint") == F.xxhash64("_json_text"))
        & F.variant_get("_json_wrapped", "$[2]", "variant").isNull())
    located = parsed.select(
        *kept, "_json_is_object",
        F.coalesce(complete, F.lit(False)).alias("_json_complete"),
        *[F.variant_get("_json_wrapped", f"$[0]['{name}']", "variant").alias(f"_json_f_{name}")
          for name in fields])
    missing = F.lit(False)
    bad_type = F.lit(False)
    for name, kind in fields.items():
        sub = F.col(f"_json_f_{name}")
        missing = missing | sub.isNull() | F.is_variant_null(sub)
        bad_type = bad_type | ~_kind_ok(F.schema_of_variant(sub), kind)
    reason = (
        F.when(F.col("_json_good"), F.lit(None))
        .when(~F.col("_json_complete"), F.lit(MALFORMED))
        .when(~F.col("_json_is_object"), F.lit(NOT_OBJECT))
        .when(missing, F.lit(MISSING))
        .when(bad_type, F.lit(TYPE)))
    judged = located.select("*", reason.alias(reason_col))
    return judged.select(
        *base, reason_col,
        *[F.when(F.col("_json_good"), F.col(f"_json_t_{name}")).when(
            F.col(reason_col).isNull(), F.try_variant_get(f"_json_f_{name}", "$", _SPARK_TYPES[kind])).alias(name)
          for name, kind in fields.items()])


def with_typed_fields(df: DataFrame, text: str, fields: dict[str, str]) -> DataFrame:
    """``df`` plus one column per field: its value if it is of the declared JSON kind, else null.

    ``text`` holds payloads known to be whole objects, whatever their fields.
    """
    prepare(df.sparkSession)
    located = df.select("*", *[F.variant_get(F.try_parse_json(text), f"$['{name}']", "variant").alias(f"_json_f_{name}")
                               for name in fields])
    return located.select(
        *df.columns, *[F.when(_kind_ok(F.schema_of_variant(f"_json_f_{name}"), kind),
                              F.try_variant_get(f"_json_f_{name}", "$", _SPARK_TYPES[kind])).alias(name)
                       for name, kind in fields.items()])
