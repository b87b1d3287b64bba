"""JSON column functions: strict parsing, canonical text, repair and unwrapping.

All functions return native Spark ``Column`` expressions built on the ``variant``
type, so they run inside the JVM over whole tables.

Canonical JSON text has sorted object keys, no whitespace, unescaped non-ASCII, and
numbers in shortest form without an exponent (``1.0`` as ``1``, ``1e-5`` as ``0.00001``).
Numbers of more than 38 digits are read as doubles.

Strict parsing: ``try_parse_json`` alone accepts a valid prefix and ignores what
follows (``123 Main St`` would parse as ``123``). The text is therefore parsed
inside an array, followed by an end marker; it is accepted only when the marker is
the array's second element, which holds exactly when the whole text is one JSON
value. NaN, Infinity and repeated object keys are rejected by the parser itself.
"""

from __future__ import annotations

import json
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, MapType, StringType, StructType, VariantType

# Second array element placed after the text; a control character that valid
# input cannot produce by accident.
_END_VALUE = "\u0000end"
_END_JSON = '"\\u0000end"'

# A string, a number, or what stands between them in compact JSON text.
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[-0-9][-0-9.E]*+|[^-0-9"]++'
# How a double is written: always with a fraction, and with an exponent when far from 1.
_DOUBLE = r"^(-?)([0-9]+)\.([0-9]+?)0*(?:E(-?[0-9]+))?$"
# Below this the shortest text of a whole number has all its digits.
_EXACT_WHOLE = {DoubleType: 1e15, FloatType: 1e7}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (avoids re-parsing)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def strict_parse_json(text: Column | str) -> Column:
    """Variant of ``text`` when the whole text is one JSON value, else NULL.

    White space around the value is allowed. SQL NULL gives NULL; JSON ``null``
    gives a variant null (see ``F.is_variant_null``).
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("," + _END_JSON + "]")))
    return let(wrapped, lambda w: F.when(
        F.try_variant_get(w, "$[1]", "string") == F.lit(_END_VALUE),
        F.try_variant_get(w, "$[0]", "variant")))


def variant_kind(v: Column | str) -> Column:
    """JSON kind of a variant: object, array, string, number, boolean or null."""
    return let(F.schema_of_variant(_col(v)), lambda s: (
        F.when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(s.isNotNull(), F.lit("number"))))


def text_kind(text: Column | str) -> Column:
    """Kind of JSON text that is already known to parse: from its first character."""
    first = F.regexp_extract(_col(text), r"^[ \t\r\n]*(.)", 1)
    return (F.when(first == "{", F.lit("object"))
            .when(first == "[", F.lit("array"))
            .when(first == '"', F.lit("string"))
            .when(first.isin("t", "f"), F.lit("boolean"))
            .when(first == "n", F.lit("null"))
            .otherwise(F.lit("number")))


def canonical_json(v: Column | str) -> Column:
    """Canonical JSON text of a variant (JSON null gives the text ``null``)."""
    def tokens(text: Column) -> Column:
        return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_JSON_TOKEN), F.lit(0)), _plain_number), "")

    # Doubles always have a point, so most texts need no search by pattern.
    return let(F.to_json(_col(v)), lambda text: F.when(~text.contains("."), text)
               .when(text.rlike(r"[0-9]E-?[0-9]|\.0(?![0-9])"), tokens(text)).otherwise(text))


def _plain_number(token: Column) -> Column:
    """A double's text without exponent or closing zeros; any other token as it is."""
    sign, whole, fraction = (F.regexp_extract(token, _DOUBLE, i) for i in (1, 2, 3))
    fraction = F.when(fraction == "0", "").otherwise(fraction)
    exponent = F.coalesce(F.regexp_extract(token, _DOUBLE, 4).try_cast("int"), F.lit(0))
    # Zeros on both sides leave a digit wherever the point moves to.
    digits = F.concat(F.repeat(F.lit("0"), -exponent), whole, fraction, F.repeat(F.lit("0"), exponent - F.length(fraction)))
    point = F.length(whole) + F.greatest(exponent, F.lit(0))
    moved = F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits)))
    plain = let(moved, lambda m: F.when(m.rlike(r"^[0.]*$"), "0").otherwise(
        F.concat(sign, F.regexp_replace(F.regexp_replace(m, r"\.?0*$", ""), r"^0+(?=[0-9])", ""))))
    return F.when(token.rlike(_DOUBLE), plain).otherwise(token)


def json_quote(text: Column | str) -> Column:
    """The text encoded as a JSON string: quoted, with quotes and controls escaped."""
    return F.to_json(_col(text).cast("variant"))


def classify_json_text(text: Column | str, nan_as_null: bool = True) -> Column:
    """Kind of a whole JSON text, or ``invalid`` / ``missing``.

    The bare text ``NaN`` counts as null when ``nan_as_null``.
    """
    t = _col(text)
    parsed_kind = let(strict_parse_json(t), lambda v: F.when(v.isNull(), F.lit("invalid"))
                      .otherwise(text_kind(t)))
    out = F.when(t.isNull(), F.lit("missing"))
    if nan_as_null:
        out = out.when(t == "NaN", F.lit("null"))
    return out.otherwise(parsed_kind)


def parse_json_or_null(text: Column | str) -> Column:
    """Variant parsed once from the text; NULL for missing, invalid, ``NaN`` or JSON null."""
    return let(strict_parse_json(text), lambda v: F.when(~F.is_variant_null(v), v))


def repair_json(text: Column | str) -> Column:
    """Bring text to single-encoded canonical JSON, quoting text that is not JSON.

    NULL and the bare text ``NaN`` give ``null``. The text is parsed; if the result is
    a JSON string its content is parsed once more. If either parse fails, the result is
    the original text as a JSON string. Otherwise it is the canonical text of the last
    value. A value encoded three times therefore stays a JSON string.
    """
    t = _col(text)

    def last_value(v: Column) -> Column:
        return F.when(text_kind(t) == "string", strict_parse_json(F.try_variant_get(v, "$", "string"))).otherwise(v)

    return (F.when(t.isNull() | (t == "NaN"), F.lit("null"))
            .otherwise(F.coalesce(canonical_json(let(strict_parse_json(t), last_value)), json_quote(t))))


def decode_layers(text: Column | str, max_parses: int | None = 8) -> Column:
    """Parse repeatedly while the result is a JSON string, at most ``max_parses`` times.

    With None there is no limit: k layers of encoding take more than k * k characters, so
    the length of the text bounds the parses.

    Returns ``struct<state string, parses int, json string>``:

    * ``missing`` - SQL NULL; ``nan`` - the bare text ``NaN``;
    * ``invalid`` - a parse failed, ``parses`` counts those that succeeded;
    * ``string`` - still a JSON string after ``max_parses`` parses;
    * ``ok`` - ``json`` is the canonical text of the final, non-string value.
    """
    t = _col(text)
    acc_type = "struct<done:boolean,state:string,parses:int,text:string,json:string>"
    init = F.struct(F.lit(False).alias("done"), F.lit("string").alias("state"),
                    F.lit(0).alias("parses"), t.alias("text"),
                    F.lit(None).cast("string").alias("json")).cast(acc_type)

    def step(acc: Column, _i: Column) -> Column:
        def on_parsed(v: Column) -> Column:
            invalid = F.struct(F.lit(True).alias("done"), F.lit("invalid").alias("state"),
                               acc["parses"].alias("parses"), acc["text"].alias("text"),
                               F.lit(None).cast("string").alias("json"))
            deeper = F.struct(F.lit(False).alias("done"), F.lit("string").alias("state"),
                              (acc["parses"] + 1).alias("parses"),
                              F.try_variant_get(v, "$", "string").alias("text"),
                              F.lit(None).cast("string").alias("json"))
            final = F.struct(F.lit(True).alias("done"), F.lit("ok").alias("state"),
                             (acc["parses"] + 1).alias("parses"),
                             F.lit(None).cast("string").alias("text"), canonical_json(v).alias("json"))
            return (F.when(v.isNull(), invalid)
                    .when(text_kind(acc["text"]) == "string", deeper)
                    .otherwise(final)).cast(acc_type)

        return F.when(acc["done"], acc).otherwise(let(strict_parse_json(acc["text"]), on_parsed))

    parses = F.lit(max_parses) if max_parses else (
        F.when(text_kind(t) == "string", F.floor(F.sqrt(F.length(t))).cast("int") + 1).otherwise(1))
    looped = F.aggregate(F.sequence(F.lit(1), parses), init, step)
    result = F.struct(looped["state"].alias("state"), looped["parses"].alias("parses"),
                      looped["json"].alias("json"))
    missing = F.struct(F.lit("missing").alias("state"), F.lit(None).cast("int").alias("parses"),
                       F.lit(None).cast("string").alias("json"))
    nan = F.struct(F.lit("nan").alias("state"), F.lit(None).cast("int").alias("parses"),
                   F.lit(None).cast("string").alias("json"))
    return F.when(t.isNull(), missing).when(t == "NaN", nan).otherwise(result)


def unwrap_json(text: Column | str, max_parses: int = 8) -> Column:
    """Clean a possibly multiply-encoded JSON text to one canonical encoding.

    NULL and ``NaN`` give ``null``; a failed parse, or a string left after
    ``max_parses`` parses, gives ``{}``. So ``"abc"`` gives ``{}`` and ``"123"``
    gives ``123``. Idempotent on its own output.
    """
    t = _col(text)
    layers = decode_layers(t, max_parses)
    return (F.when(t.isNull() | (t == "NaN"), F.lit("null"))
            .otherwise(F.coalesce(layers["json"], F.lit("{}"))))


def serialize_if_nested(v: Column | str) -> Column:
    """Text of a variant value, serialising objects only.

    Objects (and other non-string values) give their canonical JSON text, a JSON
    string gives its content unchanged, JSON null or an absent value gives NULL.
    Applying it to its own output (as a variant string) changes nothing.
    """
    c = _col(v)
    return let(variant_kind(c), lambda k: F.when(c.isNull() | (k == "null"), F.lit(None).cast("string"))
               .when(k == "string", F.try_variant_get(c, "$", "string"))
               .otherwise(canonical_json(c)))


def row_digest(columns: list[str]) -> Column:
    """A digest that is equal for rows with equal values, NULLs and NaNs included."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def text_digest(text: Column | str) -> Column:
    """The SHA-256 of a text, to compare long texts by."""
    return F.unhex(F.sha2(_col(text).cast("binary"), 256))


def to_json_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Encode columns of any type as canonical JSON text, each by its own type.

    Text gains quotes; structs, maps and arrays keep their NULL members; dates and times
    become text. NULL and NaN give ``null``, so the result is never missing.
    """
    def encoded(name: str, kind: DataType) -> Column:
        col = F.col(name)
        if isinstance(kind, (StructType, MapType, ArrayType)):
            return canonical_json(F.parse_json(F.to_json(col, {"ignoreNullFields": "false"})))
        if isinstance(kind, StringType):
            return json_quote(col)
        if isinstance(kind, (DoubleType, FloatType)):
            # Most numbers are whole: their digits are the text, and no pattern is needed.
            whole = col.try_cast("bigint")
            return F.when((F.abs(col) < _EXACT_WHOLE[type(kind)]) & (whole == col), whole.cast("string")).when(
                ~F.isnan(col), canonical_json(col.cast("variant")))
        return canonical_json(col if isinstance(kind, VariantType) else col.cast("variant"))

    kinds = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({name: F.coalesce(encoded(name, kinds[name]), F.lit("null")) for name in columns})


def json_object(members: dict[str, Column]) -> Column:
    """The text of a JSON object, from the JSON text of each member; names come sorted."""
    parts = [F.concat(F.lit(json.dumps(name, ensure_ascii=False) + ":"), members[name]) for name in sorted(members)]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
