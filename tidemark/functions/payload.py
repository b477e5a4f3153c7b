"""Payload decoding for the tick messages.

``parse_payload`` reads the nine wire fields with a fixed schema: a field that is
absent or not of its type (a quoted price, a fractional volume, a symbol that is
a number) becomes null and the other fields are still read; ``NaN`` stays NaN;
unknown fields are ignored. A payload that is not exactly one JSON object, such
as an object with text behind it, gives null.

Spark's JSON functions stop reading behind the first value. So a payload is read
as the first element of an array that this module closes itself: text behind the
object then breaks the array or changes its length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import WIRE_TICK_SCHEMA

# Non-numeric number tokens that the tick parser accepts as values.
_NON_NUMERIC_VALUE = r"(:\s*)(NaN|[+-]?Infinity|[+-]?INF)(\s*[,}\]])"
_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

_TEXT = [f.name for f in WIRE_TICK_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
_DOUBLES = [f.name for f in WIRE_TICK_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
# Ends the array around a payload. No payload has a field of this name, so none can
# end the array itself.
_CLOSING = "_tidemark_closing"


def _only_object(payload: Column, schema: T.StructType) -> Column:
    """The payload as a struct if it is exactly one JSON object, else null."""
    closed = T.StructType([*schema.fields, T.StructField(_CLOSING, T.IntegerType())])
    text = F.concat(F.lit("["), payload, F.lit(f',{{"{_CLOSING}":1}}]'))
    # The lambda keeps Spark from parsing once for the test and once for the value.
    return F.transform(F.array(F.from_json(text, T.ArrayType(closed), _OPTIONS)), lambda a: F.when(
        (F.size(a) == 2) & F.get(a, F.lit(1))[_CLOSING].isNotNull(), F.get(a, F.lit(0)).dropFields(_CLOSING)))[0]


def _maybe_mistyped(tick: Column) -> Column:
    """Spark reads a number as text and the text "NaN" as a number. True for values
    that may come from either; times are left out, as no number is a valid one."""
    unquoted = [F.lit("-0123456789tf[{").contains(F.left(tick[name], F.lit(1))) for name in _TEXT if name != "event_time"]
    quoted = [F.isnan(tick[name]) | (F.abs(tick[name]) == float("inf")) for name in _DOUBLES]
    return F.coalesce(F.array_contains(F.array(*[F.coalesce(c, F.lit(False)) for c in unquoted + quoted]), True), F.lit(False))


def _well_typed(tick: Column, payload: Column) -> Column:
    """``tick`` without text fields that are no strings and numbers that are quoted."""

    def checked(value: Column, json: Column) -> Column:
        is_text = lambda name: F.schema_of_variant(F.try_variant_get(json, f"$.{name}", "variant")) == "STRING"
        return F.struct(*[
            F.when(is_text(f.name) if f.name in _TEXT else ~is_text(f.name), value[f.name]).alias(f.name)
            for f in WIRE_TICK_SCHEMA.fields
        ])

    both = F.array(F.struct(tick.alias("tick"), F.try_parse_json(_strict_json(payload)).alias("json")))
    return F.transform(both, lambda b: F.when(b["tick"].isNotNull(), checked(b["tick"], b["json"])))[0]


def parse_payload(payload: Column) -> Column:
    """Payload text to a struct of the nine wire fields, all null if the payload is
    not exactly one JSON object.

    An object whose first closing brace is its last character has nothing behind
    it, so it is read as it is, which is faster than within an array.
    """
    plain = payload.startswith("{") & (F.instr(payload, "}") == F.length(payload))
    tick = F.when(plain, F.from_json(payload, WIRE_TICK_SCHEMA, _OPTIONS)).otherwise(_only_object(payload, WIRE_TICK_SCHEMA))
    return F.transform(F.array(tick), lambda t: F.when(_maybe_mistyped(t), _well_typed(t, payload)).otherwise(t))[0]


def _strict_json(payload: Column) -> Column:
    """The payload with ``NaN`` and the like read as ``null``, for functions that
    refuse such tokens; field names and other types are unaffected."""
    rewritten = F.regexp_replace(payload, _NON_NUMERIC_VALUE, "$1null$3")
    return F.when(payload.contains("NaN") | payload.contains("Inf") | payload.contains("INF"), rewritten).otherwise(
        payload
    )


def payload_field_names(payload: Column) -> Column:
    """Distinct top-level field names of a JSON-object payload; null otherwise."""
    return F.when(is_json_object(payload), F.array_distinct(F.json_object_keys(_strict_json(payload))))


def is_json_object(payload: Column) -> Column:
    """True when the payload is one complete JSON object; false for null text."""
    return _only_object(payload, T.StructType([T.StructField("symbol", T.StringType())])).isNotNull()
