"""Decoding of JSON message payloads with strict validity rules.

A payload counts as a reading only when the whole text is one JSON object whose
``latitude`` and ``longitude`` are JSON numbers and whose ``time`` is a JSON string.  Spark's
``from_json`` is too forgiving for that test (it fills fields from a cut-off text and turns a
number into text), so the payload is parsed once into a VARIANT with ``try_parse_json`` and
every field is checked for its JSON type before it is cast.  All of this runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Type names that schema_of_variant reports for JSON numbers (decimals carry their precision).
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMERIC_TYPES = _INTEGER_TYPES + ["FLOAT", "DOUBLE"]


#: Stands after a text while it is parsed, because the parser ignores whatever follows the first value.
END_MARK = "end of text 7f3a9c51e0d84b26"


def with_payload(df: DataFrame, value: str, keep: Sequence[str], payload: str = "_payload") -> DataFrame:
    """The columns ``keep``, and a binary or string column as the VARIANT ``payload``.

    It is null unless the whole value is one JSON value in valid UTF-8.  The text is parsed once, as the first element
    of a list whose second and last must be the end mark.
    """
    text = F.col(value).cast("string")
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    parts = F.col("_parts")
    whole = (F.size(parts) == 2) & (F.try_variant_get(F.get(parts, F.lit(1)), "$", "string") == END_MARK)
    parsed = df.select(*keep, F.when(F.is_valid_utf8(text), F.try_variant_get(marked, "$", "array<variant>")).alias("_parts"))
    return parsed.select(*keep, F.when(whole, F.get(parts, F.lit(0))).alias(payload))


def json_type(variant: Column, path: str) -> Column:
    """The JSON type name of the value at ``path`` (``STRING``, ``BIGINT``, ``DOUBLE``, ``VOID``...)."""
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def is_number(variant: Column, path: str) -> Column:
    t = json_type(variant, path)
    return F.coalesce(t.isin(_NUMERIC_TYPES) | t.startswith("DECIMAL("), F.lit(False))


def is_integer(variant: Column, path: str) -> Column:
    t = json_type(variant, path)
    return F.coalesce(t.isin(_INTEGER_TYPES) | (t.startswith("DECIMAL(") & t.endswith(",0)")), F.lit(False))


def is_string(variant: Column, path: str) -> Column:
    return F.coalesce(json_type(variant, path) == "STRING", F.lit(False))


def number_at(variant: Column, path: str, spark_type: str = "double") -> Column:
    """The number at ``path`` cast to ``spark_type``; null when absent or not a JSON number."""
    return F.when(is_number(variant, path), F.try_variant_get(variant, path, spark_type))


def integer_at(variant: Column, path: str, spark_type: str = "bigint") -> Column:
    """The integer at ``path``; null when absent, fractional or not a JSON number."""
    return F.when(is_integer(variant, path), F.try_variant_get(variant, path, spark_type))


def string_at(variant: Column, path: str) -> Column:
    """The string at ``path``; null when absent or not a JSON string."""
    return F.when(is_string(variant, path), F.try_variant_get(variant, path, "string"))


def has_site(variant: Column) -> Column:
    """True for a JSON object with numeric latitude and longitude."""
    return is_number(variant, "$.latitude") & is_number(variant, "$.longitude")


def reading_is_valid(variant: Column) -> Column:
    """True for a JSON object with numeric latitude and longitude and a string time."""
    return has_site(variant) & is_string(variant, "$.time")


def decode_readings(df: DataFrame, value: str = "value", keep: tuple[str, ...] = (),
                    with_generated_time: bool = False, payload_col: str = "_payload", need_time: bool = True) -> DataFrame:
    """Decode reading payloads into ``latitude, longitude, time, temperature_2m`` and drop invalid ones.

    ``keep`` names envelope columns to carry along (for example ``timestamp``, ``partition``,
    ``offset``).  Resent and corrected messages are all kept; deduplication is a separate step.

    Without ``need_time``, a message with a site but no text time counts too and has a null time.

    The payload is parsed once per message.  Validity and the typed fields are then produced
    together by one generator (an array of zero or one struct), which keeps Catalyst from
    pushing the validity test below the parse and parsing the text again for every test.
    """
    v = F.col(payload_col)
    # Validity has already established the types of the first three fields.
    fields = [
        F.try_variant_get(v, "$.latitude", "double").alias("latitude"),
        F.try_variant_get(v, "$.longitude", "double").alias("longitude"),
        (F.try_variant_get(v, "$.time", "string") if need_time else string_at(v, "$.time")).alias("time"),
        number_at(v, "$.temperature_2m").alias("temperature_2m"),
    ]
    if with_generated_time:
        fields.append(string_at(v, "$.generated_time").alias("generated_time"))
    one_or_none = F.when(reading_is_valid(v) if need_time else has_site(v), F.array(F.struct(*fields)))
    return with_payload(df, value, keep, payload_col).select(*keep, F.inline(one_or_none))


def json_extract(df: DataFrame, col: str, paths: dict[str, tuple[str, str]]) -> DataFrame:
    """Scalars by JSON path from a text column: ``{output: (path, type)}``.

    The text is parsed once; a value of the wrong JSON type, or one that does not fit the
    requested type, is null.
    """
    v = F.col("_json")
    out = {}
    for name, (path, kind) in paths.items():
        if kind == "string":
            out[name] = string_at(v, path)
        elif kind in ("int", "bigint", "smallint", "tinyint"):
            out[name] = integer_at(v, path, kind)
        else:
            out[name] = number_at(v, path, kind)
    return with_payload(df, col, df.columns, "_json").withColumns(out).drop("_json")


def json_array_rows(df: DataFrame, col: str, keep: tuple[str, ...], fields: dict[str, tuple[str, str]],
                    index: str = "idx") -> DataFrame:
    """One row per element of a JSON array held in text, with its 0-based position and typed fields."""
    parsed = with_payload(df, col, keep, "_doc")
    arrays = parsed.where(F.schema_of_variant("_doc").startswith("ARRAY"))
    elems = arrays.select(*keep, F.posexplode(F.variant_get("_doc", "$", "array<variant>")).alias(index, "_e"))
    e = F.col("_e")
    out = []
    for name, (path, kind) in fields.items():
        if kind == "string":
            out.append(string_at(e, path).alias(name))
        elif kind in ("int", "bigint"):
            out.append(integer_at(e, path, kind).alias(name))
        else:
            out.append(number_at(e, path, kind).alias(name))
    return elems.where(F.schema_of_variant(e).startswith("OBJECT")).select(*keep, F.col(index).cast("int").alias(index), *out)
