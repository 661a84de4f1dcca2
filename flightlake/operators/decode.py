"""Decoding topic messages and feed snapshots into typed state vectors.

Messages: one UTF-8 JSON object per record.  ``from_json`` against the
declared 17-column schema parses permissively, so a field whose JSON type
does not fit is NULL on its own and the record is kept.  A second, untyped
parse tells whether the text is one complete JSON object and which keys it has.
The few values that the typed parser takes too lightly are looked at again:
objects, arrays and decimal numbers given for a text, and quoted words such as
"NaN" given for a number.

Snapshots: a JSON document whose ``states`` member is an array of positional
arrays of mixed types.  The vectors are parsed as VARIANT so each item's JSON
type can be checked before it is typed (an integer column takes integers
only, a boolean column true/false only, and so on).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

from flightlake.functions import compute_once, strip_ws, utc_date_text, utc_hour_text
from flightlake.schemas import STATE_COLUMNS, STATE_FIELDS, STATE_SCHEMA

_STRICT = {"allowSingleQuotes": "false"}


def message_text(value: Column | str = "value") -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def _one_document(text: Column, schema: str) -> Column:
    """A text that is one complete JSON document, parsed; else NULL.

    As the one item of an array, a document with anything before or after it is
    refused.  The parser also takes +Infinity and INF for numbers, which JSON
    texts do not have even where they may hold NaN; outside strings they are refused.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", _STRICT)
    one = F.get(F.filter(F.array(items), lambda found: F.size(found) == 1), F.lit(0))
    unescaped = F.replace(F.replace(text, F.lit("\\\\"), F.lit("")), F.lit('\\"'), F.lit(""))
    odd = F.regexp_replace(unescaped, '"[^"]*"', "").rlike(r"[+-]INF|\+Infinity")
    strict = F.when(text.contains("INF") | text.contains("+Infinity"), ~odd).otherwise(True)
    return F.when(strict, F.get(one, F.lit(0)))


_BARE_WORD = '^"(NaN|-?Infinity)"$'


def _text_value(text: Column, name: str, value: Column) -> Column:
    """The text of a scalar as it was written; NULL for an object or array."""
    item = _one_document(text, "map<string,variant>")[name]
    kind = F.schema_of_variant(item)
    written = F.filter(F.regexp_extract_all(text, F.lit(f'"{name}"\\s*:\\s*(-?[0-9][-+0-9.eE]*)'), F.lit(1)),
                       lambda x: x.try_cast("double") == value.try_cast("double"))
    again = F.when(kind.rlike("^(OBJECT|ARRAY)"), F.lit(None)).when(
        kind == "STRING", F.try_variant_get(item, "$", "string")).otherwise(
        F.coalesce(F.get(written, F.lit(0)), F.btrim(value, F.lit('"'))))
    decimal = value.contains(".") | value.contains("E")
    return F.when(value.rlike(r'^[\[{"]') | (decimal & value.rlike(r"^-?[0-9]+([.][0-9]+)?(E-?[0-9]+)?$")), again).otherwise(value)


def decode_messages(messages: DataFrame, keep: list[str] | tuple = (), fields: str | None = None) -> DataFrame:
    """Topic records -> the 17 state columns (plus ``keep`` columns).

    NULL, empty, non-object and non-JSON values give all-NULL state columns;
    nothing is dropped.  ``fields`` names a further column for the top-level keys
    with their values as text, NULL where the value is not a JSON object.
    """
    text = message_text("value")
    parsed = compute_once(messages.select(*keep, text.alias("_t")), _m=F.from_json("_t", STATE_SCHEMA, _STRICT),
                          _fields=_one_document(F.col("_t"), "map<string,string>"))
    columns = {}
    for name, dtype in STATE_FIELDS:
        value = F.col(f"_m.{name}")
        if isinstance(dtype, StringType):
            value = _text_value(F.col("_t"), name, value)
        elif isinstance(dtype, DoubleType):
            # Bare words such as NaN keep quotation marks in the untyped parse, quoted ones do not.
            word = F.isnan(value) | (F.abs(value) == float("inf"))
            value = F.when(~word | F.col("_fields")[name].rlike(_BARE_WORD) | F.col("_fields")[name].rlike("^-?[0-9]"), value)
        columns[name] = F.when(F.col("_fields").isNotNull(), value)
    typed = compute_once(parsed, **columns)
    return typed.select(*keep, *columns, *([F.col("_fields").alias(fields)] if fields else []))


def event_id(icao24: str = "icao24", last_contact: str = "last_contact",
             ingestion_timestamp: str = "ingestion_timestamp") -> Column:
    """Lower-case hex SHA-256 of 'icao24:last_contact:ingestion_timestamp',
    NULL parts as empty text, so a replayed vector landing at the same
    second keeps its id."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(""))
             for c in (icao24, last_contact, ingestion_timestamp)]
    return F.sha2(F.concat_ws(":", *parts), 256)


def with_ingestion_stamps(decoded: DataFrame, arrival: str = "timestamp") -> DataFrame:
    """Add the landing id and the arrival stamps (epoch seconds, UTC date
    and hour) taken from ``arrival``, and order columns as in ``flight``."""
    secs = F.unix_seconds(F.col(arrival))
    stamped = (decoded.withColumn("ingestion_timestamp", secs)
               .withColumn("ingestion_date", utc_date_text("ingestion_timestamp"))
               .withColumn("ingestion_hour", utc_hour_text("ingestion_timestamp")))
    return stamped.select(event_id().alias("event_id"), *STATE_COLUMNS,
                          "ingestion_timestamp", "ingestion_date", "ingestion_hour")


def land_messages(messages: DataFrame) -> DataFrame:
    """Topic records -> flight rows (decode, stamp arrival and id)."""
    return with_ingestion_stamps(decode_messages(messages, keep=["timestamp"]))


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Every record that fails to decode to a usable vector, with the reason:
    empty, not_object, probe (no state key), bad_type, no_icao24."""
    decoded = decode_messages(messages, keep=["partition", "offset", "value"], fields="fields")
    keys = F.map_keys("fields")
    unfit = reduce(Column.__or__, [F.col("fields")[name].isNotNull() & F.col(name).isNull() for name in STATE_COLUMNS])
    icao = strip_ws("icao24")
    reason = (F.when(F.col("value").isNull() | (F.octet_length("value") == 0), "empty")
              .when(F.col("fields").isNull(), "not_object")
              .when(~F.arrays_overlap(keys, F.array(*[F.lit(c) for c in STATE_COLUMNS])), "probe")
              .when(unfit, "bad_type")
              .when(icao.isNull() | (icao == ""), "no_icao24"))
    return decoded.select("partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())


#: JSON types by the names that VARIANT schemas give them.
_JSON_TYPES = {"VOID": "null", "BOOLEAN": "boolean", "STRING": "string", "ARRAY": "array", "OBJECT": "object"}


def message_field_profile(messages: DataFrame) -> DataFrame:
    """Per top-level key and JSON type of its value: records, first and last record
    time, and whether the key is one of the declared state columns.

    Records that are not one JSON object are left out.  Of a key that an object
    repeats one value counts.
    """
    parsed = messages.select("timestamp", _one_document(message_text("value"), "map<string,variant>").alias("_items"))
    each = parsed.select("timestamp", "_items", F.explode(F.array_distinct(F.map_keys("_items"))).alias("field"))
    item = F.col("_items")[F.col("field")]
    kind = F.regexp_extract(F.schema_of_variant(item), "^[A-Z]+", 0)
    named = F.create_map(*[F.lit(x) for pair in _JSON_TYPES.items() for x in pair])
    json_type = F.when(item.isNull(), "null").otherwise(F.coalesce(F.try_element_at(named, kind), F.lit("number")))
    return each.select("timestamp", "field", json_type.alias("json_type")).groupBy("field", "json_type").agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")).withColumn(
        "declared", F.col("field").isin(STATE_COLUMNS))


# --- snapshots ---------------------------------------------------------------------


def snapshot_states(body: Column | str = "body") -> Column:
    """The state vectors of a feed document, each an array of items or NULL.
    NULL when the body is not one complete JSON object or has no list of
    states.  An odd item in the list leaves the others as they are."""
    text = F.col(body) if isinstance(body, str) else body
    return F.transform(_one_document(text, "struct<states: array<variant>>")["states"],
                       lambda v: F.try_variant_get(v, "$", "array<variant>"))


_JSON_NUMBER = "^(BIGINT|DOUBLE|DECIMAL.*)$"


def _typed_item(item: Column, dtype) -> Column:
    """One positional item typed for its column, or NULL when its JSON type
    does not fit."""
    t = F.schema_of_variant(item)
    if isinstance(dtype, StringType):
        fits = t.rlike(_JSON_NUMBER) | t.isin("STRING", "BOOLEAN")
        return F.when(fits, F.try_variant_get(item, "$", "string"))
    if isinstance(dtype, (LongType, IntegerType)):
        return F.when(t == "BIGINT", F.try_variant_get(item, "$", dtype.simpleString()))
    if isinstance(dtype, DoubleType):
        return F.when(t.rlike(_JSON_NUMBER), F.try_variant_get(item, "$", "double"))
    if isinstance(dtype, BooleanType):
        return F.when(t == "BOOLEAN", F.try_variant_get(item, "$", "boolean"))
    if isinstance(dtype, ArrayType):
        return F.when(t.isin("ARRAY<BIGINT>", "ARRAY<VOID>", "ARRAY<UNKNOWN>"),
                      F.try_variant_get(item, "$", "array<int>"))
    raise TypeError(f"unsupported state column type {dtype}")


def explode_snapshots(snapshots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-empty vector of each distinct successful snapshot:
    ``snapshot_id``, ``vector_index`` (0-based), ``n_items``, ``items`` and the ``keep`` columns.

    Copies of a snapshot_id collapse to one before exploding."""
    ok = snapshots.where(F.col("http_status") == 200).dropDuplicates(["snapshot_id"])
    parsed = ok.select("snapshot_id", *keep,
                       snapshot_states("body").alias("states"))
    return (parsed.select("snapshot_id", *keep, F.posexplode("states").alias("vector_index", "items"))
            .where(F.col("items").isNotNull() & (F.size("items") > 0))
            .select("snapshot_id", F.col("vector_index").cast("int"),
                    F.size("items").alias("n_items"), "items", *keep))


def vectors_to_states(vectors: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Positional items -> the 17 typed state columns, callsign stripped of
    surrounding white space (NULL or empty stays NULL).  Items past the 17th
    are ignored; callers reject vectors shorter than 17."""
    cols = []
    for i, (name, dtype) in enumerate(STATE_FIELDS):
        value = _typed_item(F.get(F.col("items"), i), dtype)
        if name == "callsign":
            value = F.when(value != "", strip_ws(value))
        cols.append(value.alias(name))
    return vectors.select("snapshot_id", "vector_index", *cols, *keep)


_NUMBER_WORDS = '"({})":"(NaN|-?Infinity)"'.format(
    "|".join(name for name, dtype in STATE_FIELDS if isinstance(dtype, DoubleType)))


def encode_message(cols: list[str] = STATE_COLUMNS) -> Column:
    """A state row as one JSON object with every key present (NULLs explicit).
    NaN and infinity are written as bare tokens, so they decode as numbers."""
    text = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return F.regexp_replace(text, _NUMBER_WORDS, '"$1":$2')
