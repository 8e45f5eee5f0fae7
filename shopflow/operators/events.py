"""Parsing, quarantining and cleaning of shop events.

Parsing follows Spark's permissive JSON reader on purpose: a field whose value does not fit the
declared type becomes null while the rest of the event survives, and unreadable payloads give a
row of nulls instead of failing the job. ``quarantine`` reports those cases separately.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F, types as T

from shopflow import schemas
from shopflow.functions.text import nullif_empty

MESSAGE_COORDINATES = ["partition", "offset", "timestamp"]
_CORRUPT = "_corrupt_record"


def parse_events(messages: DataFrame, keep: list[str] | None = None, fields: Iterable[str] | None = None) -> DataFrame:
    """Decode each message payload and promote the event fields to columns.

    One row per message, nothing dropped. ``keep`` lists message columns carried along (by default
    the Kafka partition, offset and arrival timestamp, which identify and order messages).
    ``fields`` names the event fields to read, by default all 31; the parser skips the others.

    The parsed event is generated as a row instead of projected: Spark would push a filter on a
    projected field below the parse and so parse every payload twice.
    """
    keep = list(MESSAGE_COORDINATES if keep is None else keep)
    schema = schemas.EVENT if fields is None else T.StructType([f for f in schemas.EVENT.fields if f.name in set(fields)])
    return messages.select(*keep, F.inline(F.array(F.from_json(F.col("value").cast("string"), schema))))


def _is_json_object(value: Column) -> Column:
    """Whether a payload is exactly one well-formed UTF-8 JSON object.

    The strict parse to a map checks the first object only. Text after it shows in the length of an
    array around the payload; the second array guards against payloads that close the first one.
    """
    text = value.cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    one_value = ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
                 & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2))
    return F.coalesce(F.is_valid_utf8(text) & F.from_json(text, "map<string,string>", strict).isNotNull() & one_value,
                      F.lit(False))


def parse_with_reasons(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``parse_events`` and the reason for rejecting a message from one typed parse.

    Adds ``_reason`` (null for a sound message) and ``_raw`` (the payload, only for rejected
    messages). Used where every field is needed anyway, such as the ingestion stream.
    """
    keep = list(MESSAGE_COORDINATES if keep is None else keep)
    schema_with_flag = T.StructType(schemas.EVENT.fields + [T.StructField(_CORRUPT, T.StringType())])
    parsed = F.from_json(F.col("value").cast("string"), schema_with_flag, {"columnNameOfCorruptRecord": _CORRUPT})
    reason = (F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("empty"))
              .when(~_is_json_object(F.col("value")), F.lit("invalid"))
              .when(F.col("e")[_CORRUPT].isNotNull(), F.lit("type")))
    return (messages.select(*keep, "value", parsed.alias("e")).withColumn("_reason", reason)
            .select(*keep, *[F.col("e")[n].alias(n) for n in schemas.EVENT_FIELDS], "_reason",
                    F.when(F.col("_reason").isNotNull(), F.col("value")).alias("_raw")))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages whose payload is missing, not one JSON object, or has a mistyped field.

    ``reason`` is 'empty' (null or zero bytes), 'invalid' (not exactly one well-formed UTF-8 JSON
    object) or 'type' (a value at any depth that does not fit the event schema; numbers, booleans
    and objects in text fields are accepted, as the parser turns them into their JSON text). Valid
    messages are absent. The rejected messages still reach staging through ``parse_events``.
    """
    return rejected(parse_with_reasons(messages, ["partition", "offset"]))


def rejected(parsed: DataFrame) -> DataFrame:
    """The quarantine rows of messages parsed with their reasons."""
    return (parsed.where(F.col("_reason").isNotNull())
            .select("partition", "offset", F.col("_reason").alias("reason"), F.col("_raw").alias("value")))


def _nonempty_text(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def _keep_page_option(o: Column) -> Column:
    cond = o.isNotNull() & _nonempty_text(o[schemas.PAGE_OPTION_FIELDS[0]])
    for n in schemas.PAGE_OPTION_FIELDS[1:]:
        cond = cond | (o.isNotNull() & _nonempty_text(o[n]))
    return cond


def _keep_cart_option(o: Column) -> Column:
    return o.isNotNull() & (o["option_id"].isNotNull() | _nonempty_text(o["option_label"])
                            | o["value_id"].isNotNull() | _nonempty_text(o["value_label"]))


def _keep_cart_item(it: Column) -> Column:
    return it.isNotNull() & (it["amount"].isNotNull() | _nonempty_text(it["currency"])
                             | F.exists(it["option"], _keep_cart_option)
                             | _nonempty_text(it["price"]) | it["product_id"].isNotNull())


def _clean_list(arr: Column, keep, clean) -> Column:
    # Elements are tested on their raw values, so the cleaned list is built only once; a list
    # with nothing left becomes null.
    return F.when(F.exists(arr, keep), F.transform(F.filter(arr, keep), clean))


def clean_page_options(options: Column) -> Column:
    """Clean the page option list: '' fields become null, then null or all-null elements go.

    Element order is kept; a list left empty becomes null.
    """
    names = schemas.PAGE_OPTION_FIELDS
    return _clean_list(options, _keep_page_option,
                       lambda o: F.struct(*[nullif_empty(o[n]).alias(n) for n in names]))


def clean_cart_options(options: Column) -> Column:
    """Clean one cart item's option list the same way as page options."""
    return _clean_list(options, _keep_cart_option, lambda o: F.struct(
        o["option_id"].alias("option_id"),
        nullif_empty(o["option_label"]).alias("option_label"),
        o["value_id"].alias("value_id"),
        nullif_empty(o["value_label"]).alias("value_label")))


def clean_cart(cart: Column) -> Column:
    """Clean the cart from the inside out: each item's options, then its text fields, then empty
    items. 0 and whitespace-only text are kept; a cart left with no items becomes null."""
    return _clean_list(cart, _keep_cart_item, lambda it: F.struct(
        it["amount"].alias("amount"),
        nullif_empty(it["currency"]).alias("currency"),
        clean_cart_options(it["option"]).alias("option"),
        nullif_empty(it["price"]).alias("price"),
        it["product_id"].alias("product_id")))


def clean_events(events: DataFrame) -> DataFrame:
    """Remove empty values at every level of parsed events; no event is dropped.

    Text '' becomes null, empty lists become null, options and cart items are cleaned from the
    inside out. Numbers and booleans, including 0 and false, are kept. Cleaning is idempotent.
    Events may hold only some of the event fields.
    """
    cols = []
    for field in schemas.EVENT.fields:
        name = field.name
        if name not in events.columns:
            continue
        if name == "cart_products":
            cols.append(clean_cart(F.col(name)).alias(name))
        elif name == "option":
            cols.append(clean_page_options(F.col(name)).alias(name))
        elif field.dataType == schemas.S:
            cols.append(nullif_empty(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    other = [c for c in events.columns if c not in schemas.EVENT_FIELDS]
    return events.select(*other, *cols)


def event_time(events: DataFrame) -> Column:
    """Event time: ``time_stamp`` read as UTC epoch seconds, else the message arrival time."""
    return F.coalesce(F.timestamp_seconds(F.col("time_stamp")), F.col("timestamp"))
