"""Readers of the plain files the geolocation tool works with.

Lines end at a line feed, a carriage return or both, whatever stands around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopflow import schemas
from shopflow.functions.text import WHITESPACE_CLASS, nullif_empty

# A field without double quotes, or one wholly enclosed in them, where "" stands for one quote.
CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
WHOLE_NUMBER, COORDINATE = r"^-?[0-9]+\z", r"^-?[0-9]+(?:\.[0-9]+)?\z"


def _unquoted(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def read_ranges_csv(spark: SparkSession, path: str) -> DataFrame:
    """An address-range database exported as headerless CSV, one row per line that is not blank.

    Returns the columns of the range table and ``line``. A line is readable when it has exactly eight
    fields, with whole 64-bit bounds and decimal coordinates; then ``line`` is null. Text such as 'NA'
    or '-' stays text, only an empty field is null, and backslashes are text. Other lines give nulls and
    their text in ``line``, so one bad line neither stops the job nor goes missing.

    Spark's own CSV reader cannot tell a stray quote or a surplus field from sound data in the same
    pass, so the lines are split here, with built-in expressions.
    """
    names = [f.name for f in schemas.IP_RANGES.fields]
    text = F.col("value")
    is_row = text.rlike(f"^{CSV_FIELD}(?:,{CSV_FIELD}){{{len(names) - 1}}}\\z")
    fields = F.when(is_row, F.transform(F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(f"({CSV_FIELD}),"), 1), _unquoted))
    columns, readable = [], F.col("is_row")
    for i, field in enumerate(schemas.IP_RANGES.fields):
        value = F.col("fields")[i]
        if field.dataType == schemas.S:
            columns.append(nullif_empty(value).alias(field.name))
        else:
            number = F.when(value.rlike(WHOLE_NUMBER if field.dataType == schemas.L else COORDINATE), value.try_cast(field.dataType))
            columns.append(number.alias(field.name))
            readable = readable & F.col(field.name).isNotNull()
    rows = (spark.read.text(path).where(~text.rlike(f"^{WHITESPACE_CLASS}*\\z"))
            .select("value", fields.alias("fields")).select("value", F.col("fields").isNotNull().alias("is_row"), *columns))
    return rows.select(*[F.when(readable, F.col(n)).alias(n) for n in names], F.when(~readable, text).alias("line"))


def read_address_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file (or folder of text files) with one address per line, as column ``value``;
    strip and drop blank lines with ``plans.geo.address_list``."""
    return spark.read.text(path)
