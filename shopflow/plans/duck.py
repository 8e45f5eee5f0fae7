"""SQL fragments for DuckDB statements of the jobs' results.

The fragments restate Spark's permissive reading of an event field in DuckDB's JSON functions:
a text field takes a JSON string as is and any other JSON value as its JSON text; an integer
field takes only a whole number within 32 bits; a boolean field only true or false; a payload
that is not one well-formed UTF-8 JSON object gives nulls.
"""

# Messages with their payload as JSON text; `j` is null unless the payload is a JSON object.
MESSAGES_CTE = """msg AS (
  SELECT "partition", "offset", "timestamp", "key", "value",
         CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM (SELECT *, try(decode("value")) AS txt FROM shop_messages)
)"""

# Unicode White_Space characters as an RE2 class (same set as the Spark jobs use).
WHITESPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def text(field: str) -> str:
    """A text field of the event in ``j``."""
    p = f"'$.\"{field}\"'"
    return (f"(CASE json_type(j, {p}) WHEN 'VARCHAR' THEN json_extract_string(j, {p}) "
            f"WHEN 'NULL' THEN NULL ELSE json_extract(j, {p})::VARCHAR END)")


def clean_text(field: str) -> str:
    """A text field with '' read as null."""
    return f"NULLIF({text(field)}, '')"


def integer(field: str) -> str:
    """A 32-bit integer field of the event in ``j``."""
    p = f"'$.\"{field}\"'"
    return (f"(CASE WHEN json_type(j, {p}) IN ('UBIGINT', 'BIGINT') AND "
            f"TRY_CAST(json_extract(j, {p})::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN json_extract(j, {p})::VARCHAR::INTEGER END)")


def boolean(field: str) -> str:
    """A boolean field of the event in ``j``."""
    p = f"'$.\"{field}\"'"
    return f"(CASE WHEN json_type(j, {p}) = 'BOOLEAN' THEN json_extract(j, {p})::VARCHAR::BOOLEAN END)"


def strip(expr: str) -> str:
    """Unicode whitespace removed at both ends."""
    return f"regexp_replace({expr}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def event_time(ts_expr: str = "ts") -> str:
    """Event time as UTC wall-clock timestamp: time_stamp seconds, else arrival."""
    return f"COALESCE(make_timestamp({ts_expr}::BIGINT * 1000000), timezone('UTC', \"timestamp\"))"


def field_text(src: str, field: str) -> str:
    """A text field of the JSON object ``src``."""
    p = f"'$.\"{field}\"'"
    return (f"(CASE json_type({src}, {p}) WHEN 'VARCHAR' THEN json_extract_string({src}, {p}) "
            f"WHEN 'NULL' THEN NULL ELSE json_extract({src}, {p})::VARCHAR END)")


def field_int(src: str, field: str) -> str:
    """A 32-bit integer field of the JSON object ``src``."""
    p = f"'$.\"{field}\"'"
    return (f"(CASE WHEN json_type({src}, {p}) IN ('UBIGINT', 'BIGINT') AND "
            f"TRY_CAST(json_extract({src}, {p})::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN json_extract({src}, {p})::VARCHAR::INTEGER END)")


def object_list(src: str, field: str) -> str:
    """A list field as a list of JSON values: null unless it is a JSON array whose elements are
    all objects or null (a single other element makes Spark's reader null the whole list)."""
    p = f"$.\"{field}\""
    return (f"(CASE WHEN json_type({src}, '{p}') = 'ARRAY' AND NOT COALESCE(list_bool_or(list_transform("
            f"json_extract({src}, '{p}[*]'), lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))), false) "
            f"THEN json_extract({src}, '{p}[*]') END)")


def _non_empty(expr: str) -> str:
    return f"(CASE WHEN len({expr}) > 0 THEN {expr} END)"


def clean_cart_options(item: str) -> str:
    """The cleaned option list of one cart item (JSON object ``item``)."""
    built = (f"list_filter(list_transform({object_list(item, 'option')}, lambda o: CASE WHEN json_type(o) = 'OBJECT' "
             f"THEN struct_pack(option_id := {field_int('o', 'option_id')}, "
             f"option_label := NULLIF({field_text('o', 'option_label')}, ''), "
             f"value_id := {field_int('o', 'value_id')}, value_label := NULLIF({field_text('o', 'value_label')}, '')) END), "
             f"lambda s: s IS NOT NULL AND (s.option_id IS NOT NULL OR s.option_label IS NOT NULL "
             f"OR s.value_id IS NOT NULL OR s.value_label IS NOT NULL))")
    return _non_empty(built)


def clean_cart() -> str:
    """The cleaned cart of the event in ``j``: options, then item fields, then empty items."""
    built = (f"list_filter(list_transform({object_list('j', 'cart_products')}, lambda it: CASE WHEN json_type(it) = 'OBJECT' "
             f"THEN struct_pack(amount := {field_int('it', 'amount')}, "
             f"currency := NULLIF({field_text('it', 'currency')}, ''), option := {clean_cart_options('it')}, "
             f"price := NULLIF({field_text('it', 'price')}, ''), product_id := {field_int('it', 'product_id')}) END), "
             f"lambda s: s IS NOT NULL AND (s.amount IS NOT NULL OR s.currency IS NOT NULL OR s.option IS NOT NULL "
             f"OR s.price IS NOT NULL OR s.product_id IS NOT NULL))")
    return _non_empty(built)


def price(expr: str) -> str:
    """Shop price text as DECIMAL(18,2), as the Spark jobs read it."""
    s = f"regexp_replace({expr}, '[ \\x{{A0}}\\x{{202F}}''\\x{{2019}}]', '', 'g')"
    d = f"regexp_replace({s}, '[.,]', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]+([.,][0-9]+)*') THEN TRY_CAST(CASE WHEN "
            f"regexp_matches({s}, '[.,][0-9]{{2}}$') THEN left({d}, length({d}) - 2) || '.' || right({d}, 2) "
            f"ELSE {d} END AS DECIMAL(18,2)) END)")


def currency(expr: str) -> str:
    return f"NULLIF(upper({strip(expr)}), '')"
