"""Declared schemas of every table the jobs read or write.

The event schema is the shop's JSON event as the tracking script sends it. Two traps are kept on
purpose because the producers rely on them: ``product_id`` is text at the top level but an integer
inside cart items, and the two ``option`` lists have different element types.
"""

from pyspark.sql import types as T

S, I, B, L = T.StringType(), T.IntegerType(), T.BooleanType(), T.LongType()

# Option chosen for one cart item.
CART_OPTION = T.StructType([
    T.StructField("option_id", I),
    T.StructField("option_label", S),
    T.StructField("value_id", I),
    T.StructField("value_label", S),
])

# One item of the cart.
CART_ITEM = T.StructType([
    T.StructField("amount", I),
    T.StructField("currency", S),
    T.StructField("option", T.ArrayType(CART_OPTION)),
    T.StructField("price", S),
    T.StructField("product_id", I),
])

# Option shown on a product page: 16 text fields, names exactly as the shop sends them.
PAGE_OPTION_FIELDS = [
    "Kollektion", "alloy", "category id", "diamond", "finish", "kollektion_id", "option_id",
    "option_label", "pearlcolor", "price", "quality", "quality_label", "shapediamond", "stone",
    "value_id", "value_label",
]
PAGE_OPTION = T.StructType([T.StructField(n, S) for n in PAGE_OPTION_FIELDS])

# The 31 top-level event fields in order.
EVENT = T.StructType([
    T.StructField("api_version", S),
    T.StructField("cart_products", T.ArrayType(CART_ITEM)),
    T.StructField("cat_id", S),
    T.StructField("collect_id", S),
    T.StructField("collection", S),
    T.StructField("currency", S),
    T.StructField("current_url", S),
    T.StructField("device_id", S),
    T.StructField("email_address", S),
    T.StructField("ip", S),
    T.StructField("is_paypal", B),
    T.StructField("key_search", S),
    T.StructField("local_time", S),
    T.StructField("option", T.ArrayType(PAGE_OPTION)),
    T.StructField("order_id", I),
    T.StructField("price", S),
    T.StructField("product_id", S),
    T.StructField("recommendation", B),
    T.StructField("recommendation_clicked_position", I),
    T.StructField("recommendation_product_id", S),
    T.StructField("recommendation_product_position", S),
    T.StructField("referrer_url", S),
    T.StructField("resolution", S),
    T.StructField("show_recommendation", S),
    T.StructField("store_id", S),
    T.StructField("time_stamp", I),
    T.StructField("user_agent", S),
    T.StructField("user_id_db", S),
    T.StructField("utm_medium", B),
    T.StructField("utm_source", B),
    T.StructField("viewing_product_id", S),
])
EVENT_FIELDS = [f.name for f in EVENT.fields]

# Message log of the event topic, in the layout of Spark's Kafka source.
MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", S),
    T.StructField("partition", I),
    T.StructField("offset", L),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", I),
])

# Staged events: one row per message with its micro-batch.
STAGED = T.StructType([T.StructField("partition", I), T.StructField("offset", L), T.StructField("timestamp", T.TimestampType()),
                       *EVENT.fields, T.StructField("batch_id", I)])

# Cleaned events in Bronze, with whether their personal data were removed.
BRONZE = T.StructType([*[f for f in STAGED.fields if f.name != "batch_id"], T.StructField("erased", B)])

# Product catalog; also the work queue of name lookups.
CATALOG = T.StructType([
    T.StructField("product_id", L),
    T.StructField("current_url", S),
    T.StructField("is_crawl", B),
    T.StructField("product_name", S),
])

# Recorded page fetches: one row per attempt.
PAGE_RESPONSES = T.StructType([
    T.StructField("url", S),
    T.StructField("attempt", I),
    T.StructField("status", I),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", S),
])

# Address-range database.
IP_RANGES = T.StructType([
    T.StructField("ip_from", L),
    T.StructField("ip_to", L),
    T.StructField("country_code", S),
    T.StructField("country_name", S),
    T.StructField("region_name", S),
    T.StructField("city_name", S),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])
IP_RANGE_COLUMNS = [f.name for f in IP_RANGES.fields]

# Located addresses, as written to CSV.
LOCATIONS = T.StructType([
    T.StructField("ip", S),
    T.StructField("country", S),
    T.StructField("region", S),
    T.StructField("city", S),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# User-agent classification rules.
AGENT_RULES = T.StructType([
    T.StructField("facet", S),
    T.StructField("priority", I),
    T.StructField("pattern", S),
    T.StructField("family", S),
    T.StructField("brand", S),
    T.StructField("device_class", S),
    T.StructField("touch", B),
])

# Attribute columns produced by user-agent classification, in output order.
AGENT_ATTRIBUTES = [
    "browser_family", "browser_version", "os_family", "os_version", "device_family",
    "device_brand", "device_model", "is_mobile", "is_tablet", "is_touch_capable", "is_pc", "is_bot",
]
