"""Declared schemas of the raw tables and of the typed records derived from them."""

from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

# The visit-action log as stored in the warehouse: sentinels ('-1', 'null') mark absent values.
VISIT_ACTION = StructType([
    StructField("date", StringType()),
    StructField("user_id", LongType()),
    StructField("session_id", StringType()),
    StructField("page_id", LongType()),
    StructField("action_time", StringType()),
    StructField("search_keyword", StringType()),
    StructField("click_category_id", LongType()),
    StructField("click_product_id", LongType()),
    StructField("order_category_ids", StringType()),
    StructField("order_product_ids", StringType()),
    StructField("pay_category_ids", StringType()),
    StructField("pay_product_ids", StringType()),
    StructField("city_id", LongType()),
])

# Positions (0-based) of the visit-log fields that must parse as 64-bit integers.
VISIT_NUMERIC_FIELDS = ("user_id", "page_id", "click_category_id", "click_product_id", "city_id")

# The visit log with sentinels turned into NULLs and id lists into arrays.
NORMALIZED_VISIT_ACTION = StructType([
    StructField("date", StringType()),
    StructField("user_id", LongType()),
    StructField("session_id", StringType()),
    StructField("page_id", LongType()),
    StructField("action_time", StringType()),
    StructField("search_keyword", StringType()),
    StructField("click_category_id", LongType()),
    StructField("click_product_id", LongType()),
    StructField("order_category_ids", ArrayType(StringType())),
    StructField("order_product_ids", ArrayType(StringType())),
    StructField("pay_category_ids", ArrayType(StringType())),
    StructField("pay_product_ids", ArrayType(StringType())),
    StructField("city_id", LongType()),
])

PRODUCT_INFO = StructType([
    StructField("product_id", LongType()),
    StructField("product_name", StringType()),
    StructField("extend_info", StringType()),
])

CITY_INFO = StructType([
    StructField("city_id", LongType()),
    StructField("city_name", StringType()),
    StructField("area", StringType()),
])

# Records of the ad-click topic as a stream source delivers them.
AD_CLICK_RECORD = StructType([
    StructField("record_id", LongType()),
    StructField("topic_partition", IntegerType()),
    StructField("arrival_time", TimestampType()),
    StructField("value", StringType()),
])

# Text lines that arrive with an arrival time (words or numbers).
TIMED_LINE = StructType([
    StructField("line_id", LongType()),
    StructField("arrival_time", TimestampType()),
    StructField("value", StringType()),
])

NUMBERED_LINE = StructType([
    StructField("line_no", LongType()),
    StructField("value", StringType()),
])

USER = StructType([
    StructField("id", LongType()),
    StructField("username", StringType()),
    StructField("age", LongType()),
])

# Schemas of the stored tables, by table name.
TABLES = {
    "visit_actions": VISIT_ACTION,
    "visit_log_lines": NUMBERED_LINE,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "ad_click_records": AD_CLICK_RECORD,
    "word_lines": TIMED_LINE,
    "number_lines": TIMED_LINE,
    "user_json_lines": NUMBERED_LINE,
}
