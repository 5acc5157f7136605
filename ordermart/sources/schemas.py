"""Declared schemas of the raw order-mart sources.

Every source is read with one of these schemas, so a file whose columns or
types drift fails at the scan instead of producing silently wrong numbers.
Money, rates and quantities are exact ``decimal(12,2)``; dates are ``date``;
``loaded_at`` is the delivery time of the row, a timestamp without time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

ORDER_LINES = T.StructType(
    [
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_quantity", MONEY),
        T.StructField("l_extendedprice", MONEY),
        T.StructField("l_discount", MONEY),
        T.StructField("l_tax", MONEY),
        T.StructField("l_returnflag", T.StringType()),
        T.StructField("l_linestatus", T.StringType()),
        T.StructField("l_shipdate", T.DateType()),
        T.StructField("l_commitdate", T.DateType()),
        T.StructField("l_receiptdate", T.DateType()),
        T.StructField("l_shipinstruct", T.StringType()),
        T.StructField("l_shipmode", T.StringType()),
        T.StructField("l_comment", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ORDER_HEADERS = T.StructType(
    [
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", MONEY),
        T.StructField("o_orderdate", T.DateType()),
        T.StructField("o_orderpriority", T.StringType()),
        T.StructField("o_clerk", T.StringType()),
        T.StructField("o_shippriority", T.IntegerType()),
        T.StructField("o_comment", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_address", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_phone", T.StringType()),
        T.StructField("c_acctbal", MONEY),
        T.StructField("c_mktsegment", T.StringType()),
        T.StructField("c_comment", T.StringType()),
    ]
)

PROVIDERS = T.StructType(
    [
        T.StructField("s_suppkey", T.LongType()),
        T.StructField("s_name", T.StringType()),
        T.StructField("s_address", T.StringType()),
        T.StructField("s_nationkey", T.IntegerType()),
        T.StructField("s_phone", T.StringType()),
        T.StructField("s_acctbal", MONEY),
        T.StructField("s_comment", T.StringType()),
    ]
)

PART_CATALOG = T.StructType(
    [
        T.StructField("p_partkey", T.LongType()),
        T.StructField("p_name", T.StringType()),
        T.StructField("p_mfgr", T.StringType()),
        T.StructField("p_brand", T.StringType()),
        T.StructField("p_type", T.StringType()),
        T.StructField("p_size", T.IntegerType()),
        T.StructField("p_container", T.StringType()),
        T.StructField("p_retailprice", MONEY),
        T.StructField("p_comment", T.StringType()),
    ]
)

NATION_CODES = T.StructType(
    [
        T.StructField("n_nationkey", T.IntegerType()),
        T.StructField("n_name", T.StringType()),
        T.StructField("n_regionkey", T.IntegerType()),
        T.StructField("n_comment", T.StringType()),
    ]
)

REGION_CODES = T.StructType(
    [
        T.StructField("r_regionkey", T.IntegerType()),
        T.StructField("r_name", T.StringType()),
        T.StructField("r_comment", T.StringType()),
    ]
)

# The seven raw sources, in the order they are documented and profiled.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "order_headers": ORDER_HEADERS,
    "accounts": ACCOUNTS,
    "nation_codes": NATION_CODES,
    "region_codes": REGION_CODES,
    "providers": PROVIDERS,
    "part_catalog": PART_CATALOG,
}

# Documented text of source and model columns; any column not listed here has
# no documentation.  Keys are (relation, column).
COLUMN_DESCRIPTIONS: dict[tuple[str, str], str] = {
    ("order_headers", "o_orderkey"): "Primary key — unique order identifier",
    ("order_headers", "o_custkey"): "Foreign key to customer",
    ("order_lines", "l_orderkey"): "Foreign key to orders",
    ("fct_orders", "order_key"): "Primary key — unique order identifier",
    ("fct_orders", "customer_key"): "Foreign key to dim_customers",
    ("dim_customers", "customer_key"): "Primary key — unique customer identifier",
}


def describe(relation: str, schema: T.StructType) -> T.StructType:
    """Return ``schema`` with each documented column's text in its metadata."""
    fields = []
    for field in schema.fields:
        text = COLUMN_DESCRIPTIONS.get((relation, field.name))
        metadata = dict(field.metadata or {})
        if text is not None:
            metadata["comment"] = text
        fields.append(T.StructField(field.name, field.dataType, field.nullable, metadata))
    return T.StructType(fields)
