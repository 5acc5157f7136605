"""Curation jobs: current versions, quarantine, reconciliation and profiling.

Deliveries repeat and re-send rows.  These jobs keep the latest version of
each key, split rows that break basic rules into a quarantine, reconcile
header and line deliveries, and profile the raw columns.  Curated tables are
published in the ``curated`` database the same way marts are: a new version
folder, then a catalog pointer move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators import curation as C
from ordermart.operators.profile import code_variants, column_profile
from ordermart.plans.layers import Layers
from ordermart.session import new_run_id, open_files_at_once
from ordermart.sources.reader import Sources
from ordermart.sources.schemas import SOURCE_SCHEMAS
from ordermart.sources.tables import materialize_table, publish, published_table, version_path

CURATED_DATABASE = "curated"

# Tie-break orders after the latest ``loaded_at``: the greatest row wins.
LINE_KEYS = ["l_orderkey", "l_linenumber"]
LINE_ORDER = [
    "loaded_at",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
    "l_returnflag",
    "l_linestatus",
    "l_shipdate",
    "l_commitdate",
    "l_receiptdate",
    "l_shipinstruct",
    "l_shipmode",
    "l_comment",
    "l_partkey",
    "l_suppkey",
]
HEADER_KEYS = ["o_orderkey"]
HEADER_ORDER = [
    "loaded_at",
    "o_orderstatus",
    "o_totalprice",
    "o_orderdate",
    "o_custkey",
    "o_orderpriority",
    "o_clerk",
    "o_shippriority",
    "o_comment",
]
ACCOUNT_KEYS = ["c_custkey"]
ACCOUNT_ORDER = [
    "c_acctbal",
    "c_name",
    "c_mktsegment",
    "c_nationkey",
    "c_address",
    "c_phone",
    "c_comment",
]


def current_order_lines(order_lines: DataFrame) -> DataFrame:
    """The latest delivered version of each (order, line number)."""
    return C.latest_version(order_lines, LINE_KEYS, LINE_ORDER)


def current_order_headers(order_headers: DataFrame) -> DataFrame:
    """The latest delivered version of each order header."""
    return C.latest_version(order_headers, HEADER_KEYS, HEADER_ORDER)


def current_accounts(accounts: DataFrame) -> DataFrame:
    """One row per account key: the greatest exported version."""
    return C.latest_version(accounts, ACCOUNT_KEYS, ACCOUNT_ORDER)


def current_stored_lines(order_lines: DataFrame) -> DataFrame:
    """``current_order_lines`` of a stored table, of which few lines were delivered again."""
    return C.latest_of_few_versions(order_lines, LINE_KEYS, LINE_ORDER)


def current_stored_headers(order_headers: DataFrame) -> DataFrame:
    """``current_order_headers`` of a stored table, of which few headers were delivered again."""
    return C.latest_of_few_versions(order_headers, HEADER_KEYS, HEADER_ORDER)


def deduplicated_layers(sources: Sources, as_of=None) -> Layers:
    """Model layers over the current version of every line, header and account."""
    return Layers(
        current_stored_lines(sources.order_lines),
        current_stored_headers(sources.order_headers),
        current_accounts(sources.accounts),
        as_of,
    )


def run_dedupe_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the current order lines as ``curated.order_lines_current``."""
    current = current_stored_lines(Sources(spark, source_dir).order_lines)
    return materialize_table(current, "order_lines_current", CURATED_DATABASE)


def run_dedupe_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the current order headers as ``curated.order_headers_current``."""
    current = current_stored_headers(Sources(spark, source_dir).order_headers)
    return materialize_table(current, "order_headers_current", CURATED_DATABASE)


def run_fct_orders_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the order fact over current versions, one row per order, laid out by date."""
    fct = deduplicated_layers(Sources(spark, source_dir)).fct_orders
    return materialize_table(fct, "fct_orders_deduplicated", CURATED_DATABASE, "order_date")


# -- quarantine -----------------------------------------------------------------

REJECT_COLUMN = "reject_reason"


def line_rules(has_header: Column) -> list[tuple[str, Column]]:
    """The rules of order lines in the order in which they are tried, each with what breaks it."""
    c = F.col
    return [
        ("missing_key", c("l_orderkey").isNull() | c("l_linenumber").isNull()),
        (
            "missing_amount",
            c("l_quantity").isNull() | c("l_extendedprice").isNull() | c("l_discount").isNull(),
        ),
        ("unknown_order", ~has_header),
        ("bad_date", c("l_shipdate").isNull() | (c("l_receiptdate") < c("l_shipdate"))),
    ]


def tag_order_lines(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Each line with the first rule it breaks, or NULL."""
    flagged = C.has_match(order_lines, "l_orderkey", order_headers, "o_orderkey", "__known")
    tagged = C.tag_first_failure(flagged, line_rules(F.col("__known")), REJECT_COLUMN)
    return tagged.select(*order_lines.columns, REJECT_COLUMN)


def tag_order_headers(order_headers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each header with the first rule it breaks, or NULL."""
    flagged = C.has_match(order_headers, "o_custkey", accounts, "c_custkey", "__known")
    c = F.col
    status = c("o_orderstatus")
    rules = [
        ("missing_customer", c("o_custkey").isNull()),
        ("unknown_customer", ~c("__known")),
        ("invalid_status", status.isNull() | ~status.isin("O", "F", "P")),
        ("missing_amount", c("o_totalprice").isNull()),
        ("missing_date", c("o_orderdate").isNull()),
    ]
    tagged = C.tag_first_failure(flagged, rules, REJECT_COLUMN)
    return tagged.select(*order_headers.columns, REJECT_COLUMN)


def write_quarantine(
    tagged: DataFrame, name: str, database: str = CURATED_DATABASE
) -> tuple[DataFrame, DataFrame]:
    """Store accepted and quarantined rows as two tables, and the rows per reason as a third.

    All rows are written once, into a folder for each of both tables.  A task
    keeps a file open for each, so it need not hold and sort its rows first.
    """
    spark = tagged.sparkSession
    path = version_path(spark, database, f"{name}_judged", new_run_id())
    rejected = F.col(REJECT_COLUMN).isNotNull()
    with open_files_at_once(spark, 2):
        tagged.withColumn("rejected", rejected).write.partitionBy("rejected").mode("errorifexists").parquet(path)
    folders = {f"{name}_accepted": f"{path}/rejected=false", f"{name}_quarantine": f"{path}/rejected=true"}
    # A kind without rows has no folder yet.
    written = T.StructType([*tagged.schema.fields, T.StructField("rejected", T.BooleanType())])
    present = {r.rejected for r in spark.read.schema(written).parquet(path).select("rejected").distinct().collect()}
    for kind, folder in zip((False, True), folders.values()):
        if kind not in present:
            tagged.limit(0).write.parquet(folder)
    publish(spark, database, folders)
    accepted, quarantined = (published_table(spark, database, table) for table in folders)
    materialize_table(reason_counts(quarantined), f"{name}_reject_reasons", database)
    return accepted, quarantined


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Rows per reject reason."""
    return quarantined.groupBy(REJECT_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def run_quarantine_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split order lines into accepted and quarantined tables; return all tagged rows."""
    s = Sources(spark, source_dir)
    accepted, quarantined = write_quarantine(tag_order_lines(s.order_lines, s.order_headers), "order_lines")
    return accepted.unionByName(quarantined)


def run_quarantine_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split order headers into accepted and quarantined tables; return all tagged rows."""
    s = Sources(spark, source_dir)
    accepted, quarantined = write_quarantine(tag_order_headers(s.order_headers, s.accounts), "order_headers")
    return accepted.unionByName(quarantined)


# -- reconciliation and profiling ---------------------------------------------------


def order_line_coverage(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Header and line deliveries per order key with a coverage status."""
    headers = (
        order_headers.where(F.col("o_orderkey").isNotNull())
        .groupBy(F.col("o_orderkey").alias("order_key"))
        .agg(F.count(F.lit(1)).alias("header_rows"))
    )
    lines = (
        order_lines.where(F.col("l_orderkey").isNotNull())
        .groupBy(F.col("l_orderkey").alias("order_key"))
        .agg(
            F.count(F.lit(1)).alias("line_rows"),
            F.count_distinct("l_linenumber").alias("distinct_line_numbers"),
        )
    )
    joined = headers.join(lines, "order_key", "full")
    h = F.coalesce(F.col("header_rows"), F.lit(0))
    n = F.coalesce(F.col("line_rows"), F.lit(0))
    d = F.coalesce(F.col("distinct_line_numbers"), F.lit(0))
    status = (
        F.when(n == 0, "no_lines")
        .when(h == 0, "no_header")
        .when(h > 1, "repeated_header")
        .when(n > d, "repeated_lines")
        .otherwise("ok")
    )
    return joined.select(
        "order_key",
        h.alias("header_rows"),
        n.alias("line_rows"),
        d.alias("distinct_line_numbers"),
        status.alias("status"),
    )


def late_arrivals_report(order_lines: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Lines per arrival day and how many arrived over ``late_after_days`` after shipping."""
    deadline = F.col("l_shipdate").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(late_after_days)
    )
    return (
        order_lines.groupBy(F.to_date("loaded_at").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("loaded_at") > deadline).alias("late_lines"),
        )
        .withColumn("late_share", F.col("late_lines") / F.col("lines"))
    )


CODED_COLUMNS = [
    ("order_headers", "o_orderstatus"),
    ("order_headers", "o_orderpriority"),
    ("order_lines", "l_returnflag"),
    ("order_lines", "l_linestatus"),
    ("order_lines", "l_shipmode"),
    ("order_lines", "l_shipinstruct"),
    ("accounts", "c_mktsegment"),
]


def run_code_variants_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    tables = {t: s[t] for t in {t for t, _ in CODED_COLUMNS}}
    return code_variants(tables, CODED_COLUMNS)


def run_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return column_profile({name: s[name] for name in SOURCE_SCHEMAS})


def run_order_line_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return order_line_coverage(s.order_headers, s.order_lines)


def run_late_arrivals_report(spark: SparkSession, source_dir: str, late_after_days: int = 7) -> DataFrame:
    return late_arrivals_report(Sources(spark, source_dir).order_lines, late_after_days)


def conflicting_account_keys(accounts: DataFrame) -> DataFrame:
    """Account keys exported in more than one version, with the disagreeing columns."""
    out = C.differing_versions(accounts, "c_custkey")
    return out.withColumnRenamed("c_custkey", "customer_key")


def run_conflicting_account_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return conflicting_account_keys(Sources(spark, source_dir).accounts)


def order_status_history(order_headers: DataFrame) -> DataFrame:
    """Validity intervals of each order's status from successive header deliveries."""
    history = C.status_intervals(
        order_headers.where(F.col("o_orderkey").isNotNull()), "o_orderkey", "o_orderstatus", "loaded_at"
    )
    return history.select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_orderstatus").alias("status"),
        "valid_from",
        "valid_to",
        "is_current",
    )


def run_order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the status history as ``curated.order_status_history``."""
    history = order_status_history(Sources(spark, source_dir).order_headers)
    return materialize_table(history, "order_status_history", CURATED_DATABASE)


# -- reference SQL (DuckDB dialect) over the raw tables -------------------------------

DEDUPE_ORDER_LINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber
    ORDER BY loaded_at DESC NULLS LAST, l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST,
             l_discount DESC NULLS LAST, l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST,
             l_linestatus DESC NULLS LAST, l_shipdate DESC NULLS LAST, l_commitdate DESC NULLS LAST,
             l_receiptdate DESC NULLS LAST, l_shipinstruct DESC NULLS LAST, l_shipmode DESC NULLS LAST,
             l_comment DESC NULLS LAST, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST) AS rn
  FROM order_lines
) WHERE rn = 1
"""

DEDUPE_ORDER_HEADERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY o_orderkey
    ORDER BY loaded_at DESC NULLS LAST, o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST,
             o_orderdate DESC NULLS LAST, o_custkey DESC NULLS LAST, o_orderpriority DESC NULLS LAST,
             o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST) AS rn
  FROM order_headers
) WHERE rn = 1
"""

CURRENT_ACCOUNTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY c_custkey
    ORDER BY c_acctbal DESC NULLS LAST, c_name DESC NULLS LAST, c_mktsegment DESC NULLS LAST,
             c_nationkey DESC NULLS LAST, c_address DESC NULLS LAST, c_phone DESC NULLS LAST,
             c_comment DESC NULLS LAST) AS rn
  FROM accounts
) WHERE rn = 1
"""

QUARANTINE_ORDER_LINES_SQL = """
SELECT l.*, CASE
  WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN 'missing_key'
  WHEN l_quantity IS NULL OR l_extendedprice IS NULL OR l_discount IS NULL THEN 'missing_amount'
  WHEN NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.o_orderkey = l.l_orderkey) THEN 'unknown_order'
  WHEN l_shipdate IS NULL OR l_receiptdate < l_shipdate THEN 'bad_date'
END AS reject_reason
FROM order_lines l
"""

QUARANTINE_ORDER_HEADERS_SQL = """
SELECT h.*, CASE
  WHEN o_custkey IS NULL THEN 'missing_customer'
  WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.c_custkey = h.o_custkey) THEN 'unknown_customer'
  WHEN o_orderstatus IS NULL OR o_orderstatus NOT IN ('O', 'F', 'P') THEN 'invalid_status'
  WHEN o_totalprice IS NULL THEN 'missing_amount'
  WHEN o_orderdate IS NULL THEN 'missing_date'
END AS reject_reason
FROM order_headers h
"""

ORDER_LINE_COVERAGE_SQL = """
WITH h AS (SELECT o_orderkey AS k, count(*) AS n FROM order_headers WHERE o_orderkey IS NOT NULL GROUP BY 1),
l AS (SELECT l_orderkey AS k, count(*) AS n, count(DISTINCT l_linenumber) AS d
      FROM order_lines WHERE l_orderkey IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(h.k, l.k) AS order_key, coalesce(h.n, 0) AS header_rows,
             coalesce(l.n, 0) AS line_rows, coalesce(l.d, 0) AS distinct_line_numbers
      FROM h FULL JOIN l ON h.k = l.k)
SELECT *, CASE WHEN line_rows = 0 THEN 'no_lines' WHEN header_rows = 0 THEN 'no_header'
               WHEN header_rows > 1 THEN 'repeated_header'
               WHEN line_rows > distinct_line_numbers THEN 'repeated_lines' ELSE 'ok' END AS status
FROM j
"""

LATE_ARRIVALS_REPORT_SQL = """
SELECT CAST(loaded_at AS DATE) AS arrival_date, count(*) AS lines,
       count(*) FILTER (WHERE loaded_at > CAST(l_shipdate AS TIMESTAMP) + INTERVAL 7 DAY) AS late_lines,
       count(*) FILTER (WHERE loaded_at > CAST(l_shipdate AS TIMESTAMP) + INTERVAL 7 DAY) / count(*)
           AS late_share
FROM order_lines GROUP BY 1
"""

ORDER_STATUS_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT o_orderkey, o_orderstatus, loaded_at FROM order_headers
           WHERE o_orderkey IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS rn, lag(o_orderstatus) OVER w AS prev FROM d
      WINDOW w AS (PARTITION BY o_orderkey ORDER BY loaded_at, o_orderstatus NULLS FIRST)),
c AS (SELECT * FROM o WHERE rn = 1 OR prev IS DISTINCT FROM o_orderstatus)
SELECT o_orderkey AS order_key, o_orderstatus AS status, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY o_orderkey ORDER BY loaded_at, o_orderstatus NULLS FIRST)
           AS valid_to,
       lead(loaded_at) OVER (PARTITION BY o_orderkey ORDER BY loaded_at, o_orderstatus NULLS FIRST)
           IS NULL AS is_current
FROM c
"""

# Characters Unicode counts as white space: tab to carriage return, space,
# next line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
_WHITE_SPACE_SQL = " || ".join(
    f"chr({c})"
    for c in [9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
)

CODE_VARIANTS_REPORT_SQL = (
    "WITH coded AS (\n"
    + "\n  UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value FROM {table}"
        for table, column in CODED_COLUMNS
    )
    + f"""
),
counted AS (
  SELECT table_name, column_name, raw_value, count(*) AS n_records FROM coded
  WHERE raw_value IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, raw_value,
       upper(trim(raw_value, {_WHITE_SPACE_SQL})) AS canonical_value, n_records
FROM counted WHERE upper(trim(raw_value, {_WHITE_SPACE_SQL})) <> raw_value
"""
)

CONFLICTING_ACCOUNT_KEYS_SQL = """
WITH per_key AS (
  SELECT c_custkey, count(*) AS total_rows,
         count(DISTINCT (c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment))
             AS versions,
         count(DISTINCT c_name) + max(CASE WHEN c_name IS NULL THEN 1 ELSE 0 END) > 1 AS d_name,
         count(DISTINCT c_address) + max(CASE WHEN c_address IS NULL THEN 1 ELSE 0 END) > 1 AS d_address,
         count(DISTINCT c_nationkey) + max(CASE WHEN c_nationkey IS NULL THEN 1 ELSE 0 END) > 1
             AS d_nationkey,
         count(DISTINCT c_phone) + max(CASE WHEN c_phone IS NULL THEN 1 ELSE 0 END) > 1 AS d_phone,
         count(DISTINCT c_acctbal) + max(CASE WHEN c_acctbal IS NULL THEN 1 ELSE 0 END) > 1 AS d_acctbal,
         count(DISTINCT c_mktsegment) + max(CASE WHEN c_mktsegment IS NULL THEN 1 ELSE 0 END) > 1
             AS d_mktsegment,
         count(DISTINCT c_comment) + max(CASE WHEN c_comment IS NULL THEN 1 ELSE 0 END) > 1 AS d_comment
  FROM accounts GROUP BY c_custkey
)
SELECT c_custkey AS customer_key, total_rows, versions,
       concat_ws(',', CASE WHEN d_name THEN 'c_name' END, CASE WHEN d_address THEN 'c_address' END,
                 CASE WHEN d_nationkey THEN 'c_nationkey' END, CASE WHEN d_phone THEN 'c_phone' END,
                 CASE WHEN d_acctbal THEN 'c_acctbal' END, CASE WHEN d_mktsegment THEN 'c_mktsegment' END,
                 CASE WHEN d_comment THEN 'c_comment' END) AS differing_columns
FROM per_key WHERE versions > 1
"""
