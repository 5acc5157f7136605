"""A small hand-made set of raw tables with worked expected values.

The rows cover tier boundaries, a leap day, half-cent rounding, an invalid
status, orders without lines, lines without orders, an unknown customer, NULL
amounts and dates, and a repeated line number.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from ordermart.sources.schemas import SOURCE_SCHEMAS

LOADED = dt.datetime(1996, 5, 1, 8, 0, 0)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


ACCOUNTS = [
    # c_custkey, c_acctbal, c_mktsegment
    (1, D("-0.01"), "BUILDING"),
    (2, D("0.00"), "BUILDING"),
    (3, D("999.99"), "MACHINERY"),
    (4, D("1000.00"), "FURNITURE"),
    (5, D("4999.99"), "HOUSEHOLD"),
    (6, D("5000.00"), "AUTOMOBILE"),
    (7, None, "RETAIL"),
]

HEADERS = [
    # o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate
    (10, 1, "O", D("99999.99"), "1996-02-29"),
    (20, 2, "F", D("60000.00"), "1995-12-31"),
    (21, 2, "P", D("40000.00"), "1996-01-01"),
    (30, 3, "X", D("499999.99"), "1996-01-31"),
    (40, 4, "F", D("500000.00"), "1996-03-01"),
    (50, 5, None, D("0.00"), "1996-03-15"),
    (60, 99, "O", D("10.00"), "1996-03-31"),
    (70, 7, "F", D("-5.00"), "1996-04-01"),
]

LINES = [
    # l_orderkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax,
    # l_returnflag, l_shipdate, l_commitdate
    (10, 1, "1", "12.50", "0.01", "0.08", "N", "1996-03-10", "1996-03-10"),
    (10, 2, "2", "100.00", "0.10", "0.00", "R", "1996-03-11", "1996-03-10"),
    (10, 2, "3", "200.00", "0.00", "0.05", "A", "1996-03-13", "1996-03-10"),
    (20, 1, "4", "1000.00", "0.05", "0.02", "R", "1996-03-14", "1996-03-10"),
    (30, 1, "5", "50.00", "0.02", "0.00", "N", "1996-03-10", None),
    (50, 1, "1", "0.00", "0.10", "0.00", "N", "1996-03-20", "1996-03-21"),
    (60, 1, "1", "10.00", "0.00", "0.00", None, "1996-04-02", "1996-04-02"),
    (77, 1, "1", "5.00", "0.00", "0.00", "N", "1996-04-02", "1996-04-02"),
]


def source_rows(clean: bool = False) -> dict[str, list[tuple]]:
    """Rows of each raw table; ``clean`` drops the rows that break checks."""
    accounts = [
        (k, f"Customer {k}", "addr", 1, "phone", bal, seg, "comment")
        for k, bal, seg in ACCOUNTS
        if not (clean and seg == "RETAIL")
    ]
    headers = [
        (k, c, s, price, d(date), "1-URGENT", "Clerk#1", 0, "comment", LOADED)
        for k, c, s, price, date in HEADERS
        if not (clean and (s in ("X", None) or c in (7, 99)))
    ]
    header_keys = {h[0] for h in headers}
    lines = []
    for k, n, q, p, disc, tax, flag, ship, commit in LINES:
        if clean and k not in header_keys:
            continue
        lines.append(
            (
                k, 1000 + k, 1, n, D(q), D(p), D(disc), D(tax), flag, "O", d(ship),
                d(commit) if commit else None, d(ship), "NONE", "AIR", "comment", LOADED,
            )
        )
    return {
        "order_lines": lines,
        "order_headers": headers,
        "accounts": accounts,
        "nation_codes": [(1, "NATION", 0, "comment")],
        "region_codes": [(0, "REGION", "comment")],
        "providers": [(1, "Provider 1", "addr", 1, "phone", D("1.00"), "comment")],
        "part_catalog": [
            (1000 + k, "part", "mfgr", "brand", "TYPE", 1, "BOX", D("1.00"), "comment")
            for k in sorted({line[0] for line in lines} | {77})
        ],
    }


def write_sources(spark, folder: str, clean: bool = False) -> str:
    """Write the fixture tables as Parquet under ``folder``; return it."""
    for table, rows in source_rows(clean).items():
        df = spark.createDataFrame(rows, SOURCE_SCHEMAS[table])
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{table}.parquet"))
    return folder
