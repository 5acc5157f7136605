"""The filter audit against applying the filters one after another."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from ordermart.llm.filter_audit import audit_filters

SCHEMA = "doc_id bigint, text string, source string, failed string"
LABELS = "doc_id bigint, quality int, toxic int"


def failures(rows):
    """The filters that each row fails, by the definitions."""
    smallest = {}
    for i, text, *_ in rows:
        key = (i is None, i or 0)
        smallest[text or ""] = min(smallest.get(text or "", key), key)
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield "".join(
            name
            for name, fails in (
                ("A", len(words) < 50),
                ("B", 100 * len(set(words)) < 65 * len(words)),
                ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)),
                ("D", re.search("[#$%&*|]", text)),
                ("E", smallest[text] < (i is None, i or 0)),
            )
            if fails
        )


def step_by_step(rows, labels):
    """The expected audit: every order applied to every part."""
    failed = list(failures(rows))
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    expected, shares = {}, Counter()
    for part in {row[2] or "" for row in rows}:
        mine = [(row[0], f) for row, f in zip(rows, failed) if (row[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shares[part, name] += len(gone)
                expected[part, order, step] = (
                    len(left),
                    len(gone),
                    sum(name in f for _, f in mine) - len(gone),
                    sum(f == name for _, f in mine),
                    sum(i in good for i, _ in gone),
                    sum(i in toxic for i, _ in gone),
                )
    return {key: (*counts, shares[key[0], key[1][key[2] - 1]]) for key, counts in expected.items()}


def audited(spark, rows, labels):
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    found = audit_filters(docs, spark.createDataFrame(labels, LABELS)).collect()
    return {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in found}


def test_every_order_matches_removing_step_by_step(spark):
    long = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", " \t", long, long + " #1", long.upper(), "A same same", "a " * 70, long, "x&y " * 60, "é" * 9000]
    rows = [(i, text, ("web", "books", None, "")[i % 4]) for i, text in enumerate(texts * 3)]
    # Repeated rows, rows without identifiers, and a text under one identifier in two parts.
    rows += [rows[3], rows[3], (None, long, "web"), (None, "alone", "web"), (None, "alone", "web"), (3, long, "books")]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(20)] + [(21, None, None), (99, 1, 1), (4, 0, 1)]
    assert audited(spark, rows, labels) == step_by_step(rows, labels)


def test_sample_matches_removing_step_by_step(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    assert audited(spark, [tuple(r) for r in docs], labels) == step_by_step(docs, labels)


def test_empty_tables(spark):
    assert audited(spark, [], []) == {}
    assert len(audited(spark, [(1, "text", None)], [])) == 600
