"""Mixing sources: targets, rates and whole copies against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from ordermart.llm.mixing import mix_sources

SCHEMA = "doc_id bigint, text string, source string, size string, part string"


def shared_targets(sizes):
    """Share out words by weight, then the excess of full sources, until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets, rest, open_names = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while rest > 1e-9 and open_names:
        total = sum(weights[n] for n in open_names)
        for n in open_names:
            targets[n] += rest * weights[n] / total
        rest = sum(max(0.0, targets[n] - 2 * sizes[n]) for n in names)
        targets = {n: min(t, 2 * sizes[n]) for n, t in targets.items()}
        open_names = {n for n in open_names if targets[n] < 2 * sizes[n]}
    return targets


def check_mix(rows, docs):
    """``docs`` maps identifiers to ``(words, source)``; returns the copies by source and length."""
    sizes, longest = Counter(), Counter()
    for words, source in docs.values():
        sizes[source] += words
        longest[source] = max(longest[source], words)
    targets, taken, copies = shared_targets(sizes), Counter(), defaultdict(list)
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        words, source = docs[r.doc_id]
        assert (r.size, r.source_size, r.taken) == (words, sizes[source], words * r.copies)
        assert r.target == pytest.approx(targets[source]) and 0 <= r.copies <= 2
        taken[source] += r.taken
        copies[source, words].append(r.copies)
    assert all(abs(taken[s] - targets[s]) <= max(longest[s], 1) for s in sizes)
    return copies, targets


def test_mix_of_the_sample(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = {r.doc_id: (len((r.text or "").encode().split()), r.source) for r in table.collect()}
    rows = mix_sources(table).collect()
    check_mix(rows, docs)
    assert sorted(mix_sources(table.repartition(13)).collect()) == sorted(rows)


def test_rates_are_those_of_least_entropy(spark):
    # Three sources of invented texts; one source and length hold most rows.
    docs = {i: ((5, 5, 5, 5, 9, 40)[i % 6], "abc"[i % 7 % 3]) for i in range(3000)}
    table = spark.createDataFrame([(i, "w " * n, s, "x", "y") for i, (n, s) in docs.items()], SCHEMA)
    copies, targets = check_mix(mix_sources(table).collect(), docs)
    for source in "abc":
        lengths = np.array([n for s, n in copies if s == source])
        counts = np.array([len(copies[source, n]) for n in lengths])
        low, high = -10.0, 10.0
        for _ in range(100):
            tilt = (low + high) / 2
            rates = 2 / (1 + np.exp(-tilt * lengths))
            low, high = (tilt, high) if (rates * counts * lengths).sum() < targets[source] else (low, tilt)
        for n, count, rate in zip(lengths, counts, rates):
            assert abs(sum(copies[source, n]) - rate * count) <= 1.01


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", "a"), (3, " one\ttwo ", None), (4, "x " * 500, "b"), (5, "x", ""), (6, "x y z", "b")]
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    check_mix(mix_sources(table).collect(), {i: (len((t or "").split()), s) for i, t, s in rows})
    twice = table.unionByName(table).unionByName(table.where("doc_id = 3").selectExpr("cast(null as bigint) as doc_id", "text", "source", "size", "part"))
    assert mix_sources(twice).count() == 13
    assert mix_sources(table.where("doc_id <= 2")).agg({"taken": "sum"}).first()[0] == 0
    assert mix_sources(table.limit(0)).count() == 0
