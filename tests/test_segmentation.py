"""Clusters, communities and samples checked against their laws and brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.plans import segmentation as S
from ordermart.plans.layers import Layers
from ordermart.sources.reader import Sources


def test_clusters_obey_kmeans_laws(spark, sf001):
    rows = S.run_customer_value_clusters(spark, sf001).collect()
    assert {r.cluster for r in rows} == {0, 1, 2, 3}
    members = defaultdict(list)
    for r in rows:
        members[r.cluster].append((r.f_revenue, r.f_orders, r.f_recency))
    centres = {c: tuple(sum(v[i] for v in vs) / len(vs) for i in range(3)) for c, vs in members.items()}

    def dist(v, c):
        return math.sqrt(sum((a - b) ** 2 for a, b in zip(v, c)))

    by_vector = {}
    for c, vs in members.items():
        for v in vs:
            own = dist(v, centres[c])
            assert all(own <= dist(v, centres[o]) + 1e-9 for o in centres)
            assert by_vector.setdefault(v, c) == c


def test_clusters_cover_eligible_customers(spark, sf001):
    dim = Layers.from_folder(spark, sf001).dim_customers
    eligible = S.customer_value_features(dim).count()
    assert S.customer_value_clusters(dim).count() == eligible


def test_communities_match_union_find(spark, odd):
    items = Layers.from_folder(spark, odd).int_order_items
    edges = {
        (r.customer_key, r.supplier_key)
        for r in items.where("customer_key IS NOT NULL AND supplier_key IS NOT NULL")
        .select("customer_key", "supplier_key")
        .distinct()
        .collect()
    }
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, s in edges:
        parent[find(("c", c))] = find(("s", s))
    groups = defaultdict(lambda: ([], set()))
    for c, s in edges:
        groups[find(("c", c))][0].append(c)
        groups[find(("c", c))][1].add(s)
    expected = {}
    for customers, providers in groups.values():
        members = set(customers)
        for c in members:
            expected[c] = (min(members), len(members), len(providers))
    got = {
        r.customer_key: (r.community, r.community_customers, r.community_providers)
        for r in S.trading_communities(items).collect()
    }
    assert got == expected


def test_stratified_sample_bounds_and_reproducibility(spark, sf001):
    lines = Sources(spark, sf001).order_lines
    f = 0.01
    sample = S.stratified_line_sample(lines, f, seed=7)
    first = sorted(map(tuple, sample.collect()), key=repr)
    assert first == sorted(map(tuple, S.stratified_line_sample(lines, f, seed=7).collect()), key=repr)
    stratum = E.canonical_code("l_shipmode")
    sizes = {r.s: r["count"] for r in lines.groupBy(stratum.alias("s")).count().collect()}
    taken = {r.s: r["count"] for r in sample.groupBy(stratum.alias("s")).count().collect()}
    for s, n in sizes.items():
        k = taken.get(s, 0)
        assert k >= 1
        assert abs(k - f * n) <= 3 * math.sqrt(n * f * (1 - f)) + 1, (s, n, k)
    source = Counter(map(tuple, lines.collect()))
    for row, copies in Counter(first).items():
        assert copies <= source[row]
