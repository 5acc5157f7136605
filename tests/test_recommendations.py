"""Recommended parts on the sample tables and on customers with plain tastes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from ordermart.plans import baskets
from ordermart.sources.reader import Sources


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_only_new_parts_are_recommended(spark, request, folder):
    s = Sources(spark, request.getfixturevalue(folder))
    lines = s.order_lines.select("l_orderkey", "l_partkey").collect()
    customers = defaultdict(set)
    for r in s.order_headers.select("o_orderkey", "o_custkey").collect():
        customers[r.o_orderkey].add(r.o_custkey)
    owned = {(c, r.l_partkey) for r in lines for c in customers[r.l_orderkey] if c is not None and r.l_partkey is not None}
    rows = baskets.part_recommendations(s.order_lines, s.order_headers, 5).collect()
    places = defaultdict(list)
    for r in rows:
        assert (r.customer_key, r.part_key) not in owned
        places[r.customer_key].append(r.place)
    assert set(places) == {c for c, _ in owned}
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in places.values())


def test_beats_the_most_popular_parts_on_held_out_orders(spark):
    # Made-up customers: each orders from one of eight ranges of 20 parts.
    draw = random.Random(3)
    headers = [(o, o % 160) for o in range(1600)]
    lines = [(o, part) for o, c in headers for part in draw.sample(range(c % 8 * 20, c % 8 * 20 + 20), 3)]
    last = {o for o, _ in headers if o >= 1440}
    known = [line for line in lines if line[0] not in last]
    rows = baskets.part_recommendations(
        spark.createDataFrame(known, "l_orderkey long, l_partkey long"),
        spark.createDataFrame(headers, "o_orderkey long, o_custkey long"),
        3,
    ).collect()
    recommended = defaultdict(set)
    for r in rows:
        recommended[r.customer_key].add(r.part_key)
    owned = defaultdict(set)
    for o, part in known:
        owned[o % 160].add(part)
    popular = [part for part, _ in Counter(part for _, part in known).most_common()]
    ours = theirs = 0
    for o, part in lines:
        if o in last and part not in owned[o % 160]:
            ours += part in recommended[o % 160]
            theirs += part in [p for p in popular if p not in owned[o % 160]][:3]
    assert ours > 3 * theirs and ours > 20
