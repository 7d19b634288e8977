"""Ways round closed corridors against Dijkstra's algorithm on small made-up networks."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import pytest

from roadpulse.operators import routing
from roadpulse.operators.routing import closure_detours

LINKS = "link_id long, from_node long, to_node long, corridor string, length_m long"


def shortest(links: list[tuple], closed: str, start: int, end: int) -> int | None:
    near = defaultdict(list)
    for _, a, b, corridor, length in links:
        if corridor != closed and length is not None and length >= 1:
            near[a].append((b, length))
            near[b].append((a, length))
    done, queue = set(), [(0, start)]
    while queue:
        dist, node = heapq.heappop(queue)
        if node == end:
            return dist
        if node not in done:
            done.add(node)
            for other, length in near[node]:
                heapq.heappush(queue, (dist + length, other))
    return None


def check(links: list[tuple], found: list) -> None:
    by_id = {link[0]: link for link in links}
    assert sorted(r.link_id for r in found) == sorted(link[0] for link in links if link[3])
    for r in found:
        _, start, end, corridor, length = by_id[r.link_id]
        expected = shortest(links, corridor, start, end)
        assert r.detour_m == expected
        assert r.extra_m == (None if expected is None or length is None else expected - length)
        if expected is None:
            assert r.detour_links is None
            continue
        at, total = start, 0
        for link in r.detour_links:
            _, a, b, on, metres = by_id[link]
            assert at in (a, b) and on != corridor
            at, total = (b if at == a else a), total + metres
        assert (at, total) == (end, expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_detours_of_random_networks(spark, seed):
    rng = random.Random(seed)
    names = ["A", "B", "b", "B ", "", None, None, None]
    links = []
    for i in range(160):  # three districts without common junctions, with repeated links and loops
        district = 100 * rng.randrange(3)
        a, b = (district + rng.randrange(22) for _ in range(2))
        links.append((i, a, b, rng.choice(names), rng.choice([None, 0, 1, 1, 2, 5, 9, 40, 10**12])))
    check(links, closure_detours(spark.createDataFrame(links, LINKS).repartition(3)).collect())


def test_a_long_way_round_and_none(spark):
    ring = [(i, i, (i + 1) % 30, None if i else "Bridge", 1) for i in range(30)]
    dead_end = [(100, 5, 200, "Pier", 7), (101, 200, 201, None, 7), (102, 300, 301, "Island", None)]
    check(ring + dead_end, closure_detours(spark.createDataFrame(ring + dead_end, LINKS)).collect())


def test_no_named_corridor(spark):
    assert closure_detours(spark.createDataFrame([(1, 2, 3, None, 4)], LINKS)).count() == 0
    assert closure_detours(spark.createDataFrame([], LINKS)).count() == 0


def test_network_of_a_city(spark, sf001):
    table = spark.read.parquet(f"{sf001}/road_links.parquet").select("link_id", "from_node", "to_node", "corridor", "length_m")
    check([tuple(r) for r in table.collect()], closure_detours(table).collect())


def test_a_bridge_between_long_roads(spark, monkeypatch):
    # Two roads of 40 links, joined by a bridge and, at their other ends, by a ferry or not at all.
    roads = [(100 * k + i, 100 * k + i, 100 * k + i + 1, "Mole" if i == 20 else None, 1) for k in (0, 1) for i in range(40)]
    bridge, ferry = (500, 0, 100, "Bridge", 1), (501, 40, 140, "Ferry", 3)
    rounds, advance = [], routing._advance
    monkeypatch.setattr(routing, "_advance", lambda *a: rounds.append(1) or advance(*a))
    check([*roads, bridge], closure_detours(spark.createDataFrame([*roads, bridge], LINKS)).collect())
    assert len(rounds) == routing.ROUNDS_BEFORE_CHECK
    monkeypatch.setattr(routing, "ROUNDS_BEFORE_CHECK", 2)
    check([*roads, bridge, ferry], closure_detours(spark.createDataFrame([*roads, bridge, ferry], LINKS)).collect())
