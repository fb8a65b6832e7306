"""Merged street runs against a plain walk over the same steps."""

import random
from collections import Counter, defaultdict

from heatgrid.operators.network import simplify_network

EDGES = ("way_id long, u long, v long, key int, highway string, name string, node_ids array<long>, "
         "geometry array<array<struct<x:double,y:double>>>")


def edge_rows(chains):
    """Edges (way, nodes, both directions?) as rows; node n lies at (n / 1000, 0)."""
    rows, keys = [], Counter()
    for way, nodes, both in chains:
        for ids in (nodes, nodes[::-1])[:1 + both]:
            key = keys[ids[0], ids[-1]]
            keys[ids[0], ids[-1]] += 1
            rows.append((way, ids[0], ids[-1], key, f"class{way % 3}", None if way % 4 else f"Street {way}", ids,
                         [[(n / 1000, 0.0) for n in ids]]))
    return rows


def walked(rows):
    """(node_ids, way_ids) of every run, by walking from each junction of the main part."""
    steps = [(a, b, r[0]) for r in rows for a, b in zip(r[6], r[6][1:])]
    ins, outs, near = defaultdict(list), defaultdict(list), defaultdict(set)
    for a, b, _ in steps:
        ins[b].append(a), outs[a].append(b), near[a].add(b), near[b].add(a)

    def through(n):
        i, o = sorted(ins[n]), sorted(outs[n])
        ends = {*i, *o}
        return len(ends) == 2 and n not in ends and (len(i) == len(o) == 1 or i == o == sorted(ends))

    parts, left = [], set(near)
    while left:
        part, todo = set(), [min(left)]
        while todo:
            n = todo.pop()
            if n not in part:
                part.add(n)
                todo += near[n]
        left -= part
        parts.append((part, {n for n in part if not through(n)} or {min(part)}))
    part, junctions = min(parts, key=lambda p: (-len(p[1]), min(p[0])))
    runs = []
    for a, b, way in steps:
        if a not in junctions:
            continue
        nodes, ways = [a, b], {way}
        while nodes[-1] not in junctions:
            nodes.append(next(n for n in outs[nodes[-1]] if n != nodes[-2]))
            ways |= {w for x, y, w in steps if (x, y) == tuple(nodes[-2:])}
        runs.append((tuple(nodes), tuple(sorted(ways))))
    return sorted(runs)


def check(spark, chains):
    rows = edge_rows(chains)
    found = simplify_network(spark.createDataFrame(rows, EDGES)).collect()
    assert sorted((tuple(r.node_ids), tuple(r.way_ids)) for r in found) == walked(rows)
    assert len({(r.u, r.v, r.key) for r in found}) == len(found)
    for r in found:
        assert (r.u, r.v) == (r.node_ids[0], r.node_ids[-1])
        assert [v.x for v in r.geometry[0]] == [n / 1000 for n in r.node_ids]
        metres = sum(abs(a - b) for a, b in zip(r.node_ids, r.node_ids[1:])) / 1000 * 111195.08
        assert abs(r.length - metres) < 1e-4 * max(metres, 1)
        assert r.name == sorted({f"Street {w}" for w in r.way_ids if w % 4 == 0})
    return found


def test_hand_made_network(spark):
    found = check(spark, [
        (1, [1, 2, 3], True), (2, [3, 4, 5], True), (3, [5, 6], True), (4, [5, 7, 8, 9, 5], False),  # a loop
        (5, [6, 10], True), (6, [6, 10], True),  # twins
        (7, [10, 11, 10], False), (8, [10, 10], False),  # there and back, and a repeated node
        (9, [50, 51], True)])
    assert [1, 2, 3, 4, 5] in [r.node_ids for r in found] and not any(r.u >= 50 for r in found)


def test_ring_without_junction_and_nothing(spark):
    found = check(spark, [(1, [5, 3, 4], False), (2, [4, 6, 5], False)])
    assert [r.node_ids for r in found] == [[3, 4, 6, 5, 3]]
    assert simplify_network(spark.createDataFrame([], EDGES)).count() == 0


def test_random_networks(spark):
    draw = random.Random(10)
    chains = [(w, [draw.randrange(60) for _ in range(draw.randint(2, 4))], draw.random() < 0.6) for w in range(34)]
    chains += [(100, list(range(100, 150)), True), (101, [149, 3], True)]  # a long run
    check(spark, chains)
