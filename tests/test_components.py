"""Strongly connected components against a plain restatement."""

import random
from collections import defaultdict

import pytest
from helpers import data_dir, line_table

from quarry.operators import components
from quarry.plans import graph
from quarry.sources.lines import read_table


def plain_components(lines):
    """Component (least id) and size of every node, by one forward and one backward search per component."""
    rows = {}
    for line in lines:
        parts = line.split("\t")
        if parts[0]:
            rows[parts[0]] = [n for n in parts[1].split(",") if n] if len(parts) > 1 else []
    out, into = defaultdict(set), defaultdict(set)
    for src, listed in rows.items():
        for dst in listed:
            out[src].add(dst)
            into[dst].add(src)
    left = sorted({*rows, *into})
    order, seen = [], set()
    for start in left:
        stack = [(start, iter(sorted(out[start])))] if start not in seen else []
        seen.add(start)
        while stack:
            following = next((n for n in stack[-1][1] if n not in seen), None)
            if following is None:
                order.append(stack.pop()[0])
            else:
                seen.add(following)
                stack.append((following, iter(sorted(out[following]))))
    found, placed = {}, set()
    for start in reversed(order):
        if start not in placed:
            group, stack = [], [start]
            placed.add(start)
            while stack:
                group.append(node := stack.pop())
                fresh = into[node] - placed
                placed |= fresh
                stack += fresh
            found |= {node: (min(group), len(group)) for node in group}
    return found


def components_of(df):
    rows = df.collect()
    found = {r["id"]: (r["component"], r["component_size"]) for r in rows}
    assert len(found) == len(rows)
    return found


def sparse_graph(seed, n, m):
    rng = random.Random(seed)
    listed = defaultdict(list)
    for _ in range(m):
        listed[rng.randrange(n)].append(str(rng.randrange(n)))
    return [f"{node}\t{','.join(listed[node])}" for node in range(n)]


SMALL = {
    "no rows": [],
    "odd rows": ["1\t1", "2", "\t1,2", "3\t4,,4,", "4\t3\t0\tC", "9\t10", "10\t9\t-1\tP", "10\t9,3", "5\t6"],
    "cycles that share a node": ["a\tb,c,d", "b\ta", "c\te", "e\ta", "d\tf", "f\td"],
    "a path between cycles": ["1\t2", "2\t1,3", "3\t4", "4\t5", "5\t6", "6\t7", "7\t6"],
}


@pytest.mark.parametrize("name", SMALL)
def test_small_graphs(spark, name):
    assert components_of(graph.strongly_connected_components(line_table(spark, SMALL[name]))) == plain_components(SMALL[name])


@pytest.mark.parametrize(("seed", "n", "m"), [(1, 120, 130), (2, 200, 260), (3, 60, 200)])
def test_random_graphs(spark, seed, n, m):
    lines = sparse_graph(seed, n, m)
    assert components_of(graph.strongly_connected_components(line_table(spark, lines))) == plain_components(lines)


def test_long_cycles_and_paths_take_few_jobs(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "materialize", lambda df, write=components.materialize: written.append(1) or write(df))
    cycle = [f"{i}\t{(i + 1) % 5000}" for i in range(5000)]
    path = [f"p{i}\tp{i + 1}" for i in range(5000)]
    found = components_of(graph.strongly_connected_components(line_table(spark, cycle + path)))
    assert all(found[str(i)] == ("0", 5000) and found[f"p{i}"] == (f"p{i}", 1) for i in range(5000))
    assert len(written) < 100


def test_given_graph(spark):
    table = read_table(spark, data_dir("sf0.01"), "adjacency_lists")
    lines = [r["line"] for r in table.orderBy("line_id").select("line").collect()]
    assert components_of(graph.strongly_connected_components(table)) == plain_components(lines)
