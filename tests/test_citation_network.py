"""Influence, disruption and related patents against plain restatements."""

import random
from collections import defaultdict
from pathlib import Path

import pytest
from helpers import data_dir, line_table
from pyspark.sql import functions as F

from quarry.operators import disruption, similar_sets
from quarry.operators.influence import influence_scores
from quarry.plans import citation_network
from quarry.session import checkpoint_root
from quarry.sources.lines import read_table

HEADER = '"CITING","CITED"'
ODD = [HEADER, "5,1", " 5 ,1", "5,1,x", "6", "", "7,7", "5,2", "6,1", "6,2", "8,2", "8,3", "9,8", "8,9", "6,3\t", "x,1"]


def kept_pairs(lines):
    pairs = set()
    for line in lines:
        citing, _, cited = line.partition(",")
        ends = [x.strip("".join(map(chr, range(33)))) for x in (citing, cited)]
        if all(x.isascii() and x.isdigit() for x in ends):
            pairs.add(tuple(map(int, ends)))
    return pairs


def hot_citations(seed, n=400):
    """Patents that mostly cite older ones; a third of all lines cites one patent."""
    rng = random.Random(seed)
    return [f"{i},{1 if rng.random() < 0.33 else rng.randrange(1, n if rng.random() < 0.05 else i)}" for i in range(2, n) for _ in range(rng.randint(1, 7))]


def plain_scores(pairs):
    ids = {i for pair in pairs for i in pair}
    out = defaultdict(list)
    for citing, cited in pairs:
        if citing != cited:
            out[citing].append(cited)
    scores = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(300):
        loose = sum(scores[i] for i in ids if i not in out)
        fresh = dict.fromkeys(ids, 0.15 / len(ids) + 0.85 * loose / len(ids))
        for citing, listed in out.items():
            for cited in listed:
                fresh[cited] += 0.85 * scores[citing] / len(listed)
        scores = fresh
    return scores


def plain_relatives(pairs):
    citing = defaultdict(set)
    for a, b in pairs:
        citing[b].add(a)
    rows = []
    for a in citing:
        near = [(-len(citing[a] & citing[b]) / len(citing[a] | citing[b]), b) for b in citing if a != b and citing[a] & citing[b]]
        rows += [(a, i + 1, b, len(citing[a] & citing[b]), pytest.approx(-s)) for i, (s, b) in enumerate(sorted(near)[:10])]
    return sorted(rows, key=lambda r: r[:2])


INPUTS = {"odd lines": ODD, "a hot patent": hot_citations(3), "cycles": [f"{i},{(i * i + 1) % 40}" for i in range(40)] + ["3,4", "4,3"]}


@pytest.mark.parametrize("name", INPUTS)
def test_small_networks(spark, name):
    lines = line_table(spark, INPUTS[name])
    pairs = kept_pairs(INPUTS[name])
    scores = {r["patent"]: r["score"] for r in citation_network.patent_influence_scores(lines).collect()}
    assert scores == {i: pytest.approx(s, rel=1e-3) for i, s in plain_scores(pairs).items()}
    assert sum(scores.values()) == pytest.approx(1)
    related = sorted(tuple(r) for r in citation_network.related_patents(lines).collect())
    assert related == plain_relatives(pairs)


def plain_disruption(pairs):
    sources = defaultdict(set)
    for a, b in pairs:
        if a != b:
            sources[a].add(b)
    expected = {}
    for p, mine in sources.items():
        later = [(p in theirs, bool(mine & theirs)) for q, theirs in sources.items() if q > p]
        only, both, rest = (later.count(kind) for kind in [(True, False), (True, True), (False, True)])
        expected[p] = (only, both, rest, pytest.approx((only - both) / (only + both + rest)) if only + both + rest else None)
    return expected


@pytest.mark.parametrize("name", INPUTS)
def test_disruption_of_small_networks(spark, name):
    expected = plain_disruption(kept_pairs(INPUTS[name]))
    found = citation_network.patent_disruption_scores(line_table(spark, INPUTS[name])).collect()
    assert len(found) == len(expected)
    assert {r["patent"]: tuple(r)[1:] for r in found} == expected


def test_citers_of_common_patents_are_counted_and_not_paired(spark, monkeypatch):
    for name, value in {"COMMON": 5, "BLOCK": 70, "SETS": 20}.items():
        monkeypatch.setattr(disruption, name, value)
    met = []
    monkeypatch.setattr(disruption, "materialize", lambda df, write=disruption.materialize: met.append(write(df)) or met[-1])
    lines = hot_citations(4) + [f"{i},{i % 9 + 1}" for i in range(400, 600)]
    found = citation_network.patent_disruption_scores(line_table(spark, lines)).collect()
    assert {r["patent"]: tuple(r)[1:] for r in found} == plain_disruption(kept_pairs(lines))
    paired = [df.groupBy("cited").count().agg(F.max("count")).first()[0] for df in met if "slices" in df.columns]
    assert paired and max(paired) <= 5


def test_no_citations(spark):
    nothing = line_table(spark, [HEADER])
    assert citation_network.patent_influence_scores(nothing).count() == 0
    assert citation_network.related_patents(nothing).count() == 0
    assert citation_network.patent_disruption_scores(nothing).count() == 0


def test_a_patent_that_cites_thousands_is_paired_in_slices(spark):
    lines = [f"1,{i}" for i in range(10, 1510)] + ["2,10", "2,11"]
    related = sorted(tuple(r) for r in citation_network.related_patents(line_table(spark, lines)).where("patent in (10, 500)").collect())
    assert [r[2] for r in related] == [11, *range(12, 21), *range(12, 22)]
    assert [r[3] for r in related] == [2] + [1] * 19


def test_only_pairs_that_share_more_are_made_in_full(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "SLICE", 3)
    members = {1: range(10, 1510), 2: range(10, 20), 3: range(15, 25)}
    keys = defaultdict(set)
    for member, listed in members.items():
        for key in listed:
            keys[key].add(member)
    sized = spark.createDataFrame([(k, m, len(keys[k])) for k in keys for m in keys[k]], "key bigint, member bigint, members bigint")
    expected = {(a, b): len(keys[a] & keys[b]) for a in range(10, 25) for b in range(a + 1, 25) if len(keys[a] & keys[b]) > 1}
    more = similar_sets._sharing_more(sized).collect()
    assert len(more) == len(expected)
    assert {(min(r.a, r.b), max(r.a, r.b)): r.shared for r in more} == expected


def test_tasks_that_count_pairs_follow_the_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "TASK_PAIRS", 1000)
    sized = spark.createDataFrame([(k, m, 2) for k in range(200) for m in (1, 2)], "key bigint, member bigint, members bigint")
    more = similar_sets._sharing_more(sized)
    assert more.rdd.getNumPartitions() == 1 + 2 * 199 * 200 // 2 // 1000
    assert more.count() == 199 * 200 // 2


def test_patents_that_many_long_lists_cite_together(spark):
    rng = random.Random(8)
    lines = [f"{i},{1 if j == 0 else int(200 * rng.random() ** 2)}" for i in range(1000, 1080) for j in range(rng.choice([2, 8, 14, 60]))]
    related = sorted(tuple(r) for r in citation_network.related_patents(line_table(spark, lines * 2)).collect())
    assert related == plain_relatives(kept_pairs(lines))


def test_influence_rounds_leave_out_nodes_without_links(spark):
    pairs = {(i, j) for i in range(20) for j in [(i + 1) % 20, *range(100 + 9 * i, 120 + 9 * i)]}
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("influence-*"))
    scores = influence_scores(spark.createDataFrame(sorted(pairs), "src bigint, dst bigint")).collect()
    assert {r["id"]: r["score"] for r in scores} == {i: pytest.approx(s, rel=1e-3) for i, s in plain_scores(pairs).items()}
    (run,) = set(root.glob("influence-*")) - before
    carried = spark.read.option("recursiveFileLookup", "true").parquet(f"{run}/terms")
    assert carried.agg(F.max("id")).first()[0] == 19


def test_given_citations(spark):
    table = read_table(spark, data_dir("sf0.001"), "patent_citations")
    pairs = kept_pairs([r["line"] for r in table.select("line").collect()])
    scores = {r["patent"]: r["score"] for r in citation_network.patent_influence_scores(table).collect()}
    assert scores == {i: pytest.approx(s, rel=1e-3) for i, s in plain_scores(pairs).items()}
    assert sorted(tuple(r) for r in citation_network.related_patents(table).collect()) == plain_relatives(pairs)
