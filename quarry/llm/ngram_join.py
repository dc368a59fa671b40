"""Join documents whose sets of five-word shingles overlap by 80% or more.

Sets are ordered by how rare their shingles are and stored in prefix trees;
a search shares what sets have in common at their start and leaves a subtree
once too few shingles remain to reach the threshold. What comes before keeps
the trees small without losing a link:

1. Documents with equal sets become one.
2. A set leaves if too few of its lowest hashes occur in other sets. Similar
   sets must share a known part of them. A second, closer look takes more hashes.
3. Among the rest, sets that share one of their rarest shingles form blocks.

Texts are read twice: once for the lowest hashes of all sets, once for the whole
sets that stay after the first look. Both are written, as later steps read them
several times and making shingles costs far more than reading them.

A block is searched in parts of bounded size. Sets that already belong
together aren't compared again, so a block of near copies costs about as much
as a chain through it, not all its pairs. Passages shared by different texts can
tie very many of them into one block; its sets are then compared only with those
that share one of their own rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.shingles import shingle_sets
from quarry.llm.storage import result_only, stored
from quarry.llm.substring_dedup import joined_texts
from quarry.llm.tokens import by_bytes

PART_SETS = 512
LEADERS = 8
FILTER_BITS = (16, 29)  # an id filter has 8 bits or more for each id, within these powers of two
EXTRAS = (32, 3)  # of n shingles, n // extra are looked at beyond those that may all differ


def similar(shared: int, n: int, m: int) -> bool:
    """Whether sets of ``n`` and ``m`` with ``shared`` in common have a Jaccard similarity of 0.8 or more."""
    return 9 * shared >= 4 * (n + m)


def route_bit(doc_id: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(bits))


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap that holds a bit for every ``doc_id``; few other ids meet a bit that is set.

    It grows with the ids up to 64 MB. Beyond, more ids pass that aren't in it, which only costs time.
    """
    low, high = FILTER_BITS
    bits = 1 << min(max((8 * ids.count()).bit_length(), low), high)
    bit = route_bit(F.col("doc_id"), bits)
    words = ids.groupBy(F.floor(bit / 64).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int"))).alias("bits"))
    found = words.toPandas()  # at most 1 << (high - 6) rows
    table = np.zeros(bits // 64, np.int64)
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table.astype("<i8").view(np.uint8)


def _sets(docs: DataFrame, extra: int | None = None, only: np.ndarray | None = None) -> DataFrame:
    """``doc_id, n_shingles, set_hash, shingles`` of all documents, or of those that pass ``only``.

    With ``extra``, ``shingles`` are the lowest ``n // 5 + 1 + n // extra`` of a
    set, without their last 16 bits: a mistaken match there only costs time.
    """

    def passing(batch: pa.RecordBatch) -> pa.RecordBatch:
        if only is None:
            return batch
        bit = batch.column("bit").to_numpy()
        return batch.filter(pa.array(only[bit >> 3] >> (bit & 7) & 1 == 1))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(map(passing, batches), 2 << 20):
            found = shingle_sets(*joined_texts(batch))
            n = [len(s) for s in found]
            parts = [s[: k // 5 + 1 + k // extra] >> np.uint64(16) for s, k in zip(found, n, strict=True)] if extra else found
            bounds = pa.array(np.append(0, np.cumsum([len(p) for p in parts])), pa.int32())
            flat = np.concatenate(parts).view(np.int64)
            digests = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in found], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(digests), pa.ListArray.from_arrays(bounds, pa.array(flat))],
                ["doc_id", "n_shingles", "set_hash", "shingles"],
            )

    text = F.concat(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(" "))
    schema = "doc_id bigint, n_shingles bigint, set_hash bigint, shingles array<bigint>"
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    return (rows if only is None else rows.withColumn("bit", route_bit(F.col("doc_id"), 8 * len(only)))).mapInArrow(sets, schema)


def hopeful_sets(lowest: DataFrame, sizes: DataFrame, extra: int) -> DataFrame:
    """``doc_id`` of the sets that share enough of their lowest hashes with others to link with one (step 2).

    Copies of a set have its ``set_hash`` and aren't others. Of the lowest ``n // 5 + 1 + n // extra`` hashes of a set, at most ``n // 5``
    can be missing from a similar one. The smaller cut of the two counts, and a
    similar set has at least 0.8 times as many shingles.
    """
    low = lowest.select("doc_id", "set_hash", F.explode("shingles").alias("shingle"))
    seen = low.groupBy("shingle").agg(F.min("set_hash").alias("a"), F.max("set_hash").alias("b")).where("a <> b").select("shingle")
    n_shared = low.select("doc_id", "shingle").join(seen, "shingle").groupBy("doc_id").count()
    enough = F.col("count") > F.floor(F.col("n_shingles") * 0.8 / extra)
    return n_shared.join(sizes.select("doc_id", "n_shingles"), "doc_id").where(enough).select("doc_id").distinct()


def lowest_hashes(sets: DataFrame, extra: int) -> DataFrame:
    """Whole ``sets`` with only as many of their lowest hashes as ``_sets`` gives with ``extra``."""
    n = F.floor(F.col("n_shingles") / 5) + 1 + F.floor(F.col("n_shingles") / extra)
    lowest = F.transform(F.slice("shingles", F.lit(1), n.cast("int")), lambda shingle: F.shiftrightunsigned(shingle, 16))
    return sets.withColumn("shingles", lowest)


def with_prefixes(sets: DataFrame) -> DataFrame:
    """Add ``prefix``, the rarest shingles that others have too, and ``alone``, how many none has (step 3).

    Two similar sets share one of their rarest ``n // 5 + 1`` shingles in any
    common order; sets without a prefix link with nothing and are left out.
    """
    each = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").count().where("count > 1")
    ranked = each.join(common, "shingle").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("common"))
    alone = F.col("n_shingles") - F.size("common")
    room = F.floor(F.col("n_shingles") / 5) + 1 - alone
    joined = sets.join(ranked, "doc_id").where(room > 0)
    return joined.select("doc_id", "n_shingles", "shingles", alone.alias("alone"), F.slice("common.shingle", F.lit(1), room.cast("int")).alias("prefix"))


class PrefixTree:
    """Sets by their prefixes, with the groups of sets known to belong together."""

    def __init__(self, rows: pd.DataFrame):
        self.n = rows["n_shingles"].tolist()
        self.alone = rows["alone"].tolist()
        self.prefixes = rows["prefix"].tolist()
        self.sets = rows["shingles"].tolist()
        self.parent = list(range(len(rows)))
        self.root = self.node()

    @staticmethod
    def node() -> list:
        """Children, most slack below, a set below, whether all sets below were in its group, sets that end here."""
        return [{}, -(1 << 60), None, True, []]

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def insert(self, i: int) -> None:
        node, slack = self.root, 5 * self.n[i] - 9 * self.alone[i]
        for shingle in [None, *self.prefixes[i].tolist()]:
            node = node if shingle is None else node[0].setdefault(shingle, self.node())
            node[1] = max(node[1], slack)
            node[2] = i if node[2] is None else node[2]
            node[3] = node[3] and self.find(node[2]) == self.find(i)
        node[4].append(i)

    def search(self, i: int) -> None:
        """Join set ``i`` with the group of every similar set in the tree."""
        mine, n = set(self.sets[i].tolist()), self.n[i]
        stack = [(self.root, 0)]
        while stack:
            node, missed = stack.pop()
            # 9 * (m - alone - missed) >= 4 * (n + m) must still be possible for a set of m below
            if 9 * missed > node[1] - 4 * n or (node[3] and node[2] is not None and self.find(node[2]) == self.find(i)):
                continue
            for j in node[4]:
                if self.find(j) != self.find(i) and 5 * n >= 4 * self.n[j] and similar(len(mine.intersection(self.sets[j].tolist())), n, self.n[j]):
                    self.parent[self.find(j)] = self.find(i)
            hits = [(child, missed) for shingle, child in node[0].items() if shingle in mine]
            stack += [(child, missed + 1) for shingle, child in node[0].items() if shingle not in mine]
            stack += hits  # searched first: the sooner a link is found, the more can be left out


def linked_sets(rows: DataFrame) -> DataFrame:
    """Search each ``task``: rows with ``asks`` look for similar sets among those with ``held``; ``a, b`` are linked groups.

    Rows of one ``known`` group belong together from the start.
    """

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["asks", "doc_id"], ignore_index=True)
        tree, first = PrefixTree(part), {}
        for i, group in enumerate(part["known"]):
            tree.parent[i] = first.setdefault(group, i)
        for i, (asks, held) in enumerate(zip(part["asks"], part["held"], strict=True)):
            if asks:
                tree.search(i)
            if held:
                tree.insert(i)
        ids = part["known"].to_numpy()
        found = pd.DataFrame({"a": ids, "b": ids[[tree.find(i) for i in range(len(ids))]]})
        return found[found["a"] != found["b"]].drop_duplicates()

    return rows.groupBy("block", "task").applyInPandas(search, "a bigint, b bigint")


def with_tasks(members: DataFrame) -> DataFrame:
    """How to compare the sets of each ``place`` that don't all belong together yet.

    Sets outside the largest ``known`` group ask, in chunks, against all sets, in
    parts. ``copies`` is how often a set is sent.
    """
    groups = members.groupBy("block", "place", "known").count()
    sizes = groups.groupBy("block", "place").agg(F.max(F.struct("count", "known")).alias("top"), F.sum("count").alias("sets"), F.count("*").alias("groups"))
    chunks = F.ceil((F.col("sets") - F.col("top.count")) / PART_SETS).cast("int")
    apart = stored(sizes.where("groups > 1").select("block", "place", F.col("top.known").alias("largest"), F.ceil(F.col("sets") / PART_SETS).cast("int").alias("parts"), chunks.alias("chunks")))
    asking = F.col("known") != F.col("largest")
    return members.join(apart, ["block", "place"]).withColumn("asking", asking).withColumn("copies", F.col("chunks") + F.when(asking, F.col("parts")).otherwise(0))


def places_to_search(sets: DataFrame) -> DataFrame:
    """Where sets of large blocks can still meet similar ones of another ``known`` group.

    Similar sets share one of their rarest shingles, so it is enough to compare
    the sets that hold the same one; shingles that the same sets hold are one
    place. Where that would move more than comparing the whole block, as with few
    sets of very many rare shingles, the block is the place. So it is where few
    sets are outside the largest group: they are compared with all others at once.
    """
    ids = ["block", "doc_id", "known", "n_shingles"]
    whole = stored(with_tasks(sets.select(*ids, F.col("block").alias("place"))))
    large = stored(whole.where("chunks > 1").select("block").distinct())
    if large.isEmpty():
        return whole
    each = stored(sets.join(large, "block", "left_semi").select(*ids, F.explode("prefix").alias("shingle")))
    holders = each.groupBy("block", "shingle").agg(
        F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64(F.lit("y"), "doc_id")).alias("y"),
        F.min("known").alias("low"), F.max("known").alias("high"),
    )
    mixed = stored(holders.where("low <> high").select("block", "shingle", F.xxhash64("x", "y").alias("place")))
    by_shingle = stored(with_tasks(stored(each.join(mixed, ["block", "shingle"]).select(*ids, "place").distinct())))
    moved = F.sum(F.col("n_shingles") * F.col("copies"))
    costs = whole.where("chunks > 1").groupBy("block").agg(moved.alias("whole")).join(by_shingle.groupBy("block").agg(moved.alias("split")), "block", "left")
    split = stored(costs.where(F.coalesce("split", F.lit(0)) <= F.col("whole")).select("block"))
    return stored(by_shingle.join(split, "block", "left_semi").unionByName(whole.join(split, "block", "left_anti")))


def link_blocks(sets: DataFrame) -> DataFrame:
    """``node, component`` for all sets that have a similar one in their block.

    A block of up to ``PART_SETS`` is one task. A larger one is searched part by
    part, each part with the block's first sets, which ties most near copies
    together. Then sets of different groups are compared where they can be similar.
    """
    sizes = sets.groupBy("block").agg(F.ceil(F.count("*") / PART_SETS).cast("int").alias("parts"))
    placed = sets.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    yes, no = F.lit(True), F.lit(False)
    # The first sets of a block by hash; at most LEADERS for each of the parts' slices is enough to tie parts together.
    ranks = placed.where("parts > 1").groupBy("block", "part").agg(F.min(F.struct(F.xxhash64(F.lit("lead"), "doc_id").alias("h"), "doc_id")).alias("lead"))
    lead = ranks.where(F.col("part") < LEADERS).select(F.col("lead.doc_id").alias("doc_id"))
    leaders = placed.join(lead, "doc_id").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("task <> part")
    first = placed.withColumn("task", F.col("part")).unionByName(leaders)
    links = stored(linked_sets(first.withColumns({"asks": yes, "held": yes, "known": F.col("doc_id")})))
    split = stored(placed.where("parts > 1").drop("parts", "part"))
    groups = connected_components(links)
    if split.isEmpty():
        return groups
    known = stored(split.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("known", F.coalesce("component", "doc_id")).drop("component"))
    places = places_to_search(known)
    if places.isEmpty():
        return groups
    one_task = (F.col("parts") == 1) & (F.col("chunks") == 1)

    def tasks(rows: DataFrame, part: Column, chunk: Column, asks: Column, held: Column) -> DataFrame:
        dealt = rows.withColumn("part", part).withColumn("chunk", chunk)
        return dealt.select("doc_id", "place", (F.col("part") * F.col("chunks") + F.col("chunk")).alias("task"), asks.alias("asks"), held.alias("held"))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    held = tasks(places, F.pmod(F.xxhash64("doc_id"), "parts").cast("int"), every("chunks"), one_task & F.col("asking"), yes)
    asks = tasks(places.where(F.col("asking") & ~one_task), every("parts"), F.pmod(F.xxhash64(F.lit("ask"), "doc_id"), "chunks").cast("int"), yes, no)
    dealt = stored(held.unionByName(asks)).join(known.drop("block"), "doc_id").withColumnRenamed("place", "block")
    joined = connected_components(linked_sets(dealt))
    onward = joined.select(F.col("node").alias("component"), F.col("component").alias("last"))
    grown = groups.join(onward, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
    return grown.unionByName(joined.join(groups, "node", "left_anti"))


@result_only
def similar_documents(docs: DataFrame) -> DataFrame:
    """Which documents are linked by similar texts: ``doc_id, n_shingles, component_id``.

    ``doc_id`` must be a whole number. A null, empty or blank text has no
    shingles and is linked with nothing; a text of one to four words is one
    shingle. ``component_id`` is the smallest id that links reach. Rows with
    equal text are linked, however often they occur.
    """
    first, second = EXTRAS
    lowest = stored(_sets(docs, first))
    sets = lowest.drop("shingles")
    same = sets.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first_doc"))
    hopeful = stored(hopeful_sets(lowest, sets, first).join(same.select(F.col("first_doc").alias("doc_id")), "doc_id", "left_semi"))
    whole = stored(_sets(docs, only=id_filter(hopeful)))
    hopeful = stored(hopeful_sets(lowest_hashes(whole, second), sets, second).join(hopeful, "doc_id", "left_semi"))
    whole = whole.join(hopeful, "doc_id").dropDuplicates(["doc_id"])
    ranked = stored(with_prefixes(stored(whole)))
    entries = ranked.select("doc_id", F.explode("prefix").alias("shingle"))
    leads = entries.groupBy("shingle").agg(F.min("doc_id").alias("b"))
    blocks = connected_components(entries.join(leads, "shingle").select(F.col("doc_id").alias("a"), "b"))
    linked = link_blocks(ranked.join(blocks.select(F.col("node").alias("doc_id"), F.col("component").alias("block")), "doc_id"))
    components = linked.select(F.col("node").alias("first_doc"), "component")
    joined = sets.select("doc_id", "n_shingles", "set_hash").join(same, ["set_hash", "n_shingles"], "left").join(components, "first_doc", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "first_doc", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest id of each group of similar documents."""
    kept = similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def ngram_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over all texts."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
