"""Remove lines that many documents share, keeping one copy, reversibly.

The store has three tables. ``references`` names every long line of every
document, ``counts`` says how many documents hold a line and which is the
last, and ``filters`` holds the shared lines in sharded cuckoo filters. A line
of a document meets the filter of its shard first; only the few that pass are
compared with the exact counts. Documents can be added and taken out again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.cuckoo import CuckooFilter
from quarry.llm.storage import stored
from quarry.llm.words import BLANKS, lines, lower_ascii, with_text

SHARDS = 128
COPIES = 4  # tasks that may share the lines of one shard
KEY = ["key", "check"]  # two independent 64-bit hashes of a line
FILTER, ADD, DROP, TEST = range(4)


def line_key(line: Column) -> Column:
    """What makes two lines the same: no blanks at the ends, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def line_hash(line: Column) -> Column:
    return F.xxhash64(line_key(line))


def line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    """Each document's distinct lines of at least ``min_chars``: ``doc_id, key, check``."""
    long = F.filter(F.transform(lines(F.col("text")), line_key), lambda k: F.length(k) >= min_chars)
    each = docs.select("doc_id", F.explode(F.array_distinct(long)).alias("line"))
    return each.select("doc_id", F.xxhash64("line").alias("key"), F.xxhash64(F.lit("check"), "line").alias("check")).distinct()


def count_references(references: DataFrame) -> DataFrame:
    return references.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))


def through_filters(rows: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Send rows past the filters of their shard, filters first; a task holds one shard's filters at a time."""
    return rows.repartition(SHARDS, "shard", "copy").sortWithinPartitions("shard", "copy", "what").mapInArrow(work, schema)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], int, pa.RecordBatch]]:
    """Slices of a sorted batch that share shard, copy and kind."""
    shard, copy, what = (batch.column(c).to_numpy() for c in ("shard", "copy", "what"))
    edges = np.flatnonzero(np.diff(shard) | np.diff(copy) | np.diff(what)) + 1
    for start, end in zip([0, *edges], [*edges, len(what)], strict=True):
        if end > start:
            yield (int(shard[start]), int(copy[start])), int(what[start]), batch.slice(start, end - start)


def changed_filters(filters: DataFrame | None, gained: DataFrame, lost: DataFrame | None = None) -> DataFrame:
    """The filters after adding and deleting keys: ``shard, table``, several rows for a full shard."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([now[0]] * len(held), pa.int32()), pa.array([f.table.tobytes() for f in held], pa.binary())], ["shard", "table"])

        for batch in batches:
            for place, what, run in _runs(batch):
                if place != now:
                    if held:
                        yield out()
                    now, held = place, []
                if what == FILTER:
                    held += [CuckooFilter(t) for t in run.column("table").to_pylist()]
                    continue
                keys = run.column("key").to_numpy()
                for f in held:
                    keys = f.insert(keys) if what == ADD else f.delete(keys)
                while what == ADD and len(keys):
                    held.append(CuckooFilter())
                    keys = held[-1].insert(keys)
        if held:
            yield out()

    def rows(keys: DataFrame, what: int) -> DataFrame:
        return keys.select(_shard("key"), F.lit(0).alias("copy"), F.lit(what).alias("what"), "key", F.lit(None).cast("binary").alias("table"))

    todo = rows(gained, ADD)
    if lost is not None:
        todo = todo.unionByName(rows(lost, DROP))
    if filters is not None:
        todo = todo.unionByName(filters.select("shard", F.lit(0).alias("copy"), F.lit(FILTER).alias("what"), F.lit(0).cast("bigint").alias("key"), "table"))
    return through_filters(todo, update, "shard int, table binary")


def _shard(key: str) -> Column:
    return F.pmod(F.shiftright(F.col(key), 13), F.lit(SHARDS)).cast("int").alias("shard")


def maybe_shared(references: DataFrame, filters: DataFrame) -> DataFrame:
    """The references whose line is in a filter. A line of very many documents is tested in ``COPIES`` tasks."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            for place, what, run in _runs(batch):
                if place != now:
                    now, held = place, []
                if what == FILTER:
                    held += [CuckooFilter(t) for t in run.column("table").to_pylist()]
                elif held:
                    keys = run.column("key").to_numpy()
                    yield run.filter(pa.array(np.logical_or.reduce([f.may_hold(keys) for f in held]))).select(["doc_id", *KEY])

    tests = references.select(_shard("key"), F.pmod(F.hash("doc_id"), F.lit(COPIES)).alias("copy"), F.lit(TEST).alias("what"), "doc_id", *KEY)
    tables = filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"), F.lit(FILTER).alias("what"), "table")
    kind = references.schema["doc_id"].dataType.simpleString()
    return through_filters(tests.unionByName(tables, allowMissingColumns=True), test, f"doc_id {kind}, key bigint, check bigint")


@dataclass(frozen=True)
class LineStore:
    """Lines of the documents seen so far. Every change gives a new store."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int = 40
    min_docs: int = 5

    @classmethod
    def of(cls, docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> LineStore:
        references = stored(line_references(docs, min_chars))
        counts = stored(count_references(references))
        return cls(references, counts, stored(changed_filters(None, counts.where(F.col("n_docs") >= min_docs))), min_chars, min_docs)

    def shared(self) -> DataFrame:
        return self.counts.where(F.col("n_docs") >= self.min_docs)

    def _with(self, references: DataFrame, counts: DataFrame) -> LineStore:
        new = replace(self, references=stored(references), counts=stored(counts))
        gained, lost = new.shared().join(self.shared(), KEY, "left_anti"), self.shared().join(new.shared(), KEY, "left_anti")
        return replace(new, filters=stored(changed_filters(self.filters, gained, lost)))

    def add(self, docs: DataFrame) -> LineStore:
        """The store with more documents; their ids must be new to it."""
        more = stored(line_references(docs, self.min_chars))
        counts = self.counts.unionByName(count_references(more)).groupBy(*KEY)
        return self._with(self.references.unionByName(more), counts.agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))

    def remove(self, doc_ids: DataFrame) -> LineStore:
        """The store as if the documents in ``doc_ids`` had never been added."""
        gone = doc_ids.select("doc_id").distinct()
        left = self.references.join(gone, "doc_id", "left_anti")
        touched = self.references.join(gone, "doc_id", "left_semi").select(*KEY).distinct()
        recounted = count_references(left.join(touched, KEY, "left_semi"))
        return self._with(left, self.counts.join(touched, KEY, "left_anti").unionByName(recounted))

    def surplus(self) -> DataFrame:
        """Lines to drop from each document: ``doc_id`` and the hashes ``surplus``."""
        hits = maybe_shared(self.references, self.filters).join(self.shared(), KEY)
        return hits.where("doc_id <> last_doc").groupBy("doc_id").agg(F.collect_set("key").alias("surplus"))


def without_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_dropped`` beside a struct ``doc``.

    A line of at least ``min_chars`` characters that ``min_docs`` documents hold
    stays only in the document with the largest id. Null and empty texts are
    one empty line, which stays. ``doc`` has all columns of the input row.
    """
    surplus = LineStore.of(docs, min_chars, min_docs).surplus()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("of_doc"), lines(F.col("text")).alias("parts"))
    joined = rows.join(surplus, F.col("of_doc") == F.col("doc_id"), "left")
    stays = F.filter("parts", lambda line: (F.length(line_key(line)) < min_chars) | ~F.array_contains("surplus", line_hash(line)))
    kept = joined.select("doc", "parts", F.when(F.col("surplus").isNull(), F.col("parts")).otherwise(stays).alias("kept"))
    return kept.select(
        "doc", F.array_join("kept", "\n").alias("text"),
        F.size("parts").cast("long").alias("n_lines"), (F.size("parts") - F.size("kept")).cast("long").alias("n_dropped"),
    )


def documents_without_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with shared lines taken out of their texts; columns and rows as in ``docs``."""
    return without_shared_lines(docs).select(*with_text(docs.columns, F.col("text")))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document, and the digest of what stays."""
    found = without_shared_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
