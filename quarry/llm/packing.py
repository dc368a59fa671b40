"""Pack tokenised documents into as few fixed-length sequences as possible.

The packing is planned on the histogram of piece lengths, which has at most as
many rows as a sequence has tokens, however many documents there are. Large
lengths are rounded up within groups of about equal cardinality; the few sizes
left are combined into configurations that fill a sequence best; the actual
pieces take the places of the rounded ones; small pieces then go, longest
first, where they fit most tightly. Every piece finds its place in the plan by
its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.tokens import by_bytes, encoder

RANK_SLICES = 256
BATCH_BYTES = 2 << 20  # of text encoded at once; ids and their lookups take many times as much memory


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096, narrow: bool = False) -> DataFrame:
    """Token ids of every whole text, cut only where a document exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` holds little-endian
    unsigned 32-bit ids, ``end_id`` closes each document. A null or empty text
    is the end id alone. With ``narrow``, a piece may have ids of 16 bits if they
    all fit: its ``ids`` then take two bytes each instead of four.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, BATCH_BYTES):
            ids, ends = encoder(tokenizer).encode(batch.column("text"))
            ids = np.insert(ids, ends, end_id)
            ids = ids.astype("<u2" if narrow and ids.max(initial=0) < 1 << 16 else "<u4")
            ends = ends + np.arange(1, len(ends) + 1)
            lengths = np.diff(ends, prepend=0)
            n = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(capacity, lengths[doc] - start)
            bounds = np.append(0, np.cumsum(length) * ids.itemsize).astype(np.int32)
            blobs = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), blobs],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    kept = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(pieces, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def fullest(sizes: list[int], counts: list[int], capacity: int) -> dict[int, int]:
    """How many of each size fill ``capacity`` best, the first size at least once."""
    steps = [(0, 1 << sizes[0])]
    for i, size in enumerate(sizes):
        for _ in range(min(counts[i] - (i == 0), capacity // size)):
            sums = steps[-1][1]
            steps.append((i, (sums | sums << size) & ((1 << capacity + 1) - 1)))
    total, chosen = steps[-1][1].bit_length() - 1, {0: 1}
    for (i, _), (_, before) in zip(steps[:0:-1], steps[-2::-1], strict=True):
        if not before >> total & 1:
            chosen[i] = chosen.get(i, 0) + 1
            total -= sizes[i]
    return chosen


class Plan:
    """Places for runs of pieces of one length in runs of equally filled sequences."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.used = 0  # sequences so far
        self.free: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs (first sequence, count)
        self.rooms = 0  # bit f is set if a sequence has f free tokens
        self.places: list[tuple[int, int, int, int, int]] = []  # length, first rank, pieces a sequence, first sequence, offset

    def add_run(self, free: int, first: int, count: int) -> None:
        if free and count:
            self.free.setdefault(free, []).append((first, count))
            self.rooms |= 1 << free

    def take_run(self, length: int) -> tuple[int, int, int] | None:
        """The run with the least room that still fits ``length``."""
        if not (fits := self.rooms >> length):
            return None
        free = length + (fits & -fits).bit_length() - 1
        run = self.free[free].pop()
        if not self.free[free]:
            self.rooms ^= 1 << free
        return free, *run

    def combine_large(self, counts: dict[int, int], groups: int) -> None:
        """Fill sequences by configurations of lengths rounded up within groups."""
        per_group = sum(counts.values()) / groups
        sizes: list[int] = []
        queues: list[list[list[int]]] = []  # of each group: [length, next rank, pieces left], longest first
        held = np.inf
        for length in sorted(counts, reverse=True):
            if held >= per_group:
                sizes.append(length)
                queues.append([])
                held = 0
            queues[-1].append([length, 0, counts[length]])
            held += counts[length]
        left = [sum(x[2] for x in q) for q in queues]
        while live := [g for g, n in enumerate(left) if n]:
            chosen = fullest([sizes[g] for g in live], [left[g] for g in live], self.capacity)
            times = min(left[live[i]] // k for i, k in chosen.items())
            runs = [(self.used, times, 0)]  # first sequence, count, filled tokens
            self.used += times
            for i, k in chosen.items():
                left[live[i]] -= k * times
                for _ in range(k):
                    runs = [new for run in runs for new in self.substitute(queues[live[i]], *run)]
            for first, count, filled in runs:
                self.add_run(self.capacity - filled, first, count)

    def substitute(self, queue: list[list[int]], first: int, count: int, filled: int) -> Iterator[tuple[int, int, int]]:
        """Give each sequence of a run the group's next actual piece."""
        while count:
            length, rank, left = queue[0]
            n = min(count, left)
            self.places.append((length, rank, 1, first, filled))
            yield first, n, filled + length
            first, count = first + n, count - n
            queue[0][1:] = rank + n, left - n
            if left == n:
                queue.pop(0)

    def fit_small(self, counts: dict[int, int]) -> None:
        """Best fit, longest first; equal pieces are placed run by run."""
        for length in sorted(counts, reverse=True):
            rank, left = 0, counts[length]
            while left:
                if not (run := self.take_run(length)):
                    n = -(-left // (self.capacity // length))
                    self.add_run(self.capacity, self.used, n)
                    self.used += n
                    continue
                free, first, count = run
                each = min(free // length, left)
                n = min(count, left // each)
                self.places.append((length, rank, each, first, self.capacity - free))
                self.add_run(free - each * length, first, n)
                self.add_run(free, first + n, count - n)
                rank, left = rank + n * each, left - n * each


def plan_sequences(counts: dict[int, int], capacity: int = 4096, large: float = 0.125, groups: int = 64) -> np.ndarray:
    """Where the pieces of each length go: rows of (length, first rank, pieces a sequence, first sequence, offset).

    ``counts`` holds the number of pieces by length, 1 to ``capacity``. Lengths
    over the share ``large`` of the capacity are combined first. Rows come
    sorted by length and rank.
    """
    plan = Plan(capacity)
    plan.combine_large({k: n for k, n in counts.items() if k > capacity * large}, groups)
    plan.fit_small({k: n for k, n in counts.items() if k <= capacity * large})
    return np.array(sorted(plan.places), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = 4096, key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` and a unique ``key``.

    Pieces fill each sequence from offset 0 without gaps and never exceed
    ``capacity``; lengths must lie between 1 and ``capacity``. The input is read
    several times, so pass a stored table. Ranks come from slices of each
    length by a hash of the ids, so a length that a third of all pieces share
    is spread over many tasks. No pieces give no rows.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = plan_sequences(counts, capacity)
    keys = plan[:, 0] << 48 | plan[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(keys, length.to_numpy() << 48 | rank.to_numpy(), "right") - 1
        _, first_rank, each, first, offset = plan[row].T
        nth = rank.to_numpy() - first_rank
        return pd.DataFrame({"sequence_id": first + nth // each, "offset": offset + nth % each * length.to_numpy()})

    sliced = pieces.withColumn("rank_slice", F.pmod(F.xxhash64(*key), F.lit(RANK_SLICES)))
    before = Window.partitionBy("length").orderBy("rank_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy("length", "rank_slice").count()
    starts = sizes.select("length", "rank_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("slice_start"))
    within = Window.partitionBy("length", "rank_slice").orderBy(*key)
    ranked = sliced.withColumn("slice_rank", F.row_number().over(within)).join(starts, ["length", "rank_slice"])
    placed = ranked.withColumn("place", place("length", F.col("slice_start") + F.col("slice_rank") - 1))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def numbered_pieces(docs: DataFrame, tokenizer: str, capacity: int, *columns: str | Column, narrow: bool = False) -> DataFrame:
    """A stored table of token pieces with a number of their own, so that repeated ids stay apart."""
    return stored(token_pieces(docs, tokenizer, capacity=capacity, narrow=narrow).select(*columns, "length", F.monotonically_increasing_id().alias("piece_id")))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Where every piece of every document stands: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned
    32-bit numbers, so a reader who encodes a text again can prove it whole.
    Repeated ids are documents of their own.
    """
    pieces = numbered_pieces(docs, tokenizer, capacity, "doc_id", "piece", "start", F.crc32("ids").alias("ids_crc32"))
    packed = pack_pieces(pieces, capacity, ("piece_id",))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def training_sequences(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, length, doc_ids, ids``.

    ``ids`` holds little-endian unsigned 32-bit ids, ``doc_ids`` the documents in
    the order in which their pieces stand there. A document that occurs twice in
    ``docs`` is packed twice.
    """
    pieces = numbered_pieces(docs, tokenizer, capacity, "doc_id", "ids", narrow=True)  # the ids are moved twice
    places = pack_pieces(pieces.select("piece_id", "doc_id", "length"), capacity, ("piece_id",))
    rows = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids", F.col("length").alias("n"))))  # at most a sequence's tokens
    joined = places.join(pieces.select("piece_id", "ids"), "piece_id").groupBy("sequence_id").agg(F.sum("length").alias("length"), rows.alias("rows"))

    def wide(row: Column) -> Column:
        digits = F.hex(row["ids"])
        return F.when(F.octet_length(row["ids"]) == 2 * row["n"], F.regexp_replace(digits, "(.{4})", "$10000")).otherwise(digits)

    ids = F.unhex(F.array_join(F.transform("rows", wide), ""))
    return joined.select("sequence_id", "length", F.col("rows.doc_id").alias("doc_ids"), ids.alias("ids"))


def packed_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
