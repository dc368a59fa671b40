"""Remove passages that documents share, wherever they stand in the text.

A rolling hash over the last bytes decides where chunks end, so the same
passage is cut the same way in every document, whatever precedes it. What is
compared by digest are stretches of neighbouring chunks, each just long enough
to be a passage: single chunks are phrases, and a large corpus has nearly all
of those somewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.tokens import by_bytes

MIN_WORDS = 25
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, np.uint32)
ROLL = 16  # bytes that decide about a cut
NEIGHBOURS = 2  # a chunk ends at the blank whose hash is lowest among so many on either side
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LONG_RUN = 64  # bytes without a blank beyond which characters stand for words


def rolled(text: np.ndarray) -> np.ndarray:
    """A hash of the last ``ROLL`` bytes up to each byte."""
    gear = GEAR[text]
    for step in (1, 2, 4, 8):  # gear[i] sums the last 2 * step bytes, each shifted by its age
        older = gear[:-step] << np.uint32(step)
        gear[step:] += older
    return gear


def inner_starts(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where words are taken to begin in long runs without blanks: at about every fourth character.

    Many scripts set no blanks between words. The bytes before a character
    decide, so a passage has its words in the same places in every text.
    """
    edge = np.append(BLANK[text], True)
    edge[np.append(0, ends)] = True
    breaks = np.flatnonzero(edge)
    found = [np.zeros(0, np.int64)]
    for i in np.flatnonzero(np.diff(breaks) > LONG_RUN).tolist():
        run = text[breaks[i]:breaks[i + 1]]
        at = np.flatnonzero(rolled(run)[:-1] >> np.uint32(14) & np.uint32(3) == 0) + 1
        found.append(breaks[i] + at[(at > ROLL) & (run[at] & 0xC0 != 0x80)])
    return np.concatenate(found)


def chunk_ends(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of texts end in their joined bytes, and how many each text has."""
    gear = rolled(text)
    starts = np.append(0, ends[:-1])
    ending = BLANK[text]
    ending[inner_starts(text, ends) - 1] = True
    blanks = np.flatnonzero(ending)
    of = np.searchsorted(ends, blanks, "right")
    known = blanks - starts[of] >= ROLL  # the hash has seen this text only
    blanks, of = blanks[known], of[known]
    rank, lowest = gear[blanks], np.ones(len(blanks), bool)
    for step in range(1, NEIGHBOURS + 1):
        other = of[step:] != of[:-step]
        lowest[step:] &= other | (rank[step:] <= rank[:-step])  # a word said over and over is a chunk each time
        lowest[:-step] &= other | (rank[:-step] <= rank[step:])
    cuts = blanks[lowest] + 1
    cuts = np.union1d(cuts, ends[ends > starts])
    return cuts, np.diff(np.searchsorted(cuts, ends, "right"), prepend=0)


def stretches(text: np.ndarray, ends: np.ndarray, cuts: np.ndarray, n: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortest runs of chunks with ``min_words`` words: their first and last bytes (exclusive), and how many each text has.

    There is one from every chunk on and one up to every chunk, so together the
    stretches inside a passage reach both its ends.
    """
    blank = BLANK[text]
    begins = ~blank
    begins[1:] &= blank[:-1]
    starts = np.append(0, ends[:-1])
    begins[starts[ends > starts]] = ~blank[starts[ends > starts]]
    begins[inner_starts(text, ends)] = True
    upto = np.searchsorted(np.flatnonzero(begins), cuts)  # words up to the end of each chunk
    before = np.append(0, upto[:-1])
    of = np.repeat(np.arange(len(n)), n)
    chunks = np.arange(len(cuts))
    last = np.searchsorted(upto, before + min_words)
    first = np.searchsorted(before, upto - min_words, "right") - 1
    onward = last < np.cumsum(n)[of]
    back = first >= (np.cumsum(n) - n)[of]
    back[back] = last[first[back]] != chunks[back]  # the others are there already
    first, last = np.append(chunks[onward], first[back]), np.append(last[onward], chunks[back])
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    return np.append(0, cuts)[first], cuts[last], np.bincount(of[first], minlength=len(n))


def joined_texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    text = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data and data.size else np.zeros(0, np.uint8)
    return text, bounds[1:] - bounds[0]


def stretch_digests(docs: DataFrame, min_words: int) -> DataFrame:
    """Every stretch of every text: ``doc_id, at, digest``; texts under ``min_words`` words have none."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 4 << 20):
            text, ends = joined_texts(batch)
            cuts, n = chunk_ends(text, ends)
            begin, end, n = stretches(text, ends, cuts, n, min_words)
            data, digest = memoryview(text), xxhash.xxh3_64_intdigest
            found = np.fromiter((digest(data[a:b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)), np.uint64, len(begin))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "digests"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    chunked = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(digests, f"doc_id {kind}, digests array<bigint>")
    return chunked.select("doc_id", F.posexplode("digests").alias("at", "digest"))


def repeated_stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """Stretches that a document with a smaller id has too: ``doc_id`` and the sorted numbers ``repeats``."""
    found = stretch_digests(docs, min_words)
    owners = found.groupBy("digest").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    # A written table comes to the join by a shuffle of its own, so the rows of a passage that very many texts hold can be split.
    shared = stored(owners.where("owner < last").select("digest", "owner"))
    later = found.join(shared, "digest").where("doc_id > owner")
    return later.groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("repeats"))


def joined_spans(begin: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Spans in order of their begin, those that touch or overlap made one."""
    reach = np.maximum.accumulate(end)
    new = np.flatnonzero(begin[1:] > reach[:-1]) + 1
    return list(zip(begin[np.append(0, new)].tolist(), reach[np.append(new - 1, len(end) - 1)].tolist(), strict=True))


def without_shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document without the passages that earlier documents have.

    Returns ``doc_id, text, n_removed, removed``: what is left of the text, the
    number of characters removed and their places in the original (code points,
    ends exclusive). The document with the smallest id keeps a passage. A null
    or empty text comes back empty; rows with one id are one document's.
    Passages of ``min_words`` words and more count; up to a chunk at either end
    of a passage may stay. Where over 64 bytes follow each other without a blank,
    as in Chinese or Thai, four characters count as a word on average.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 4 << 20):
            out: list[tuple] = []
            for text, repeats in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist(), strict=True):
                data = (text or "").encode()
                if not repeats or not data:
                    out.append((text or "", 0, []))
                    continue
                raw = np.frombuffer(data, np.uint8)
                ends = np.array([len(raw)])
                begin, end, _ = stretches(raw, ends, *chunk_ends(raw, ends), min_words)
                repeats = np.array([r for r in repeats if r < len(begin)], np.int64)
                spans = joined_spans(begin[repeats], end[repeats]) if len(repeats) else []
                bounds = [0, *(x for span in spans for x in span), len(data)]
                left = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)).decode()
                places = [{"start": len(data[:a].decode()), "end": len(data[:b].decode())} for a, b in spans]
                out.append((left, len(text) - len(left), places))
            left, n, places = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(left, pa.string()), pa.array(n, pa.int64()), pa.array(places, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))],
                ["doc_id", "text", "n_removed", "removed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(repeated_stretches(docs, min_words), "doc_id", "left")
    return rows.mapInArrow(cut, f"doc_id {kind}, text string, n_removed bigint, removed array<struct<start:bigint,end:bigint>>")


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones have."""
    return without_shared_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
