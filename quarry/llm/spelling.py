"""Group the spelling variants of a corpus's words.

Every word's neighbourhood, all strings one letter away from it, is generated
as hashes only: a word's hash is a sum over its letters, so the hash of an edit
takes a few operations, not a new string. Blocked Bloom filters of the
vocabulary, one for each word length, tell which edits may be words. Only those
are written out and joined with the vocabulary itself, which drops what the
filters let through by mistake.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.tokens import by_bytes

LETTERS = "A-Za-zÀ-ÿ"  # one byte each in Latin-1
MIN_LETTERS = 6
MIN_COUNT = 5
LEADS = 5  # a variant's form occurs so many times as often

LONGEST = 64  # longer words share a filter
PART_BLOCKS = 1 << 22  # blocks of all filters that are broadcast at once, 32 MB
LETTERS_PER_BLOCK = 32  # a filter has 64 bits for so many letters; the longer the words, the more edits it must turn away
LEAST_BLOCKS = 1 << 10
CELLS = 1 << 18  # letters looked at together
KNOWN_WORDS = 1 << 18  # counted in a task before it passes them on

_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = np.uint64(pow(_BASE, -1, 1 << 64))
_VALUES = np.random.default_rng(11).integers(1, 1 << 64, 256, np.uint64)


def word_counts(docs: DataFrame, noise: int = 0) -> DataFrame:
    """How often each word of at least ``MIN_LETTERS`` letters occurs: ``word, n``.

    Words are runs of Latin letters, A-Z in lower case. With ``noise``, about
    one in so many pairs of a document and a word, by checksum, loses a letter:
    planted slips by which the grouping can be judged.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = re.compile(f"[{LETTERS}]{{{MIN_LETTERS},}}"), Counter()

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in by_bytes(batches, 2 << 20):
            texts = pc.ascii_lower(batch.column("text")).to_pylist()
            for start, text in zip(batch.column("start").to_pylist(), texts, strict=True):
                for word, n in Counter(runs.findall(text)).items():
                    if noise and (drawn := zlib.crc32(word.encode(), start)) % noise == 0:
                        at = drawn % len(word)
                        word = word[:at] + word[at + 1:]
                    counts[word] += n
            if len(counts) > KNOWN_WORDS:
                yield flushed()
                counts.clear()
        yield flushed()

    start = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":")))
    rows = docs.select(start.alias("start"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = rows.mapInArrow(counted, "word string, n bigint")
    return parts.where(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.sum("n").alias("n"))


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their places and a matrix of their letters, at most about ``CELLS`` letters."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = lengths[same[0]] if len(same) else 0
        step = max(1, CELLS // max(length, 1))
        for i in range(0, len(same), step):
            part = same[i:i + step]
            text = "".join(words.take(pa.array(part)).to_pylist()).encode("latin-1")
            yield part, np.frombuffer(text, np.uint8).reshape(len(part), length)


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, _BASE, np.uint64)))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def bits(x: np.ndarray) -> np.ndarray:
    """Four of the 64 bits of a hash's block."""
    one, found = np.uint64(1), np.zeros(len(x), np.uint64)
    for shift in (0, 6, 12, 18):
        found |= one << (x >> np.uint64(shift) & np.uint64(63))
    return found


class Shards:
    """Where the filters of all word lengths lie in one run of blocks, cut into parts of equal size."""

    def __init__(self, letters: dict[int, int], part_blocks: int):
        """``letters`` holds the number of letters of all words of each length, up to ``LONGEST``."""
        self.part_blocks = part_blocks
        self.size, self.first = np.zeros(LONGEST + 2, np.uint64), np.zeros(LONGEST + 2, np.uint64)
        total = 0
        for length, n in sorted(letters.items()):
            self.size[length], self.first[length] = max(LEAST_BLOCKS, n // LETTERS_PER_BLOCK), total
            total += int(self.size[length])
        self.parts = max(1, -(-total // part_blocks))

    def blocks(self, x: np.ndarray, length: int) -> np.ndarray:
        """The block of each hash of a word of ``length`` letters."""
        length = min(length, LONGEST)
        return self.first[length] + (x >> np.uint64(24)) % self.size[length]

    def within(self, part: int, x: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash counted from the part's first, and whether it lies in the part."""
        at = self.blocks(x, length).astype(np.int64) - part * self.part_blocks
        return at, (at >= 0) & (at < self.part_blocks)


def filter_part(vocabulary: DataFrame, shards: Shards, part: int) -> np.ndarray:
    """One part of the filters, as blocks of 64 bits."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text in by_length(batch.column("word")):
                x = mixed((_VALUES[text] * powers(text.shape[1])[:-1]).sum(1, dtype=np.uint64))
                at, here = shards.within(part, x, text.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(at[here]), pa.array(bits(x[here]).view(np.int64))], ["block", "bits"])

    found = vocabulary.select("word").mapInArrow(blocks, "block bigint, bits bigint").groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(shards.part_blocks, np.uint64)
    table[found["block"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def likely_edits(text: np.ndarray, letters: np.ndarray, shards: Shards, part: int, table: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Edits of words of one length that the filters take for words: the word's row and the edited word.

    These are the words without one letter, and with one replaced by a later
    one: the other word of a pair makes the rest.
    """
    length = text.shape[1]
    power = powers(length)
    terms = _VALUES[text] * power[:-1]
    upto = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = upto[:, -1:]

    def known(sums: np.ndarray, size: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not shards.size[min(size, LONGEST)]:
            return np.zeros((2, 0), np.int64)
        rows, places = np.nonzero(chosen)
        x = mixed(sums[rows, places])
        (at, here), want = shards.within(part, x, size), bits(x)
        found = here & (table[np.where(here, at, 0)] & want == want)
        return rows[found], places[found]

    repeated = np.zeros(text.shape, bool)  # leaving out either of two equal neighbours gives the same word
    repeated[:, 1:] = text[:, 1:] == text[:, :-1]
    for i, k in zip(*known(upto - terms + (whole - upto) * _UNBASE, length - 1, ~repeated), strict=True):
        word = text[i].tobytes()
        yield i, word[:k] + word[k + 1:]
    for letter in letters:
        for i, k in zip(*known(whole - terms + _VALUES[letter] * power[:-1], length, text < letter), strict=True):
            word = text[i].tobytes()
            yield i, word[:k] + bytes([letter]) + word[k + 1:]


def near_words(vocabulary: DataFrame, part_blocks: int = PART_BLOCKS) -> DataFrame:
    """All pairs of words one letter apart, each once: ``a, a_n, b, b_n`` from a stored table ``word, n``.

    The filters are broadcast in parts of ``part_blocks`` times 8 bytes, however large the vocabulary.
    """
    spark = vocabulary.sparkSession
    length = F.least(F.char_length("word"), F.lit(LONGEST)).alias("length")
    shards = Shards({r["length"]: r["letters"] for r in vocabulary.groupBy(length).agg(F.sum(F.char_length("word")).alias("letters")).collect()}, part_blocks)
    each = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct()
    letters = np.array([ord(r["letter"]) for r in each.collect()], np.uint8)  # at most 90

    def edits_of(part: int) -> DataFrame:
        table = spark.sparkContext.broadcast(filter_part(vocabulary, shards, part))

        def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, text in by_length(batch.column("word")):
                    found = list(likely_edits(text, letters, shards, part, table.value))
                    of = batch.take(pa.array(rows[[i for i, _ in found]] if found else [], pa.int64()))
                    yield pa.RecordBatch.from_arrays([*of.columns, pa.array([b.decode("latin-1") for _, b in found], pa.string())], ["a", "a_n", "b"])

        return vocabulary.select("word", "n").mapInArrow(edits, "a string, a_n bigint, b string")

    pairs = reduce(DataFrame.unionByName, map(edits_of, range(shards.parts)))
    return pairs.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")


def spelling_variants(docs: DataFrame, min_count: int = MIN_COUNT, leads: int = LEADS, noise: int = 0) -> DataFrame:
    """Every word and the one it is a variant of: ``word, form, root, n, n_near, form_n``.

    Words occur at least ``min_count`` times in all texts. ``form`` is the most
    frequent word one letter away (ties: the smallest) if it occurs at least
    ``leads`` times as often (2 at least), else null. ``root`` is where forms lead in the end,
    the word itself if it has none. Null and empty texts have no words, repeated
    rows count each time, and without words there are no rows.
    """
    words = stored(word_counts(docs, noise).where(F.col("n") >= min_count))
    ways = [F.struct(F.col(x).alias("word"), (-F.col(f"{y}_n")).alias("less"), F.col(y).alias("form")) for x, y in ("ab", "ba")]
    both = near_words(words).select(F.inline(F.array(*ways)))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))
    leading = -F.col("best.less") >= leads * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leading, F.col("best.form")).alias("form"), F.when(leading, -F.col("best.less")).alias("form_n"),
    ))
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by ``leads`` with every form, so their logarithm bounds the chain; each round doubles the part followed.
    most = words.agg(F.max("n")).first()[0] or min_count
    for _ in range(int(np.log(most / min_count) / np.log(leads)).bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants over all documents, with slips planted in one of 199 words."""
    return spelling_variants(spark.read.parquet(f"{data_dir}/documents.parquet"), noise=199)
