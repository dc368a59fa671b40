"""Token ids and token counts of whole texts with a ready-made tokenizer.

Texts are cut at safe boundaries, places where the tokenizer can never join
what stands before with what stands after, and each distinct piece is encoded
once per worker. What is left per text is a table lookup, so a long text costs
no more than many short ones, and memory is bounded by the batch size.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 16 << 20
MAX_KNOWN_PIECES = 1_500_000
PIECES = pa.large_list(pa.large_string())

# A regular text is cut before every space, newline, full stop and comma. Each of
# them follows a character that no token of a byte-level or word-end tokenizer
# joins with it: for white space anything but white space, for the two marks a
# Latin letter or a digit.
CUT = "\x1e"
CUT_BEFORE = (" ", "\n", ".", ",")
IRREGULAR = (
    r"[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][ \n]"
    r"|(?:^|[^A-Za-z0-9\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}])[.,]"
    r"|[\x1c-\x1f]"
)
# Any other text is cut after each run of characters that are not white space,
# unless it holds one of four control characters, white space for Python only.
PIECE = re.compile(r"\s*\S+|\s+")
CONTROLS = re.compile("[\x1c-\x1f]")


def cut_irregular(text: str) -> list[str]:
    return [text] if CONTROLS.search(text) else PIECE.findall(text)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of every piece.

    Results equal ``Tokenizer.encode(text, add_special_tokens=False)``. The
    memory of pieces is emptied when it holds ``MAX_KNOWN_PIECES``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        # Case and white space mean nothing to some tokenizers; fewer pieces differ then.
        self.folds = self.tokenizer.encode(" A\n").ids == self.tokenizer.encode("a").ids
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids: list[np.ndarray] = []

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces in one batch and number them on from the known ones."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        self.index.update(zip(pieces, range(len(self.index), len(self.index) + len(pieces)), strict=True))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(ids) for ids in found]))
        self.ids.append(np.array([i for ids in found for i in ids], np.uint32))

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pieces of the texts in order, and where each text's pieces end."""
        texts = texts.cast(pa.large_string()).fill_null("")
        regular = pc.invert(pc.match_substring_regex(texts, IRREGULAR))
        cut = texts.filter(regular)
        cut = pc.ascii_lower(cut) if self.folds else cut
        for mark in CUT_BEFORE:
            cut = pc.replace_substring(cut, mark, CUT + mark * (not self.folds or not mark.isspace()))
        lists = pc.split_pattern(cut, CUT)
        if len(cut) < len(texts):
            others = [cut_irregular(t) for t in texts.filter(pc.invert(regular)).to_pylist()]
            order = np.argsort(np.argsort(~regular.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
            lists = pa.concat_arrays([lists.cast(PIECES), pa.array(others, PIECES)]).take(pa.array(order))
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.index) > MAX_KNOWN_PIECES:
            self.forget()
        if new := [p for p in distinct if p not in self.index]:
            self.learn(new)
        numbers = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        return numbers[words.indices.to_numpy(zero_copy_only=False)], ends.astype(np.int64)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; null counts as empty."""
        pieces, ends = self.look_up(texts)
        total = np.append(0, np.cumsum(self.starts[pieces + 1] - self.starts[pieces]))
        return np.diff(total[ends], prepend=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's ids end."""
        pieces, ends = self.look_up(texts)
        self.ids = [np.concatenate(self.ids)] if len(self.ids) > 1 else self.ids
        starts = self.starts[pieces]
        total = np.append(0, np.cumsum(self.starts[pieces + 1] - starts))
        at = np.repeat(starts - total[:-1], np.diff(total)) + np.arange(total[-1])
        return (self.ids[0][at] if len(at) else np.zeros(0, np.uint32)), total[ends]


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return PieceEncoder(path)


def by_bytes(batches: Iterator[pa.RecordBatch], limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Regroup batches so that the texts in column ``text`` hold about ``limit`` bytes, one text at least."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + (not held), int(np.searchsorted(ends, before + limit - size, "right")))
            if end > start:
                held.append(batch.slice(start, end - start))
                size += int(ends[end - 1] - before)
            if end < batch.num_rows:
                yield pa.concat_batches(held)
                held, size = [], 0
            start = end
    if held:
        yield pa.concat_batches(held)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Bytes and tokens of every whole text: ``doc_id, n_bytes, n_tokens``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every executor
    can read. No begin, end or padding tokens are added; special strings inside
    a text count as the library counts them. A null text is empty: 0 bytes and
    0 tokens. Rows are never merged, so repeated ids give repeated rows.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            text = batch.column("text")
            n_bytes = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            n_tokens = pa.array(encoder(tokenizer).counts(text), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_bytes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    kept = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(lengths, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")


def token_counts_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Token counts of all documents, and whether each exceeds a context of ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
