"""Turn documents into fill-in-the-middle examples.

A text is cut into prefix, middle and suffix, and the middle moves to the end
behind markers, so that a model learns to fill gaps. Cuts fall between lines or
between characters. They are found in the bytes of whole batches; an index of
the multibyte characters alone converts between bytes and code points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.positions import WideCharacters
from quarry.llm.quality import bound
from quarry.llm.substring_dedup import joined_texts
from quarry.llm.tokens import by_bytes

MARKERS = "<[PSM]>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
BATCH_BYTES = 4 << 20


def line_cuts(text: np.ndarray, ends: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines of each text, and the bytes where its middle starts and ends."""
    starts = np.append(0, ends[:-1])
    line_ends = np.union1d(np.flatnonzero(text == ord("\n")) + 1, ends[ends > starts])
    first = np.searchsorted(line_ends, starts, "right")
    n = np.searchsorted(line_ends, ends, "right") - first
    lines_before = np.sort(draws % (n + 1), axis=0)
    return n, np.where(lines_before > 0, np.append(line_ends, 0)[first + lines_before - 1], starts)


def character_cuts(ends: np.ndarray, draws: np.ndarray, wide: WideCharacters) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each text, and the bytes where its middle starts and ends."""
    starts = wide.to_chars(np.append(0, ends[:-1]))
    n = wide.to_chars(ends) - starts
    return n, wide.to_bytes(starts + np.sort(draws % (n + 1), axis=0))


def infilled(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, unit: str = "line") -> DataFrame:
    """Fill-in-the-middle examples: ``doc_id, n, form, prefix_chars, middle_chars, text``.

    ``n`` counts the text's units, lines with their newline or code points
    (``unit`` is ``line`` or ``character``). Both cuts are drawn from a hash of
    ``seed`` and ``doc_id``, so reruns agree and rows with one id are cut by the
    same draws. ``rate`` percent of the texts change, ``suffix_first`` percent of
    these to suffix, prefix, middle (``spm``), the others to prefix, suffix,
    middle (``psm``). Empty and null texts and those that hold a marker stay as
    they are: ``form`` is ``plain`` and the lengths are null. A null id draws as
    an empty one.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, BATCH_BYTES):
            text, ends = joined_texts(batch)
            starts, wide = np.append(0, ends[:-1]), WideCharacters(text)
            draws = np.frombuffer(b"".join(batch.column("draws").to_pylist()), ">u4").reshape(-1, 8).T.astype(np.int64)
            n, cuts = line_cuts(text, ends, draws[:2]) if unit == "line" else character_cuts(ends, draws[:2], wide)
            marked = pc.match_substring_regex(batch.column("text"), MARKERS).to_numpy(zero_copy_only=False)
            plain = marked | (ends == starts) | (draws[2] % 100 >= rate)
            form = np.where(plain, PLAIN, np.where(draws[3] % 100 < suffix_first, SUFFIX_FIRST, PREFIX_FIRST))
            chars = np.diff(wide.to_chars(np.stack([starts, *cuts])), axis=0)
            data, parts = memoryview(text), []
            for how, a, b, c, d in zip(form.tolist(), starts.tolist(), *cuts.tolist(), ends.tolist(), strict=True):
                if how == PLAIN:
                    parts.append(data[a:d])
                elif how == PREFIX_FIRST:
                    parts += b"<P>", data[a:b], b"<S>", data[c:d], b"<M>", data[b:c]
                else:
                    parts += b"<S>", data[c:d], b"<P>", data[a:b], b"<M>", data[b:c]
            sizes = ends - starts + np.where(plain, 0, 9)
            bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
            made = pa.Array.from_buffers(pa.string(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(b"".join(parts))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(form), pa.array(chars[0], mask=plain), pa.array(chars[1], mask=plain), made],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"],
            )

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.unhex(drawn).alias("draws"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(examples, f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, text string")


def restored(text: Column, form: Column) -> Column:
    """The original text of an example."""

    def in_order(parts: Column) -> Column:
        return F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))

    return F.when(form == PLAIN, text).otherwise(bound(F.split(text, MARKERS), in_order))


def infilling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut between lines, with digests of each example and of the text rebuilt from it."""
    made = infilled(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
