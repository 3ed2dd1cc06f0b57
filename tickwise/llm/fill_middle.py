"""Fill-in-the-middle training texts: documents written as prefix, suffix and middle, and put back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.common import by_bytes, text_array, text_bytes

#: Marks that come before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = 0, 1, 2
FORMS = pa.array(["plain", "psm", "spm"])


def places(borders: np.ndarray, prefix: np.ndarray, middle: np.ndarray, form: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each byte of the texts stands in the outputs.

    ``borders`` of the texts in their batch, the bytes in each ``prefix`` and ``middle``, and the bytes of
    the three ``marks``. Returns a place per byte, the borders of the outputs, and the places of the
    marks in outputs that have them. All bytes of one part move by the same distance, so the
    distances are summed up from their changes at the parts' first bytes.
    """
    p, s, m = marks
    suffix, moved = np.diff(borders) - prefix - middle, form != PLAIN
    ends = np.r_[0, np.cumsum(np.diff(borders) + moved * marks.sum())]
    begin, spm = ends[:-1], form == SPM
    # Of each output: where its prefix, middle and suffix begin.
    at = np.where(spm, begin + s + suffix + p, begin + p), begin + marks.sum() + prefix + suffix, np.where(spm, begin + s, begin + p + prefix + s)
    at = [np.where(moved, x, y) for x, y in zip(at, (begin, begin + prefix, begin + prefix + middle))]
    first = borders[:-1], borders[:-1] + prefix, borders[:-1] + prefix + middle
    shift = np.stack([a - f for a, f in zip(at, first)], 1).ravel()
    changes = np.zeros(borders[-1] + 1, np.int64)
    np.add.at(changes, np.stack(first, 1).ravel(), np.diff(shift, prepend=0))  # parts may be empty
    return np.arange(borders[-1]) + np.cumsum(changes)[:-1], ends, np.stack([at[0] - p, at[2] - s, at[1] - m], 1)[moved]


def _line_ends(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, callable]:
    """Number of lines of each text, and a function that gives the byte after its first k lines."""
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, borders)
    full = np.diff(before)
    n = full + (np.diff(borders) > 0) * (np.r_[data, 10][np.maximum(borders[1:] - 1, 0)] != 10)

    def end(k: np.ndarray) -> np.ndarray:
        after = np.r_[breaks, 0][np.minimum(before[:-1] + k - 1, len(breaks))] + 1
        return np.where(k == 0, borders[:-1], np.where(k <= full, after, borders[1:]))

    return n, end


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Cut every text at two line ends and move the part between them to the end.

    ``docs``: ``doc_id`` and ``text``. Returns a row per input row: ``doc_id``, ``n`` (lines), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``. The form is ``psm`` (mark and prefix, mark and suffix,
    mark and middle), ``spm`` (suffix first, for ``spm_percent`` of the texts), or ``plain``: the text as it is,
    with null sizes. Plain are null and empty texts, which give an empty output, texts that hold
    a mark, and all but ``percent`` of the others. Cuts and forms are drawn from ``seed`` and the doc_id
    alone, so that equal ids are drawn alike; a null id counts as an empty one. No mark may
    begin inside itself or another one.
    """
    sizes = np.array([len(m.encode()) for m in marks])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_bytes(batches, "text"):
            data, borders = text_bytes(b.column("text"))
            h = [b.column(f"h{i}").to_numpy() for i in range(1, 5)]
            n, line_end = _line_ends(data, borders)
            cuts = h[0] % (n + 1), h[1] % (n + 1)
            first, second = line_end(np.minimum(*cuts)), line_end(np.maximum(*cuts))
            marked = np.any([pc.fill_null(pc.match_substring(b.column("text"), m), False).to_numpy(zero_copy_only=False) for m in marks], 0)
            plain = (n == 0) | marked | (h[2] % 100 >= percent)
            form = np.where(plain, PLAIN, np.where(h[3] % 100 < spm_percent, SPM, PSM))
            place, ends, at = places(borders, first - borders[:-1], second - first, form, sizes)
            output = np.empty(ends[-1], np.uint8)
            output[place] = data
            for column, mark in zip(at.T, marks):
                output[column[:, None] + np.arange(len(mark.encode()))] = np.frombuffer(mark.encode(), np.uint8)
            chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
            yield pa.RecordBatch.from_arrays([
                b.column("doc_id"), pa.array(n), FORMS.take(pa.array(form)), pa.array(chars[first] - chars[borders[:-1]], mask=plain),
                pa.array(chars[second] - chars[first], mask=plain), text_array(output, ends),
            ], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)])
    for name, kind in (("n", T.LongType()), ("form", T.StringType()), ("prefix_chars", T.LongType()), ("middle_chars", T.LongType()), ("output", T.StringType())):
        schema.add(name, kind)
    return docs.select("doc_id", "text", *numbers).mapInArrow(run, schema)


def restore_text(outputs: DataFrame, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Add ``text``, rebuilt from ``output`` and ``form`` alone; a null output gives an empty text."""
    sizes = np.array([len(m.encode()) for m in marks])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_bytes(batches, "output"):
            data, ends = text_bytes(b.column("output"))
            form = pc.fill_null(pc.index_in(b.column("form"), FORMS), PLAIN).to_numpy(zero_copy_only=False)
            p, s, m = (pc.fill_null(pc.find_substring(b.column("output"), mark), 0).to_numpy(zero_copy_only=False).astype(np.int64) for mark in marks)
            size, moved = np.diff(ends), form != PLAIN
            prefix = np.where(moved, np.where(form == SPM, m, s) - p - sizes[0], 0)
            middle = np.where(moved, size - m - sizes[2], 0)
            borders = np.r_[0, np.cumsum(size - moved * sizes.sum())]
            place, *_ = places(borders, prefix, middle, form, sizes)
            yield pa.RecordBatch.from_arrays([*b.columns, text_array(data[place], borders)], [*b.schema.names, "text"])

    return outputs.mapInArrow(run, T.StructType([*outputs.schema.fields, T.StructField("text", T.StringType())]))
