"""Removal of long passages that occurred before, byte by byte.

A byte goes if a string of LENGTH bytes that covers it also starts earlier in
the collection. Comparing all suffixes of all texts would move every text
many times over, so three steps bring together what can match:

1. Every window of LENGTH bytes names one GRAM-byte string inside it, the one
   with the smallest hash. Equal windows name equal grams, and few grams are
   named at all. Around each named gram lies the context that holds all
   windows that name it. Contexts that are copies of each other, to the last
   byte, are merged with the first one.
2. Where a gram still has different contexts, these may share some windows.
   The text of one context of each kind is sent to the gram's task.
3. There, a suffix array over these texts is built by two-stage sorting:
   windows with common prefixes of LENGTH bytes end up side by side.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landml.llm.packed_text import BASE, PackedText
from landml.llm.rows import number_rows, text_slices
from landml.llm.suffixes import common_with_previous, suffix_order, words_at
from landml.plans.workspace import new_run_dir, write_table

LENGTH = 100
GRAM = 32
# Windows that may name the same gram start within so many bytes before it.
REACH = LENGTH - GRAM
# Longer texts are read in overlapping parts of this size; a suffix array covers about as much.
PART = 512 << 10
SPREAD = BASE.view(np.int64)
CONTEXT = "gram bigint, context bigint, row bigint, start bigint, size bigint"


def _parts(rows: list[int], texts: list[str | None]) -> Iterator[tuple[int, int, bytes, int, int]]:
    """``(row, offset, bytes, first, last)``: windows that start from ``first`` up to ``last`` in ``bytes`` belong to the part."""
    for row, text in zip(rows, texts, strict=True):
        data = (text or "").encode()
        for at in range(0, max(1, len(data) - LENGTH + 1), PART):
            begin = max(0, at - REACH)
            end = min(len(data), at + PART + LENGTH + REACH)
            yield row, begin, data[begin:end], at - begin, min(at + PART, len(data) - LENGTH + 1) - begin


def named_grams(parts: list[tuple[int, int, bytes, int, int]]) -> tuple[np.ndarray, ...]:
    """``gram, context, row, start, size`` of every named gram: its hash, its context's hash, and where that lies."""
    rows, offsets, data, first, last = zip(*parts, strict=True)
    text = PackedText(list(data))
    n = len(text.data) - GRAM + 1
    if n < REACH + 1:
        return (np.zeros(0, np.int64),) * 5
    at = np.arange(n)
    grams = text.hashes(at, at + GRAM)
    # The smallest hash of each window, the leftmost of equal ones: the low bits hold the place.
    bits = np.uint64(int(n).bit_length())
    least, width = (grams >> bits << bits) | at.astype(np.uint64), 1
    while 2 * width <= REACH + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = REACH + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    of = np.searchsorted(text.end, np.arange(len(least)))
    of = np.minimum(of, len(text.end) - 1)
    inside = np.arange(len(least)) - text.start[of]
    mine = (inside >= np.array(first)[of]) & (inside < np.array(last)[of])
    named = (least[mine] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.r_[True, named[1:] != named[:-1]][: len(named)]
    named, of = named[new], of[mine][new]
    left = np.maximum(named - REACH, text.start[of])
    right = np.minimum(named + LENGTH, text.end[of])
    context = text.hashes(left, right) + (named - left).astype(np.uint64)
    row, start = np.array(rows, np.int64)[of], np.array(offsets, np.int64)[of] + left - text.start[of]
    return grams[named].view(np.int64), context.view(np.int64), row, start, right - left


def merged(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The union of ranges, row by row."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    if not len(row):
        return row, start, end
    # Rows follow each other without overlap once each is moved behind the one before.
    new_row = np.r_[True, row[1:] != row[:-1]]
    shift = (np.cumsum(new_row) - 1) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + shift)
    new = np.r_[True, (start + shift)[1:] > reach[:-1]] | new_row
    first = np.flatnonzero(new)
    return row[first], start[first], (reach - shift)[np.r_[first[1:] - 1, len(row) - 1]]


def _batch(gram, context, row, start, size) -> pa.RecordBatch:
    columns = [pa.array(c, pa.int64()) for c in (gram, context, row, start, size)]
    return pa.record_batch(columns, names=["gram", "context", "row", "start", "size"])


def _covered(row: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    """Removed ranges, told from contexts by a negative size; their grams only spread them over the tasks."""
    row, start, end = merged(row, start, start + size)
    return _batch(row * SPREAD, row, row, start, start - end)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts of ``(row, text)``; copies within a slice are covered at once, so a frequent passage is sent on rarely."""
    for part in text_slices(batches, PART):
        pending = list(_parts(part.column(0).to_pylist(), part.column(1).to_pylist()))
        while pending:
            size, k = 0, 0
            while k < len(pending) and (k == 0 or size + len(pending[k][2]) <= PART):
                size, k = size + len(pending[k][2]), k + 1
            gram, context, row, start, size = named_grams(pending[:k])
            pending = pending[k:]
            order = np.lexsort((start, row, context, gram))
            gram, context, row, start, size = (c[order] for c in (gram, context, row, start, size))
            again = np.r_[False, (gram[1:] == gram[:-1]) & (context[1:] == context[:-1])][: len(gram)]
            yield _batch(*(c[~again] for c in (gram, context, row, start, size)))
            yield _covered(row[again], start[again], size[again])


def _different_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From contexts sorted by gram, context and place: the first of each kind where a gram has several; all others are covered.

    Only the last context kept back goes from one batch to the next. A gram
    at the edge of the task may go on in another, so it counts as having several.
    """
    edge, last, held, several = None, (None, None), None, False
    for batch in batches:
        known = pc.less(batch.column(4), 0)
        yield batch.filter(known)
        gram, context, row, start, size = (c.to_numpy() for c in batch.filter(pc.invert(known)).columns)
        if not len(gram):
            continue
        edge = gram[0] if edge is None else edge
        first = np.r_[(gram[0], context[0]) != last, (gram[1:] != gram[:-1]) | (context[1:] != context[:-1])]
        last = gram[-1], context[-1]
        yield _covered(row[~first], start[~first], size[~first])
        kinds = [c[first] for c in (gram, context, row, start, size)]
        if held:
            kinds = [np.r_[h, c] for h, c in zip(held, kinds, strict=True)]
        same = kinds[0][1:] == kinds[0][:-1]
        shared = np.r_[several, same] | np.r_[same, False] | (kinds[0] == edge)
        yield _batch(*(c[:-1][shared[:-1]] for c in kinds))
        held, several = [c[-1:] for c in kinds], bool(shared[-1])
    if held:
        yield _batch(*held)


def _shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of contexts ``(gram, row, start, data)``, sorted by gram, that also start earlier."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > PART:
            table = pa.Table.from_batches(held).combine_chunks()
            gram = table["gram"].to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))
            if cut:
                yield from _windows(table.slice(0, cut))
            held = table.slice(cut).to_batches()
            size = sum(b.nbytes for b in held)
    if held:
        yield from _windows(pa.Table.from_batches(held))


def _windows(table: pa.Table) -> Iterator[pa.RecordBatch]:
    data = table["data"].to_pylist()
    if not data:
        return
    text = PackedText(data)
    eight = words_at(text.data)
    order = suffix_order(text.data, eight, LENGTH)
    of = np.minimum(np.searchsorted(text.end, order), len(text.end) - 1)
    full = (order >= text.start[of]) & (order + LENGTH <= text.end[of])
    order, of = order[full], of[full]
    same = common_with_previous(order, eight, LENGTH)
    group = np.cumsum(~same)
    row = table["row"].to_numpy()[of]
    start = table["start"].to_numpy()[of] + order - text.start[of]
    by = np.lexsort((start, row, group))
    group, row, start = group[by], row[by], start[by]
    first = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]][: len(group)], np.arange(len(group)), 0))
    later = (row != row[first]) | (start != start[first])
    yield _covered(row[later], start[later], np.full(int(later.sum()), LENGTH))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies the removed ranges to ``(id, text, ranges)``."""
    for part in text_slices(batches, PART):
        out = []
        for text, ranges in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
            data = (text or "").encode()
            pairs = np.array([(r["start"], r["size"]) for r in ranges or ()], np.int64).reshape(-1, 2)
            _, start, end = merged(np.zeros(len(pairs), np.int64), pairs[:, 0], pairs[:, 0] - pairs[:, 1])
            edges = [0, *np.stack([start, end], axis=1).ravel().tolist(), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append((len(data), len(data) - len(kept), len(start), hashlib.sha256(kept).hexdigest(), kept))
        columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), KEPT_TYPES, strict=True)] if out else None
        if columns:
            yield pa.record_batch([part.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


KEPT_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)``, one row per input row.

    Removes every byte that a 100-byte string covers which also starts earlier:
    in a document with a smaller id, or further up in the same one. Strings are
    judged on the input and never cross documents. ``kept`` holds the bytes
    that stay, ``n_spans`` counts the removed runs. Null and empty texts are 0
    bytes long. Rows with null or repeated ids are documents of their own, in
    the order of their texts, so of equal rows the first one keeps its text.
    """
    rows, unique = number_rows(docs, id_col, {text_col: "text"})
    rows = rows.withColumn("text", F.col("text").cast("string"))
    folder = new_run_dir(docs.sparkSession, "repeats")
    contexts = rows.select("row", "text").mapInArrow(_contexts, CONTEXT)
    # Sorted ranges split a gram with very many contexts over several tasks.
    near = contexts.repartitionByRange("gram", "context").sortWithinPartitions("gram", "context", "row", "start")
    found = write_table(near.mapInArrow(_different_contexts, CONTEXT), os.path.join(folder, "contexts"))
    covered = found.where("size < 0").select("row", "start", "size")
    # Both joins below deal the texts by the same key, so Spark moves them once.
    texts = rows.select(F.coalesce("row", F.lit(0)).alias("row"), "text")
    data = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("size").cast("int"))
    open_ = found.where("size > 0").join(texts, "row").select("gram", "row", "start", data.alias("data"))
    shared = open_.repartition("gram").sortWithinPartitions("gram").mapInArrow(_shared_windows, CONTEXT)
    ranges = covered.unionByName(shared.select("row", "start", "size")).groupBy("row")
    cut = texts.join(ranges.agg(F.collect_list(F.struct("start", "size")).alias("ranges")), "row", "left")
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    kept = cut.select("row", "text", "ranges").mapInArrow(_cut, schema)
    if unique:
        return kept
    names = rows.select(F.col("row").alias("doc_id"), "id")
    return kept.join(names, "doc_id").select(F.col("id").alias("doc_id"), *kept.columns[1:])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without strings of 100 bytes that occurred before, as sizes and a checksum."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
