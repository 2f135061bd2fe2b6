"""Remove passages that occur more than once, in any documents, by sorting suffixes.

Texts are cut where equal passages are cut alike: of each window of `least` bytes, the run
of 32 bytes with the smallest hash is its anchor. Windows with one anchor form a section.
Sections alike throughout are repeats as they stand. Only where an anchor occurs in
unlike surroundings are the sections' bytes brought together, by anchor; there the
suffixes are sorted and those with `least` bytes in common with a neighbour are repeats.

An anchor with very many such sections would gather them in one task. Their windows are
dealt on instead, 32 at a time, by the bytes that these have in common, and where such
parts are unlike too, windows are counted one by one, all by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamweave.llm.batches import whole_groups
from streamweave.llm.storage import stored
from streamweave.llm.suffixes import common_prefixes, suffix_order
from streamweave.llm.texts import PrefixHash, mix, text_slices

ANCHOR_BYTES = 32
SORTED_SECTIONS = 512
PART_WINDOWS = 32
_SLICE_BYTES = 1 << 18


def _window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` hashes, the position of the smallest, the first of equal ones."""
    place = np.uint64((1 << 31) - 1)
    values = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(values) // width) * width, ~np.uint64(0))
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(hashes) - width + 1
    return (np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & place).astype(np.int64)


def _sections(least: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(0).to_numpy()
            for start, _, data, offsets in text_slices(batch.column(1), _SLICE_BYTES):
                if len(data) < least:
                    continue
                hashes = PrefixHash(data)
                at = np.arange(len(data) - ANCHOR_BYTES + 1)
                grams = hashes.of(at, at + ANCHOR_BYTES)
                anchors = _window_anchors(grams, least - ANCHOR_BYTES + 1)
                begin = np.arange(len(anchors))
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchors)]
                inside = begin + least <= offsets[row + 1]
                begin, row, anchors = begin[inside], row[inside], anchors[inside]
                new = np.ones(len(begin), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
                heads = np.flatnonzero(new)
                if not len(heads):
                    continue
                low, high = begin[heads], begin[np.append(heads[1:], len(begin)) - 1]
                anchor, row = anchors[heads], row[heads]
                whole = mix(hashes.of(low, high + least) + (anchor - low).astype(np.uint64))
                yield pa.RecordBatch.from_arrays([
                    pa.array(marks[start + row]), pa.array(low - offsets[row], pa.int32()), pa.array(high - offsets[row], pa.int32()),
                    pa.array(anchor - low, pa.int32()),
                    pa.array(grams[anchor].view(np.int64)), pa.array(whole.view(np.int64))], ["mark", "low", "high", "shift", "anchor", "whole"])

    return read


def _section_bytes(least: int):
    """The bytes of the listed sections, or for those of crowded anchors the hashes of windows in parts."""

    def parts(hashes: PrefixHash, low: int, high: int, anchor: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
        windows = hashes.of(np.arange(low, high + 1), np.arange(low, high + 1) + least).view(np.int64)
        for part in range((anchor - high) // PART_WINDOWS, (anchor - low) // PART_WINDOWS + 1):
            last, first = anchor - part * PART_WINDOWS, anchor - (part + 1) * PART_WINDOWS + 1
            start, stop = max(low, first), min(high, last)
            shared, whole = hashes.of(np.array([last, start]), np.array([first + least, stop + least]))
            key = mix(np.array([int(shared) + part & (1 << 64) - 1, int(whole) + start - first & (1 << 64) - 1], np.uint64)).view(np.int64)
            yield key[0], key[1], start, windows[start - low : stop + 1 - low]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(2)
            counts = listed.value_lengths().to_numpy()
            flat = listed.flatten()
            low, high, shift, anchor, crowded = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(5))
            ends = np.cumsum(counts)
            marks = batch.column(0).to_numpy()
            for start, stop, data, offsets in text_slices(batch.column(1), _SLICE_BYTES):
                hashes = None
                rows = []
                for i in range(start, stop):
                    base = offsets[i - start]
                    for j in range(ends[i] - counts[i], ends[i]):
                        if not crowded[j]:
                            text = data[base + low[j] : base + high[j] + least].tobytes()
                            rows.append((anchor[j], marks[i], low[j], text, None, None))
                            continue
                        hashes = hashes or PrefixHash(data)
                        rows += [(shared, marks[i], begin - base, None, whole, windows) for shared, whole, begin, windows in
                                 parts(hashes, int(base + low[j]), int(base + high[j]), int(base + low[j] + shift[j]))]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                     ["anchor", "mark", "low", "bytes", "whole", "windows"])

    return read


def _repeated_windows(least: int):
    """(mark, start, stop) of the bytes covered by repeated windows of each section."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", SORTED_SECTIONS):
            texts = table["bytes"].to_pylist()
            sizes = np.array([len(t) for t in texts])
            data = np.frombuffer(b"".join(texts), np.uint8)
            ends = np.cumsum(sizes)
            heads = ends - sizes
            marks = np.zeros(len(data) + 1, np.int64)
            marks[heads] += 1
            marks[ends - least + 1] -= 1
            window = np.cumsum(marks[:-1]) > 0
            order = suffix_order(data, window, least)
            order = order[window[order]]
            same = common_prefixes(data, order, least) >= least
            repeated = np.zeros(len(data), bool)
            repeated[order[:-1][same]] = repeated[order[1:][same]] = True
            at = np.flatnonzero(repeated)
            row = np.searchsorted(ends, at, "right")
            new = np.ones(len(at), bool)
            new[1:] = (row[1:] != row[:-1]) | (np.diff(at) > 1)
            first = np.flatnonzero(new)
            if len(first):
                final = np.append(first[1:], len(at)) - 1
                low = table["low"].to_numpy()[row[first]] - heads[row[first]]
                yield pa.RecordBatch.from_arrays([pa.array(table["mark"].to_numpy()[row[first]]), pa.array(at[first] + low, pa.int32()),
                                                  pa.array(at[final] + low + least, pa.int32())], ["mark", "start", "stop"])

    return read


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(at, 1024) for whole in batches for at in range(0, whole.num_rows, 1024)):
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            raw, kept, removed, at, count = (text.as_py() or "").encode(), [], 0, 0, 0
            merged: list[list[int]] = []
            for span in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            for start, stop in merged:
                kept.append(raw[at:start])
                removed, at, count = removed + stop - start, stop, count + 1
            kept = b"".join([*kept, raw[at:]])
            rows.append((len(raw), removed, count, [{"start": a, "stop": b} for a, b in merged], hashlib.sha256(kept).hexdigest(),
                         kept.decode("utf-8", "ignore")))
        size, removed, count, merged, digest, left = zip(*rows, strict=True)
        spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(count, pa.int64()),
                                          pa.array(merged, spans), pa.array(digest, pa.string()), pa.array(left, pa.string())],
                                         ["id", "n_bytes", "n_removed", "n_spans", "spans", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 400) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, spans, kept_sha256, kept_text) of every document.

    Removed are all bytes covered by a string of `least` bytes that also starts elsewhere,
    in the same or another document; strings don't cross documents. `spans` are the
    removed runs as byte offsets into the UTF-8 text, kept_sha256 is the digest of the
    rest. kept_text is that rest as text, without the bytes of characters that were cut
    apart. Null texts are empty; equal rows are repeats of each other. An empty table gives
    no rows.
    """
    marked = docs.select(F.xxhash64(id_col, text_col).alias("mark"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sections = stored(marked.where(F.octet_length("text") >= least).select("mark", "text").mapInArrow(
        _sections(least), "mark long, low int, high int, shift int, anchor long, whole long"), "sections")

    alike = sections.groupBy("anchor", "whole").agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("mark", "low", "high", "shift")))
    alike = stored(alike.withColumnRenamed("anchor", "a").withColumnRenamed("whole", "w"), "alike")
    unlike = alike.groupBy("a").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest")).where("kinds > 1 and fewest = 1").select(
        F.col("a").alias("b"), (F.col("kinds") > SORTED_SECTIONS).alias("crowded")).checkpoint()
    listed = alike.join(unlike, F.expr("a = b")).groupBy("mark").agg(
        F.collect_list(F.struct("low", "high", "shift", F.col("a").alias("anchor"), "crowded")).alias("sections"))
    pieces = stored(marked.select("mark", "text").join(listed, "mark").select("mark", "text", "sections").mapInArrow(
        _section_bytes(least), "anchor long, mark long, low int, bytes binary, whole long, windows array<long>"), "pieces")

    whole = sections.join(alike.where("n > 1").select("a", "w"), F.expr("anchor = a and whole = w")).select(
        "mark", F.col("low").alias("start"), (F.col("high") + least).alias("stop"))
    partly = pieces.where("bytes is not null").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _repeated_windows(least), "mark long, start int, stop int")

    parts = pieces.where("bytes is null").select("anchor", "whole", "mark", "low", "windows")
    kinds = stored(parts.groupBy(F.col("anchor").alias("a"), F.col("whole").alias("w")).agg(
        F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("mark", "low", "windows"))), "parts")
    equal = parts.join(kinds.where("n > 1").select("a", "w"), F.expr("anchor = a and whole = w")).select(
        "mark", F.col("low").alias("start"), (F.col("low") + F.size("windows") - 1 + least).alias("stop"))
    open_ = kinds.groupBy(F.col("a").alias("b")).agg(F.count("*").alias("kinds"), F.min("n").alias("fewest")).where(
        "kinds > 1 and fewest = 1").select("b").checkpoint()
    windows = stored(kinds.join(open_, F.expr("a = b")).select("mark", "low", F.posexplode("windows").alias("at", "window")), "windows")
    often = windows.groupBy(F.col("window").alias("w")).count().where("count > 1").select("w").checkpoint()
    counted = windows.join(often, F.expr("window = w")).select(
        "mark", (F.col("low") + F.col("at")).alias("start"), (F.col("low") + F.col("at") + least).alias("stop"))
    spans = whole.unionByName(partly).unionByName(equal).unionByName(counted).groupBy("mark").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return marked.join(spans.checkpoint(), "mark", "left").select("id", "text", "spans").mapInArrow(
        _cut, f"id {id_type}, n_bytes long, n_removed long, n_spans long, spans array<struct<start:int,stop:int>>, kept_sha256 string, kept_text string"
    ).withColumnRenamed("id", id_col)
