"""Remove every byte that belongs to a long string occurring elsewhere in the corpus.

Texts are cut into stretches of neighbouring windows (strings of the sought
length) that have the same anchor: the lowest-hashed short string inside the
window. Equal windows have equal anchors, so only stretches whose anchor occurs
several times can hold repeats, and a corpus mostly ends there. Stretches that
are equal as a whole are repeats without further search.

The others are searched in tasks, all stretches of an anchor together. A task
builds the Burrows-Wheeler transform of its stretches and widens intervals of it
breadth-first, one symbol to the left at a time. Step by step this settles where
neighbouring suffixes have a common prefix of 0, 1, 2, ... bytes. It stops at the
sought length; neighbours that aren't settled by then have that much in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.texts import cut_lineage, groups, mix, text_buffer

LENGTH = 200
ANCHOR = 32
# Window starts that are looked at together.
STEP = 1 << 19
PLACE = np.uint64(0xFFFFFF)
# Strings of one anchor that one search takes. The stretches of a more frequent anchor are cut into windows,
# which are dealt by content to searches of that size.
TOGETHER = 15_000
# Bytes whose transform is built at once, if they aren't all of one anchor.
SEARCHED = 1 << 20


def stretches(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and number of windows of every stretch in the rows' texts, and the anchor's hash."""
    found = []
    for first in range(0, max(len(data) - length + 1, 0), STEP):
        part = np.ascontiguousarray(data[first : first + STEP + length - 1])
        # Hashes of 8, 16 and 32 bytes from each position on.
        hashes = mix(np.ndarray(len(part) - 7, "<u8", part, strides=(1,)))
        size = 8
        while size < ANCHOR:
            hashes = mix(hashes[:-size] + (hashes[size:] << np.uint64(1)))
            size *= 2
        # The place is in the low bits, so the lowest value tells the leftmost lowest hash.
        low = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        width, covered = length - ANCHOR + 1, 1
        while covered * 2 <= width:
            low = np.minimum(low[:-covered], low[covered:])
            covered *= 2
        if covered < width:
            low = np.minimum(low[: covered - width], low[width - covered :])
        place = (low & PLACE).astype(np.int64)
        # A text's last windows end with it; windows into the next text don't count.
        edges = np.concatenate((offsets, offsets - length + 1)) - first
        edges = edges[(edges > 0) & (edges < len(place))]
        cut = np.union1d(np.flatnonzero(place[1:] != place[:-1]) + 1, np.append(edges, 0))
        count = np.diff(np.append(cut, len(place)))
        row = np.searchsorted(offsets, cut + first, "right") - 1
        inside = cut + first + length <= offsets[np.minimum(row + 1, len(offsets) - 1)]
        found.append((cut[inside] + first, count[inside], hashes[place[cut[inside]]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def repeated_windows(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For every string, which of its windows occur more than once in all strings."""
    sizes = np.array([len(x) for x in strings])
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(sizes.sum()) + len(strings), np.int64)
    # 0 stands between the strings, so bytes count from 1.
    inside = np.ones(len(text), bool)
    inside[starts + sizes] = False
    text[inside] = np.frombuffer(b"".join(strings), np.uint8).astype(np.int64) + 1
    rows, rank = _suffixes(text)
    total = len(text)
    # The transform: what stands before each suffix, and which row that longer suffix has.
    longer = rank[rows - 1]
    before = text[rows - 1]
    by_place = np.empty(total, np.int64)
    by_place[longer] = np.arange(total)
    same = before[by_place[1:]] == before[by_place[:-1]]
    following, previous = np.full(total, total), np.full(total, -1)
    following[by_place[:-1][same]] = by_place[1:][same]
    previous[by_place[1:][same]] = by_place[:-1][same]
    # Suffixes that start between two strings come first. They are widened to, as one
    # interval, but not beyond: no window reaches into the next string.
    between = len(strings)
    settled = np.zeros(total + 1, bool)
    settled[: between + 1] = True
    low, high = np.array([0]), np.array([total])
    for common_prefix in range(length):
        if common_prefix == 1:
            low, high = np.append(low, 0), np.append(high, between)
        if not len(low):
            break
        size = high - low
        interval = np.repeat(np.arange(len(low)), size)
        row = np.arange(len(interval)) - np.repeat(np.cumsum(size) - size, size) + low[interval]
        widens = before[row] > 0
        row, interval = row[widens], interval[widens]
        # The first and the last row of each symbol bound the interval that it widens to.
        begin = np.sort(longer[row[previous[row] < low[interval]]])
        end = np.sort(longer[row[following[row] >= high[interval]]]) + 1
        new = ~settled[end]
        settled[end] = True
        low, high = begin[new], end[new]
    common = np.empty(total, bool)
    common[rows] = ~settled[:-1] | ~settled[1:]
    return [common[a : a + n - length + 1] for a, n in zip(starts, sizes, strict=True)]


def _suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and each one's place in it (by doubling sorted prefixes)."""
    padded = np.append(text, np.zeros(7, np.int64))
    key = np.zeros(len(text), np.int64)
    for step in range(7):
        key = (key << 9) | padded[step : step + len(text)]
    step = 7
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        if rank[order[-1]] == len(text) - 1:
            return order, rank
        after = np.zeros(len(text), np.int64)
        after[:-step] = rank[step:] + 1
        key = (rank << 32) | after
        step *= 2


def find_stretches(texts: DataFrame, length: int) -> DataFrame:
    """Every stretch of ``texts`` (id, text): its anchor, a hash of its bytes, and its place."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, last in groups(offsets, 4 << 20):
                own = offsets[first : last + 1] - offsets[first]
                part = data[offsets[first] : offsets[last]]
                start, count, anchor = stretches(part, own, length)
                view = memoryview(np.ascontiguousarray(part))
                content = np.array(
                    [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(
                        start.tolist(), (start + count + length - 1).tolist(), strict=True)], np.uint64,
                )
                row = np.searchsorted(own, start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                        batch.column(0).take(pa.array(row + first)),
                        pa.array(start - own[row], pa.int64()), pa.array(count, pa.int32()),
                    ],
                    names=["anchor", "content", "id", "start", "windows"],
                )

    return texts.mapInArrow(find, "anchor long, content long, id long, start long, windows int")


def _search(length: int):
    """Search the stretches of one bucket, anchor by anchor or several small ones together."""
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("anchor")
        anchors = table.column("anchor").to_numpy()
        size = np.cumsum([len(x.as_buffer()) for x in table.column("bytes")])
        ends = np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors))
        out, first = [], 0
        while first < len(anchors):
            fits = ends[(ends > first) & (size[ends - 1] <= size[first] + SEARCHED)]
            last = int(fits[-1]) if len(fits) else int(ends[ends > first][0])
            same = table.column("bytes").slice(first, last - first).combine_chunks().dictionary_encode()
            place = same.indices.to_numpy()
            strings = same.dictionary.to_pylist()
            # Two copies of a string tell as much as many.
            twice = np.flatnonzero(np.bincount(place, minlength=len(strings)) > 1)
            common = repeated_windows(strings + [strings[i] for i in twice], length)
            runs = [
                np.flatnonzero(np.diff(np.concatenate(([0], flags, [0])))).reshape(-1, 2).tolist()
                for flags in common[: len(strings)]
            ]
            for row, string in enumerate(place.tolist(), first):
                out.extend((row, a, b) for a, b in runs[string])
            first = last
        rows, begin, end = (np.array(x, np.int64) for x in (zip(*out, strict=True) if out else ([], [], [])))
        found = table.take(pa.array(rows))
        shift = found.column("shift").to_numpy()
        return pa.table({
            "anchor": found.column("anchor"), "content": found.column("content"),
            "first": pa.array(begin + shift), "last": pa.array(end + shift),
        })

    return search


def search_parts(contents: DataFrame, together: int) -> DataFrame:
    """Per anchor, the number of searches that its ``contents`` need: one, or one for so many of their windows."""
    windows = F.ceil(F.sum("place.windows") / together)
    return contents.groupBy("anchor").agg(F.when(F.count("*") > together, windows).otherwise(1).cast("int").alias("parts"))


def find_repeats(texts: DataFrame, length: int, together: int = TOGETHER) -> DataFrame:
    """Per id, the spans (from, to) of bytes in windows that occur more than once. They may overlap."""
    found = find_stretches(texts, length)
    frequent = found.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differ")
    ).filter("n > 1").drop("n")
    places = cut_lineage(found.join(frequent.hint("shuffle_hash"), "anchor"))
    contents = places.groupBy("anchor", "content", "differ").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "start", "windows")).alias("place")
    )
    whole = contents.filter("n > 1").select(
        "anchor", "content", F.lit(0).cast("long").alias("first"), F.col("place.windows").cast("long").alias("last")
    )
    unlike = contents.filter("differ")
    wanted = unlike.join(search_parts(unlike, together), "anchor").groupBy(F.col("place.id").alias("id")).agg(
        F.collect_list(F.struct("anchor", "content", "place.start", "place.windows", "parts")).alias("wanted")
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            out = []
            for row, wants in enumerate(batch.column(1)):
                own = data[offsets[row] : offsets[row + 1]].tobytes()
                for want in wants.as_py():
                    start, count, parts = want["start"], want["windows"], want["parts"]
                    key = (want["anchor"], want["content"])
                    if parts == 1:
                        out.append((*key, 0, 0, own[start : start + count + length - 1]))
                        continue
                    for shift in range(count):
                        window = own[start + shift : start + shift + length]
                        out.append((*key, shift, 1 + xxhash.xxh3_64_intdigest(window) % parts, window))
            if out:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)],
                    names=["anchor", "content", "shift", "part", "bytes"],
                )

    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    bucket = F.when(F.col("part") == 0, F.pmod(F.xxhash64("anchor"), F.lit(buckets))).otherwise(
        F.xxhash64("anchor", "part")
    )
    searched = (
        texts.join(wanted.hint("shuffle_hash"), "id").select("text", "wanted")
        .mapInArrow(fetch, "anchor long, content long, shift long, part long, bytes binary")
        .groupBy(bucket.alias("bucket"))
        .applyInArrow(_search(length), "anchor long, content long, first long, last long")
    )
    return (
        places.join(whole.union(searched), ["anchor", "content"])
        .groupBy("id")
        .agg(F.collect_list(F.struct(
            (F.col("start") + F.col("first")).alias("from"),
            (F.col("start") + F.col("last") + length - 1).alias("to"),
        )).alias("spans"))
    )


def remove_repeats(
    documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Whole texts without the bytes of any string of ``length`` bytes that also starts elsewhere.

    Returns one row per input row: the id column (long), ``n_bytes``, ``spans``
    (the removed runs of bytes as start and end) and ``kept`` (the other bytes,
    which may end within a character). All strings are judged on the input, and
    matches don't reach from one text into the next. Null texts count as empty.
    Rows with a null id are judged by nothing and stay whole. Ids are to be
    unique; rows that repeat an id and its text are copies of each other and so
    are removed. Other columns are not read. ``length`` is 64 or more.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    spans = find_repeats(texts.filter("id is not null"), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, last in groups(offsets, 8 << 20):
                rows, kept = [], []
                for row in range(first, last):
                    own = data[offsets[row] : offsets[row + 1]]
                    spans = batch.column(2)[row]
                    if not spans.is_valid:
                        rows.append([])
                        kept.append(own.tobytes())
                        continue
                    change = np.zeros(len(own) + 1, np.int32)
                    for side, step in (("from", 1), ("to", -1)):
                        places = spans.values.field(side).to_numpy()
                        np.add.at(change, np.minimum(places, len(own)), step)
                    gone = np.cumsum(change[:-1]) > 0
                    edge = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
                    rows.append([{"start": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()])
                    kept.append(own[~gone].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(np.diff(offsets[first : last + 1]), pa.int64()),
                        pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        pa.array(kept, pa.binary()),
                    ],
                    names=[id_column, "n_bytes", "spans", "kept"],
                )

    return texts.join(spans.hint("shuffle_hash"), "id", "left").select("id", "text", "spans").mapInArrow(
        cut, f"`{id_column}` long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    )
