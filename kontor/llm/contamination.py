"""Find passages of benchmark items in documents with a Wu-Manber search over words.

The searched strings are runs of ``window`` words of an item; a shorter item is
one string of its own length. All strings of one length are searched together:
a shift table over blocks of two words tells how far the search may jump, a
bucket of strings with the same last block is tried where it may not, and the
words' bytes are compared before an occurrence counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.llm.texts import (
    ALPHANUMERIC,
    combine,
    cut_lineage,
    field,
    groups,
    map_rows,
    text_buffer,
    words,
)

WINDOW = 13
# Characters of item texts that one scan of the documents searches for.
SCAN_CHARS = 8 << 20
# Words that one search position covers before the next one takes over.
STRETCH = 2048


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from each ``first`` on."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


@dataclass
class Items:
    """The words of all searched items: their text with one byte between two words, places in it, and hashes."""

    ids: list[str | None]
    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    # The first word of every item, and the end.
    rows: np.ndarray


def read_items(items: list[tuple[str | None, str | None]]) -> Items:
    data, offsets = text_buffer(pa.array([text for _, text in items], pa.string()))
    texts, parts, size, count = [], [], 0, 0
    for first, last in groups(offsets):
        own = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        starts, ends, hashes, rows = words(part, own, ALPHANUMERIC)
        plain = ALPHANUMERIC[part]
        # Of what separates two words the first byte stays.
        stays = plain != 0
        stays[ends[ends < len(part)]] = True
        place = np.concatenate(([0], np.cumsum(stays))) + size
        texts.append(plain[stays].tobytes())
        parts.append((place[starts], place[ends], hashes, rows[:-1] + count))
        size, count = size + len(texts[-1]), count + len(hashes)
    starts, ends, hashes, rows = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Items([item for item, _ in items], b"".join(texts), starts, ends, hashes, np.append(rows, count))


class Strings:
    """All searched strings of one length: a shift table, and buckets of strings with the same hash."""

    def __init__(self, items: Items, own: np.ndarray, length: int) -> None:
        """``own``: the numbers of the items whose strings have this length."""
        self.items, self.length, self.block = items, length, min(2, length)
        reach = length - self.block
        first, count = items.rows[own], items.rows[own + 1] - items.rows[own]
        # A block ends some string after ``reach`` words of its item, and lies further from the end before.
        blocks = count - self.block + 1
        shifts = np.maximum(reach - spread(np.zeros_like(first), blocks), 0)
        keys = combine(items.hashes, self.block)[spread(first, blocks)]
        order = np.lexsort((shifts, keys))
        self.keys, lowest = np.unique(keys[order], return_index=True)
        self.shifts = shifts[order][lowest]
        places, item = spread(first, count - length + 1), np.repeat(own, count - length + 1)
        whole = combine(items.hashes, length)[places]
        order = np.argsort(whole, kind="stable")
        self.whole, self.places, self.item = whole[order], places[order], item[order]

    def same(self, low: int, high: int, text: bytes) -> list[str | None]:
        """The ids of the items of those strings in a bucket that are this text."""
        items = self.items
        return [
            items.ids[item] for place, item in zip(self.places[low:high], self.item[low:high], strict=True)
            if items.text[items.starts[place] : items.ends[place + self.length - 1]] == text
        ]

    def occurrences(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Positions at which some string may start. ``rows``: the first word of every row, and the end."""
        blocks = combine(hashes, self.block)
        reach = self.length - self.block
        # Many positions move at once; each covers the string starts of one stretch.
        starts = np.concatenate(
            [np.arange(a, b - self.length + 1, STRETCH) for a, b in zip(rows, rows[1:], strict=False)]
            or [np.zeros(0, np.int64)]
        ).astype(np.int64)
        if not len(starts):
            return starts
        row = np.searchsorted(rows, starts, "right") - 1
        ends = np.minimum(starts + STRETCH, rows[row + 1] - self.length + 1)
        found = []
        while len(starts):
            key = blocks[starts + reach]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            shift = np.where(self.keys[at] == key, self.shifts[at], reach + 1)
            stop = shift == 0
            found.append(starts[stop])
            starts = starts + np.maximum(shift, 1)
            open_ = starts < ends
            starts, ends = starts[open_], ends[open_]
        return np.sort(np.concatenate(found))


def searched_strings(items: list[tuple[str | None, str | None]], window: int) -> list[Strings]:
    """The strings of the items, grouped by length."""
    if not items:
        return []
    found = read_items(items)
    lengths = np.minimum(np.diff(found.rows), window)
    return [Strings(found, np.flatnonzero(lengths == x), int(x)) for x in np.unique(lengths[lengths > 0])]


_tables: dict[tuple[str, int], list[Strings]] = {}


def shared_strings(scan: str, items: Broadcast, window: int) -> list[Strings]:
    """The search tables of this worker process, which its tasks share; it holds those of one scan at a time."""
    if (scan, window) not in _tables:
        _tables.clear()
        _tables[scan, window] = searched_strings(items.value, window)
    return _tables[scan, window]


def plain_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The lower-case bytes of words."""
    if not len(starts):
        return []
    low = int(starts[0])
    text = ALPHANUMERIC[data[low : int(ends[-1])]].tobytes()
    return [text[a - low : b - low] for a, b in zip(starts, ends, strict=True)]


def search(
    data: np.ndarray, offsets: np.ndarray, strings: list[Strings]
) -> tuple[np.ndarray, np.ndarray, dict[int, set[str]]]:
    """First word of every row (and the end), which words are hit, and the ids of occurring items by row."""
    starts, ends, hashes, rows = words(data, offsets, ALPHANUMERIC)
    change = np.zeros(len(hashes) + 1, np.int64)
    found: dict[int, set[str]] = defaultdict(set)
    for group in strings:
        places = group.occurrences(hashes, rows)
        if not len(places):
            continue
        keys = combine_rows(hashes[places[:, None] + np.arange(group.length)])
        low = np.searchsorted(group.whole, keys, "left")
        high = np.searchsorted(group.whole, keys, "right")
        row = np.searchsorted(rows, places, "right") - 1
        for at in np.flatnonzero(high > low):
            span = slice(int(places[at]), int(places[at]) + group.length)
            text = b"\0".join(plain_words(data, starts[span], ends[span]))
            same = group.same(low[at], high[at], text)
            if same:
                change[span.start] += 1
                change[span.stop] -= 1
                found[int(row[at])].update(same)
    return rows, np.cumsum(change[:-1]) > 0, found


def combine_rows(hashes: np.ndarray) -> np.ndarray:
    """The hash that ``combine`` gives for each row's words taken together."""
    count, width = hashes.shape
    out = combine(hashes.ravel(), width)
    return out[np.arange(count) * width]


def item_scans(
    benchmark: DataFrame, item_column: str, text_column: str, limit: int
) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in lists of at most ``limit`` characters (or one item each)."""
    scan: list[tuple[str | None, str | None]] = []
    size = 0
    for item, text in benchmark.select(
        F.col(item_column).cast("string"), F.col(text_column)
    ).toLocalIterator():
        if scan and size + len(text or "") > limit:
            yield scan
            scan, size = [], 0
        scan.append((item, text))
        size += len(text or "")
    yield scan


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    scan_chars: int = SCAN_CHARS,
) -> DataFrame:
    """Benchmark passages in every whole document.

    Returns one row per document row: the id column as it is, ``n_words``,
    ``n_hit`` (words inside an occurring string) and ``item_ids`` (the ids of
    the items found, as text, in text order, each once). Null and empty texts
    have no words; an item without words is never found; an item with a null id
    makes words count as hit but isn't listed. With an empty benchmark nothing
    is hit. Repeated documents stay. Other columns are not read.

    The items go to every task, so one scan of the documents searches for a
    bounded amount of them (``scan_chars``). A larger benchmark takes several
    scans, each of which adds to the hit words of the ones before.
    """
    kind = documents.schema[id_column].dataType
    found = documents.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.lit(None).cast("binary").alias("hit"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    scans = item_scans(benchmark, item_column, item_text_column, scan_chars)
    items = next(scans)
    for more in scans:
        found = cut_lineage(_scan(found, items, window, kind, last=False))
        items = more
    return _scan(found, items, window, kind, last=True).withColumnRenamed("id", id_column)


def is_contaminated() -> F.Column:
    """Whether at least a twentieth of a document's words lie inside benchmark passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def _scan(
    found: DataFrame, items: list[tuple[str | None, str | None]], window: int,
    kind: T.DataType, last: bool,
) -> DataFrame:
    """Search all texts for some items and add them to what earlier scans found."""
    shipped = found.sparkSession.sparkContext.broadcast(items)
    name = uuid4().hex

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        strings = shared_strings(name, shipped, window)
        data, offsets = text_buffer(batch.column(1))
        for first, end in groups(offsets):
            part = batch.slice(first, end - first)
            own = offsets[first : end + 1]
            rows, hit, names = search(data[own[0] : own[-1]], own - own[0], strings)
            flags, lists = [], []
            for row, (before, known) in enumerate(
                zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)
            ):
                flag = hit[rows[row] : rows[row + 1]]
                if before:
                    flag = flag | np.unpackbits(
                        np.frombuffer(before, np.uint8), count=len(flag)
                    ).astype(bool)
                flags.append(flag)
                lists.append(sorted({*(known or ()), *names.get(row, ())} - {None}))
            if last:
                columns = [
                    pa.array(np.diff(rows), pa.int64()),
                    pa.array([int(flag.sum()) for flag in flags], pa.int64()),
                ]
            else:
                columns = [
                    part.column(1),
                    pa.array([np.packbits(flag).tobytes() for flag in flags], pa.binary()),
                ]
            columns = [part.column(0), *columns, pa.array(lists, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=names_out)

    texts = T.ArrayType(T.StringType())
    if last:
        fields = [field("id", kind), field("n_words"), field("n_hit"), field("item_ids", texts)]
    else:
        fields = [field("id", kind), field("text", T.StringType()), field("hit", T.BinaryType()),
                  field("items", texts)]
    names_out = [x.name for x in fields]
    return map_rows(found, ["id", "text", "hit", "items"], scan, fields)
