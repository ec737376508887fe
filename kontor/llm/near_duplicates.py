"""Join documents whose sets of word runs (shingles) are similar, exactly.

Two sets with a Jaccard similarity of 3/4 or more share at least 3/4 of the
larger one. Hence, under any common order of all shingles, they share one
already among the first quarter of each. This is used twice:

1. Every document sends its lowest-hashed shingles, and stays only if enough of
   them occur elsewhere. Most documents of a corpus end here.
2. For the documents left, shingles are ordered from rare to frequent. Documents
   with one of their rarest shingles in common are candidates for each other.

Connected candidates meet in one task, where a T-occurrence search over inverted
lists finds the links (DivideSkip: short lists are merged, long ones are only
probed for what the merge has found). Large groups are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.components import connected_components
from kontor.llm.texts import WHITESPACE, combine, cut_lineage, groups, mix, text_buffer, words

WIDTH = 5
# Similarity of 75 in 100.
PART, WHOLE = 75, 100
# Shingles that a task sorts at a time, and that one search task holds.
HELD = 4_000_000
# Documents that share a shingle within one such lot, before it counts as frequent everywhere.
FREQUENT = 256
MANY = np.iinfo(np.int32).max


def required(size: np.ndarray | int) -> np.ndarray | int:
    """Shingles that a set of this size has in common with any similar one, at least."""
    return -(-PART * size // WHOLE)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every row. A short text is one shingle; an empty one has none."""
    _, _, hashes, rows = words(data, offsets, WHITESPACE)
    runs = combine(hashes, WIDTH)
    for first, end in zip(rows[:-1], rows[1:], strict=True):
        if end - first >= WIDTH:
            yield np.unique(runs[first : end - WIDTH + 1])
        elif end > first:
            short = hashes[first:end]
            yield mix(combine(short, len(short)) + np.uint64(len(short)))
        else:
            yield np.zeros(0, np.uint64)


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Ids and shingle sets of a batch of (id, text)."""
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    data, offsets = text_buffer(batch.column(1))
    for first, last in groups(offsets):
        own = offsets[first : last + 1]
        yield from zip(
            ids[first:last], shingle_sets(data[own[0] : own[-1]], own - own[0]), strict=True
        )


_DEALT = "bucket int, hashes binary, ids binary"


def _deal(ids: np.ndarray, hashes: np.ndarray, buckets: int, frequent: int) -> Iterator[pa.RecordBatch]:
    """Send shingles to the bucket that counts them.

    A shingle that more than ``frequent`` documents at hand share is frequent for
    certain. Its bucket gets a notice without ids, and its documents go to any
    bucket (below 0), as nothing is left to count. So no bucket gets a share of
    the whole corpus for one shingle.
    """
    order = np.argsort(hashes, kind="stable")
    ids, hashes = ids[order], hashes[order]
    start = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else order
    count = np.diff(np.append(start, len(hashes)))
    known = np.repeat(count > frequent, count)
    notices = hashes[start[count > frequent]]
    bucket = (hashes >> np.uint64(20)) % np.uint64(buckets)
    lane = -1 - (ids.astype(np.int64) % buckets)
    for numbers, values, owners in (
        (bucket[~known].astype(np.int64), hashes[~known], ids[~known]),
        (lane[known], hashes[known], ids[known]),
        (((notices >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64), notices, None),
    ):
        order = np.argsort(numbers, kind="stable")
        numbers, values = numbers[order], values[order]
        owners = owners[order] if owners is not None else None
        cut = np.flatnonzero(np.concatenate(([True], numbers[1:] != numbers[:-1]))) if len(numbers) else order
        ends = np.append(cut[1:], len(numbers))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(numbers[cut], pa.int32()),
                pa.array([values[a:b].tobytes() for a, b in zip(cut, ends, strict=False)], pa.binary()),
                pa.array(
                    [owners[a:b].tobytes() if owners is not None else b"" for a, b in zip(cut, ends, strict=False)],
                    pa.binary(),
                ),
            ],
            names=["bucket", "hashes", "ids"],
        )


def _counted(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, shingles and numbers of documents for one bucket's shingles that occur in several documents."""
    hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("hashes")]
    ids = [np.frombuffer(x.as_buffer(), np.int64) for x in table.column("ids")]
    notices = [h for h, i in zip(hashes, ids, strict=True) if not len(i)]
    own = [(h, i) for h, i in zip(hashes, ids, strict=True) if len(i)]
    if not own:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32)
    hashes, ids = np.concatenate([h for h, _ in own]), np.concatenate([i for _, i in own])
    if table.column("bucket")[0].as_py() < 0:
        return ids, hashes, np.full(len(ids), MANY, np.int32)
    _, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    count = count[place].astype(np.int32)
    if notices:
        count[np.isin(hashes, np.concatenate(notices))] = MANY
    several = count > 1
    return ids[several], hashes[several], count[several]


def summarize(texts: DataFrame, buckets: int) -> DataFrame:
    """Per id: the size and a digest of the shingle set, and how many of its lowest shingles occur elsewhere."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, held = [], [], 0
        for batch in batches:
            for one, found in _sets(batch):
                size = len(found)
                # One shingle more than a similar set can lack, and some more for a sharper test.
                low = found[: size - required(size) + 1 + size // 12]
                ids.append(np.full(len(low), one, np.int64))
                hashes.append(low)
                held += len(low)
                if held > HELD:
                    yield from _deal(np.concatenate(ids), np.concatenate(hashes), buckets, 1)
                    ids, hashes, held = [], [], 0
        if ids:
            yield from _deal(np.concatenate(ids), np.concatenate(hashes), buckets, 1)

    def count(table: pa.Table) -> pa.Table:
        # One row for each lane of documents, not for each document.
        ids, times = np.unique(_counted(table)[0], return_counts=True)
        lanes = ids % buckets
        order = np.argsort(lanes, kind="stable")
        cut = np.flatnonzero(np.diff(np.concatenate(([-1], lanes[order])))) if len(ids) else order
        packed = lambda x: pa.array([x[order][a:b].tobytes() for a, b in zip(cut, np.append(cut[1:], len(ids)), strict=False)], pa.binary())
        return pa.table({"lane": pa.array(lanes[order][cut], pa.int64()), "ids": packed(ids), "times": packed(times)})

    def total(table: pa.Table) -> pa.Table:
        joined = lambda name: np.frombuffer(b"".join(x.as_py() for x in table.column(name)), np.int64)
        ids, place = np.unique(joined("ids"), return_inverse=True)
        times = np.bincount(place, joined("times"), len(ids)).astype(np.int64)
        return pa.table({"id": pa.array(ids), "elsewhere": pa.array(times)})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, len(s), mix(s).sum(), mix(s + np.uint64(1)).sum()) for i, s in _sets(batch)]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 *[pa.array(np.array(x, np.uint64).view(np.int64)) for x in columns[2:]]],
                names=["id", "size", "digest1", "digest2"],
            )

    elsewhere = (
        texts.mapInArrow(send, _DEALT).groupBy("bucket")
        .applyInArrow(count, "lane long, ids binary, times binary")
        .groupBy("lane").applyInArrow(total, "id long, elsewhere long")
    )
    sizes = texts.mapInArrow(measure, "id long, size long, digest1 long, digest2 long")
    return sizes.join(elsewhere, "id", "left")


def may_have_partner() -> F.Column:
    """Whether enough of a document's lowest shingles occur elsewhere for a similar one to exist."""
    least = F.ceil(F.col("size") * PART / WHOLE)
    return (F.col("size") > 0) & (F.coalesce("elsewhere", F.lit(0)) >= 1 + F.floor(least / 12))


def candidates(sets: DataFrame, buckets: int) -> DataFrame:
    """Links between documents that have one of their rarest shingles in common with the lowest such id."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, held = [], [], 0
        for batch in batches:
            for one, found in zip(batch.column("id").to_pylist(), batch.column("hashes"), strict=True):
                found = np.frombuffer(found.as_buffer(), np.uint64)
                ids.append(np.full(len(found), one, np.int64))
                hashes.append(found)
                held += len(found)
                if held > HELD:
                    yield from _deal(np.concatenate(ids), np.concatenate(hashes), buckets, FREQUENT)
                    ids, hashes, held = [], [], 0
        if ids:
            yield from _deal(np.concatenate(ids), np.concatenate(hashes), buckets, FREQUENT)

    def count(table: pa.Table) -> pa.Table:
        ids, hashes, times = _counted(table)
        # A row for each lane of documents, not for each document: it holds all that this bucket knows.
        lanes = ids % buckets
        order = np.argsort(lanes, kind="stable")
        cut = np.flatnonzero(np.diff(np.concatenate(([-1], lanes[order])))) if len(ids) else order
        packed = lambda x: pa.array([part.tobytes() for part in np.split(x[order], cut[1:])] if len(ids) else [], pa.binary())
        return pa.table({
            "lane": pa.array(lanes[order][cut], pa.int64()),
            "ids": packed(ids), "hashes": packed(hashes), "times": packed(times),
        })

    def rarest(found: pa.Table, sizes: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(
            b"".join(x.as_py() for x in found.column(name)), kind
        )
        ids, hashes, times = joined("ids", np.int64), joined("hashes", np.uint64), joined("times", np.int32)
        order = np.lexsort((hashes, times, ids))
        ids, hashes = ids[order], hashes[order]
        own, first, shared = np.unique(ids, return_index=True, return_counts=True)
        known, size = sizes.column("id").to_numpy(), sizes.column("size").to_numpy()
        by_id = np.argsort(known)
        size = size[by_id][np.searchsorted(known[by_id], own)]
        # Shingles of one document alone come first in the order and take up places.
        places = size - required(size) + 1 - (size - shared)
        keep = np.arange(len(ids)) - np.repeat(first, shared) < np.repeat(places, shared)
        return pa.table({"id": pa.array(ids[keep]), "hash": pa.array(hashes[keep].view(np.int64))})

    lane = F.pmod("id", F.lit(buckets)).cast("long").alias("lane")
    shared = (
        sets.select("id", "hashes").mapInArrow(send, _DEALT).groupBy("bucket")
        .applyInArrow(count, "lane long, ids binary, hashes binary, times binary")
    )
    keys = cut_lineage(
        shared.groupBy("lane").cogroup(sets.select(lane, "id", "size").groupBy("lane"))
        .applyInArrow(rarest, "id long, hash long")
    )
    lowest = keys.groupBy("hash").agg(F.min("id").alias("low"), F.count("*").alias("n")).filter("n > 1")
    return keys.join(lowest, "hash").filter("id <> low").select("id", "low").distinct()


class Index:
    """Inverted lists over the shingle sets of some documents."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sets = sets
        self.sizes = np.array([len(x) for x in sets])
        hashes = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(hashes, kind="stable")
        self.owners = owners[order]
        self.hashes, start = np.unique(hashes[order], return_index=True)
        self.bounds = np.append(start, len(hashes))

    def similar(self, query: np.ndarray) -> np.ndarray:
        """Documents similar to a set, by DivideSkip."""
        least = int(required(len(query)))
        at = np.searchsorted(self.hashes, query)
        at = at[at < len(self.hashes)]
        at = at[np.isin(self.hashes[at], query)]
        lengths = self.bounds[at + 1] - self.bounds[at]
        order = np.argsort(lengths, kind="stable")
        at, lengths = at[order], lengths[order]
        if len(at) < least:
            return np.zeros(0, np.int64)
        # The longer the longest list, the fewer lists are worth setting aside.
        long = min(int(least / (0.01 * np.log2(lengths[-1] + 1) + 1)), least - 1)
        short = at[: len(at) - long]
        merged = np.concatenate([self.owners[self.bounds[i] : self.bounds[i + 1]] for i in short])
        found, count = np.unique(merged, return_counts=True)
        enough = count >= least - long
        found, count = found[enough], count[enough]
        for left, i in zip(range(long, 0, -1), at[len(at) - long :], strict=True):
            able = count + left >= least
            found, count = found[able], count[able]
            if not len(found):
                break
            owners = self.owners[self.bounds[i] : self.bounds[i + 1]]
            place = np.minimum(np.searchsorted(owners, found), len(owners) - 1)
            count = count + (owners[place] == found)
        union = len(query) + self.sizes[found] - count
        return found[WHOLE * count >= PART * union]


def link(index: Index, together: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all documents that similarity connects, without listing every pair.

    ``together`` numbers the groups within which links may exist. A document that
    an earlier one has found needs no search of its own while its group ends up
    connected; otherwise all but the largest connected part are searched.
    """
    root = np.arange(len(index.sets))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links, searched, found = [], np.zeros(len(root), bool), np.zeros(len(root), bool)

    def search(x: int) -> None:
        searched[x] = True
        for y in index.similar(index.sets[x]):
            found[y] = True
            a, b = top(x), top(int(y))
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((x, int(y)))

    for x in range(len(root)):
        if not found[x]:
            search(x)
    tops = np.array([top(x) for x in range(len(root))], np.int64)
    order = np.argsort(together, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(together[order])) + 1) if len(order) else []:
        parts, size = np.unique(tops[members], return_counts=True)
        if len(parts) > 1:
            for x in members[tops[members] != parts[np.argmax(size)]]:
                if not searched[x]:
                    search(int(x))
    return links


_LINKS = "a long, b long"


def _search(table: pa.Table) -> pa.Table:
    """Links within one task's documents; with queries among them, links of the queries only."""
    ids = table.column("id").to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("hashes")]
    asks = table.column("asks").to_numpy()
    if asks.any():
        held = np.flatnonzero(~asks)
        index = Index([sets[i] for i in held]) if len(held) else None
        pairs = [(i, held[j]) for i in np.flatnonzero(asks) if index for j in _first_of_each(index.similar(sets[i]), table, held)]
    else:
        pairs = link(Index(sets), table.column("candidate").to_numpy())
    return pa.table({
        "a": pa.array([ids[a] for a, _ in pairs], pa.int64()),
        "b": pa.array([ids[b] for _, b in pairs], pa.int64()),
    })


def _first_of_each(found: np.ndarray, table: pa.Table, held: np.ndarray) -> np.ndarray:
    """One of the found documents for each part that is connected already."""
    roots = table.column("root").to_numpy()[held[found]]
    return found[np.unique(roots, return_index=True)[1]]


def similarity_links(sets: DataFrame, together: DataFrame, buckets: int) -> DataFrame:
    """Links between similar documents, enough to connect what similarity connects.

    ``together`` has the candidate group (``root``) of each ``node``. A group too
    large for one task is dealt to several. Each of them also gets the group's
    lowest document, which ties the copies of one text together across tasks.
    What isn't tied to it then searches the whole group.
    """
    grouped = sets.join(
        together.select(F.col("node").alias("id"), F.col("root").alias("candidate")), "id"
    )
    totals = grouped.groupBy("candidate").agg(F.sum("size").alias("total"))
    parts = F.ceil(F.col("total") / HELD).cast("int")
    small = grouped.join(totals.withColumn("parts", parts), "candidate").withColumn("asks", F.lit(False))
    own_part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    small = cut_lineage(small.withColumn(
        "part", F.explode(F.when(F.col("id") == F.col("candidate"), everywhere).otherwise(F.array(own_part)))
    ))
    bucket = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("candidate"), F.lit(buckets))).otherwise(
        F.xxhash64("candidate", "part")
    )
    links = cut_lineage(small.groupBy(bucket.alias("bucket")).applyInArrow(_search, _LINKS))
    large = small.filter("parts > 1")
    if large.isEmpty():
        return links
    roots = connected_components(links).select(F.col("node").alias("id"), "root")
    large = large.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    hubs = large.filter("id = candidate").select("candidate", F.col("root").alias("hub")).distinct()
    loose = (
        large.join(hubs, "candidate").filter("root <> hub").drop("hub")
        .withColumn("part", F.explode(everywhere)).withColumn("asks", F.lit(True))
    )
    more = large.unionByName(loose).groupBy("candidate", "part").applyInArrow(_search, _LINKS)
    return links.union(more)


def near_duplicate_components(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents that a chain of similar documents connects.

    Returns one row per input row: ``id`` (long), ``size`` (distinct shingles of
    five words, or one for a shorter text) and ``component``, the lowest id of
    the group. Null and empty texts have size 0 and are linked with nothing.
    Rows with a null id take no part: size 0 and a null component. Rows that
    repeat an id are one document, whose size is the largest of theirs. Other
    columns are not read.
    """
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = texts.filter("id is not null")
    summary = cut_lineage(summarize(known, buckets))
    # Equal sets are searched for once.
    alike = summary.filter("size > 0").groupBy("size", "digest1", "digest2").agg(
        F.min("id").alias("first"), F.max("elsewhere").alias("elsewhere")
    )
    chosen = alike.filter(may_have_partner()).select(F.col("first").alias("id")).distinct()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_sets(batch))
            for at in range(0, len(found), 1000):
                part = found[at : at + 1000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in part], pa.int64()), pa.array([len(s) for _, s in part], pa.int64()),
                     pa.array([s.tobytes() for _, s in part], pa.binary())],
                    names=["id", "size", "hashes"],
                )

    sets = cut_lineage(
        known.join(chosen.hint("shuffle_hash"), "id", "left_semi")
        .mapInArrow(collect, "id long, size long, hashes binary")
    )
    together = connected_components(candidates(sets, buckets))
    copies = summary.join(alike.drop("elsewhere"), ["size", "digest1", "digest2"]).select("id", "first")
    links = similarity_links(sets, together, buckets).union(copies.filter("id <> first"))
    roots = connected_components(links).select(F.col("node").alias("id"), "root")
    sizes = summary.groupBy("id").agg(F.max("size").alias("size"))
    return (
        texts.select("id").join(sizes.join(roots, "id", "left"), "id", "left")
        .select("id", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("root", "id").alias("component"))
    )
