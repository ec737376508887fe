"""Judge texts by their perplexity under a language model of trusted text, as a whole and in short stretches.

The model is an interpolated modified Kneser-Ney model of five symbols. A symbol
is a letter, a kind of character, or a part of a non-ASCII character; there are
64 of them. The table of the runs of five grows with the trusted text. It stays
in shards, which the runs of the documents are joined with. Only the shorter
runs, at most 64 to the power of four whatever the text, are sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.llm.texts import cut_lineage, groups, text_buffer

ORDER = 5
BITS = 6
SYMBOLS = 1 << BITS
# One in so many trusted documents sets the limits instead of training the model.
HELD_OUT = 5
# Runs are dealt to so many shards by their first four symbols.
SHARDS = 256
# So many packs of text share one copy of the shards.
PACKS_PER_LANE = 20_000
PACK_BYTES = 4 << 20
# A task looks at so many symbols of a pack at a time.
SLICE = 1 << 19
# A task merges its counts when it holds so many.
MOST_COUNTS = 4_000_000
# A stretch of so many symbols is improbable if its negative log-probability is over the bound.
STRETCH = 8
IMPROBABLE = 24
# Up to so many ids of trusted documents are sent to the tasks; more are joined by a shuffle.
SENT_IDS = 1_000_000
_SPREAD = 0x9E3779B1


def symbol_table() -> np.ndarray:
    """The symbol of every byte: 26 letters, capitals, digits, marks, and 16 for non-ASCII bytes."""
    table = np.zeros(256, np.uint8)
    table[97:123] = np.arange(1, 27)
    table[65:91], table[48:58] = 27, 28
    for number, mark in enumerate(" \n.,;:!?-'\"()@/"):
        table[ord(mark)] = 29 + number
    table[128:] = 48 + np.arange(128) % 16
    return table


_TABLE = symbol_table()


def runs(symbols: np.ndarray) -> np.ndarray:
    """The number of the run of five symbols that ends at each symbol, from the fifth on."""
    count = max(len(symbols) - ORDER + 1, 0)
    out = np.zeros(count, np.uint32)
    for step in range(ORDER):
        out = (out << np.uint32(BITS)) | symbols[step : step + count]
    return out


def inner(offsets: np.ndarray, size: int) -> np.ndarray:
    """Which runs lie within one text."""
    keep = np.ones(max(size - ORDER + 1, 0), bool)
    for back in range(1, ORDER):
        edges = offsets[1:-1] - back
        keep[edges[(edges >= 0) & (edges < len(keep))]] = False
    return keep


def dense(data: bytes) -> bytes:
    """Texts are written and shuffled, so they are worth a slower, denser compression."""
    return pa.Codec("zstd", compression_level=9).compress(data, asbytes=True)


def planes(values: np.ndarray) -> bytes:
    """Numbers with their bytes of equal weight side by side, which the shuffle compresses best."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def numbers(stored: bytes, kind: type) -> np.ndarray:
    """The numbers that ``planes`` was given."""
    return np.frombuffer(stored, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def merged(runs_seen: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs with their summed counts."""
    seen, place = np.unique(np.concatenate(runs_seen), return_inverse=True)
    return seen, np.bincount(place, np.concatenate(times), len(seen)).astype(np.int64)


def count_runs(texts: DataFrame, text_column: str) -> DataFrame:
    """How often each run of five symbols occurs, as ``run`` and ``n``."""
    def rows(seen: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(seen), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen[part], pa.int64()), pa.array(times[part], pa.int64())], names=["run", "n"]
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = ([], [])
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for first, last in groups(offsets, PACK_BYTES):
                own = offsets[first : last + 1]
                part = _TABLE[data[own[0] : own[-1]]]
                found = np.unique(runs(part)[inner(own - own[0], len(part))], return_counts=True)
                held[0].append(found[0])
                held[1].append(found[1])
                if sum(map(len, held[0])) > MOST_COUNTS:
                    seen, times = merged(*held)
                    held = ([seen], [times])
                    if len(seen) > MOST_COUNTS // 2:
                        yield from rows(seen, times)
                        held = ([], [])
        if held[0]:
            yield from rows(*merged(*held))

    counted = texts.select(text_column).mapInArrow(count, "run long, n long")
    return counted.groupBy("run").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """The discounts for runs seen once, twice, and more often (from the numbers of such runs)."""
    row = counts.agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in range(1, 5)]).first()
    n = [max(row[f"n{k}"], 1) for k in range(1, 5)]
    base = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * base * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)]


def shares(counts: DataFrame) -> DataFrame:
    """Per run: its discounted share of its context, and the weight that the context leaves to shorter runs."""
    once, twice, more = discounts(counts)
    cut = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
    counts = counts.withColumn("context", F.shiftright("run", BITS)).withColumn("cut", cut)
    contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("left"))
    return counts.join(contexts, "context").select(
        "run", ((F.col("n") - F.col("cut")) / F.col("total")).alias("share"),
        (F.col("left") / F.col("total")).alias("left"),
    )


@dataclass
class Model:
    """Shares and left-over weights per order: arrays for one to four symbols, a table for five."""

    shorter: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    longest: DataFrame


def shorter_table(orders: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Every run of four symbols: the probability of its last one given the first three."""
    p = np.full(1, 1 / SYMBOLS, np.float32)
    for order, (run, share, left) in enumerate(orders):
        weight = np.ones((SYMBOLS**order, 1), np.float32)
        weight[run >> BITS, 0] = left
        # The shorter run lacks the first symbol, so the shorter table repeats for each.
        p = np.tile(p, SYMBOLS)
        # In place: the last table has 64 MB.
        np.multiply(p.reshape(-1, SYMBOLS), weight, out=p.reshape(-1, SYMBOLS))
        p[run] += share
    return p


def train(texts: DataFrame, text_column: str = "text") -> Model:
    """Fit the model to whole texts. Without any text, all symbols are equally likely."""
    counts = cut_lineage(count_runs(texts, text_column))
    longest = cut_lineage(shares(counts))
    orders = []
    for order in range(ORDER - 1, 0, -1):
        # Shorter runs count by the number of symbols that they follow.
        shorter = F.col("run").bitwiseAND(SYMBOLS**order - 1).alias("run")
        counts = counts.groupBy(shorter).agg(F.count("*").alias("n"))
        if order == ORDER - 1:
            counts = cut_lineage(counts)
        # At most 64 to the power of the order rows, whatever the texts hold.
        found = shares(counts).toArrow()
        orders.append(tuple(found.column(i).to_numpy().astype(kind) for i, kind in enumerate((np.int32, np.float32, np.float32))))
    return Model(orders[::-1], longest)


def pack_texts(documents: DataFrame, text_column: str, carried: list[str]) -> DataFrame:
    """Texts as compressed symbols, some megabytes to a row: ``pack``, ``rows``, ``ends`` and ``symbols``.

    ``rows`` holds the ``carried`` columns of each text. The packs are stored, so
    that their numbers stay the same when a task is repeated.
    """
    chosen = documents.select(F.struct(*carried).alias("row"), text_column)
    kind = T.StructType([
        T.StructField("rows", T.ArrayType(chosen.schema["row"].dataType)),
        T.StructField("ends", T.BinaryType()), T.StructField("symbols", T.BinaryType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, last in groups(offsets, PACK_BYTES):
                own = offsets[first : last + 1]
                symbols = dense(_TABLE[data[own[0] : own[-1]]].tobytes())
                rows = pa.ListArray.from_arrays(
                    pa.array([0, last - first], pa.int32()), batch.column(0).slice(first, last - first)
                )
                ends = (own - own[0]).astype(np.int64).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array([ends], pa.binary()), pa.array([symbols], pa.binary())],
                    names=["rows", "ends", "symbols"],
                )

    packs = chosen.mapInArrow(pack, kind)
    return cut_lineage(packs.select(F.monotonically_increasing_id().alias("pack"), "*"))


def unpack(ends: pa.Scalar, symbols: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The text ends of one pack, and its symbols."""
    own = np.frombuffer(ends.as_py(), np.int64)
    size = int(own[-1])
    return own, np.frombuffer(pa.decompress(symbols.as_py(), size, "zstd") if size else b"", np.uint8)


def dealt_runs(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """The run at each place with its shard in the upper half, one slice after another."""
    for first in range(0, max(len(symbols) - ORDER + 1, 0), SLICE):
        found = runs(symbols[first : first + SLICE + ORDER - 1]).astype(np.uint64)
        shard = (((found >> np.uint64(BITS)) * np.uint64(_SPREAD)) & np.uint64(0xFFFFFFFF)) >> np.uint64(24)
        yield (shard << np.uint64(32)) | found


def distinct_of(slices: list[np.ndarray]) -> np.ndarray:
    """The sorted distinct runs of a pack, from those of its slices."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *slices]))


def run_logs(symbols: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The logarithm at each place, from those of the sorted distinct runs."""
    slices, places = [], []
    for found in dealt_runs(symbols):
        own, place = np.unique(found, return_inverse=True)
        slices.append(own)
        places.append(place.astype(np.uint32))
    distinct = distinct_of(slices)
    parts = [logs[np.searchsorted(distinct, own)][place] for own, place in zip(slices, places)]
    return np.concatenate([np.zeros(0, logs.dtype), *parts])


def wanted_runs(packs: DataFrame) -> DataFrame:
    """The distinct runs of each pack, one row per shard, as compressed steps between sorted numbers."""
    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, ends, symbols in zip(*batch.columns):
                distinct = distinct_of([np.unique(found) for found in dealt_runs(unpack(ends, symbols)[1])])
                edges = np.searchsorted(distinct, np.arange(SHARDS + 1, dtype=np.uint64) << np.uint64(32))
                own = [
                    (shard, np.diff(distinct[a:b].astype(np.uint32), prepend=np.uint32(0)))
                    for shard, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([pack.as_py()] * len(own), pa.int64()),
                        pa.array([shard for shard, _ in own], pa.int32()),
                        pa.array([planes(x) for _, x in own], pa.binary()),
                    ],
                    names=["pack", "shard", "wanted"],
                )

    return packs.select("pack", "ends", "symbols").mapInArrow(wanted, "pack long, shard int, wanted binary")


def look_up(wanted: DataFrame, model: Model, lanes: int) -> DataFrame:
    """The logarithm of every wanted run's probability, as ``pack``, ``shard`` and ``logs``.

    A task reads the sorted runs of a shard, then the requests for it one by
    one. Each of the ``lanes`` has a copy of the shards for its part of the packs.
    """
    shipped = wanted.sparkSession.sparkContext.broadcast(model.shorter)
    shard = F.shiftright(
        (F.shiftright("run", BITS) * F.lit(_SPREAD).cast("long")).bitwiseAND(F.lit(0xFFFFFFFF).cast("long")), 24
    )
    known = model.longest.select(
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), shard.cast("int").alias("shard"),
        F.lit(None).cast("long").alias("pack"), "run", "share", "left", F.lit(None).cast("binary").alias("wanted"),
    )
    asked = wanted.select(
        F.pmod("pack", F.lit(lanes)).cast("int").alias("lane"), "shard", "pack",
        *[F.lit(None).cast(kind).alias(name) for name, kind in (("run", "long"), ("share", "double"), ("left", "double"))],
        "wanted",
    )
    dealt = known.union(asked).repartition("lane", "shard").sortWithinPartitions("lane", "shard", "pack", "run")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter, at, held, table = None, None, [], None
        for batch in batches:
            if shorter is None:
                shorter = shorter_table(shipped.value)
            lane, shards, packs, run, share, left, asked = batch.columns
            places = lane.to_numpy().astype(np.int64) * SHARDS + shards.to_numpy()
            requests = packs.is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(places) != 0) | (np.diff(requests.astype(np.int8)) != 0)) + 1
            out = ([], [], [])
            for a, b in zip([0, *cuts], [*cuts, len(places)]):
                if places[a] != at:
                    at, held, table = places[a], [], None
                if not requests[a]:
                    held.append([x.slice(a, b - a).to_numpy() for x in (run, share, left)])
                    continue
                if table is None:
                    table = [np.concatenate(x) for x in zip(*held)] if held else [np.zeros(0)] * 3
                    # The context of a run is its first four symbols; all its runs carry the same weight.
                    table.append(table[0].astype(np.int64) >> BITS)
                for row in range(a, b):
                    runs_asked = np.cumsum(numbers(asked[row].as_py(), np.uint32), dtype=np.int64)
                    p = shorter[runs_asked & (SYMBOLS ** (ORDER - 1) - 1)].astype(np.float64)
                    if len(table[0]):
                        near = np.minimum(np.searchsorted(table[3], runs_asked >> BITS), len(table[0]) - 1)
                        p *= np.where(table[3][near] == runs_asked >> BITS, table[2][near], 1)
                        near = np.minimum(np.searchsorted(table[0], runs_asked), len(table[0]) - 1)
                        p += np.where(table[0][near] == runs_asked, table[1][near], 0)
                    out[0].append(packs[row].as_py())
                    out[1].append(shards[row].as_py())
                    out[2].append(planes(np.log(p).astype(np.float16)))
            if out[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()), pa.array(out[2], pa.binary())],
                    names=["pack", "shard", "logs"],
                )

    return dealt.mapInArrow(answer, "pack long, shard int, logs binary")


def perplexities(
    documents: DataFrame, model: Model, text_column: str = "text", carried: tuple[str, ...] = ("doc_id", "lang")
) -> DataFrame:
    """The ``carried`` columns of every document, its ``perplexity`` per symbol, and its share of ``improbable`` stretches.

    The perplexity is null for texts under five bytes, the share for those under
    twelve, which have no whole stretch. Logarithms are rounded to three digits before they are summed.
    """
    packs = pack_texts(documents, text_column, list(carried))
    lanes = 1 + packs.count() // PACKS_PER_LANE
    answers = (
        look_up(wanted_runs(packs), model, lanes)
        .groupBy("pack")
        # At most one entry per shard.
        .agg(F.array_sort(F.collect_list(F.struct("shard", "logs")))["logs"].alias("logs"))
    )
    rows = packs.schema["rows"].dataType.elementType
    kind = T.StructType([
        T.StructField("row", rows), T.StructField("perplexity", T.DoubleType()), T.StructField("improbable", T.DoubleType()),
    ])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ends, symbols, logs = batch.columns
            for row in range(batch.num_rows):
                own, part = unpack(ends[row], symbols[row])
                known = [numbers(x, np.float16) for x in logs[row].as_py() or []]
                place = run_logs(part, np.concatenate([np.zeros(0, np.float16), *known]))
                sums = np.zeros(len(place) + 1)
                np.cumsum(place, dtype=np.float64, out=sums[1:])
                first = np.minimum(own[:-1], len(place))
                last = np.maximum(np.minimum(own[1:] - ORDER + 1, len(place)), first)
                size = last - first
                values = np.exp((sums[first] - sums[last]) / np.maximum(size, 1))
                odd = np.zeros(len(sums), np.uint32)
                if len(place) >= STRETCH:
                    np.cumsum(sums[:-STRETCH] - sums[STRETCH:] > IMPROBABLE, out=odd[1 : len(sums) - STRETCH + 1])
                stretches = np.maximum(size - STRETCH + 1, 0)
                share = (odd[first + stretches] - odd[first]).astype(np.int64) / np.maximum(stretches, 1)
                share[stretches == 0] = 0
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.slice(row, 1).flatten(), pa.array(values, pa.float64(), mask=size == 0),
                        pa.array(share, pa.float64(), mask=stretches == 0),
                    ],
                    names=["row", "perplexity", "improbable"],
                )

    scored = packs.join(answers.hint("shuffle_hash"), "pack", "left").select("rows", "ends", "symbols", "logs")
    return scored.mapInArrow(total, kind).select("row.*", "perplexity", "improbable")


def trusted_ids(labels: DataFrame, id_column: str) -> DataFrame:
    """The ids of all documents that every label calls good and none toxic."""
    found = cut_lineage(
        labels.filter(F.col(id_column).isNotNull())
        .groupBy(id_column)
        .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        .filter("quality = 1 and coalesce(toxic, 0) = 0")
        .select(id_column)
    )
    return F.broadcast(found) if found.count() <= SENT_IDS else found


def judged(
    documents: DataFrame,
    labels: DataFrame,
    quantile: float = 0.995,
    least_texts: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: the id column, ``carried`` ones, ``lang``, both scores with their limits, and ``keep``.

    The scores are the ``perplexity`` of the whole text (limit ``highest``) and its
    share of ``improbable`` stretches (limit ``most_improbable``), which shows a few
    odd words in a long text. A text beyond either limit isn't kept.

    The model is trained on the documents that ``labels`` calls trusted, but for
    a fifth of them, which is held out. The limits of a language are
    the ``quantile`` of its held-out documents' scores. A language with fewer than
    ``least_texts`` of those uses the limits over all languages. All labelled
    documents take part, however many there are.

    Texts without a perplexity (null, or under five bytes) are kept, and so is
    everything where no document is trusted. Repeated rows and null ids stay.
    Other columns are not read.
    """
    ids = trusted_ids(labels, id_column)
    held_out = F.coalesce(F.pmod(F.xxhash64(id_column), F.lit(HELD_OUT)) == 0, F.lit(False))
    trusted = documents.select(id_column, text_column).filter(~held_out).join(ids, id_column, "left_semi")
    chosen = documents.select(id_column, *carried, F.col(language_column).alias("lang"), text_column)
    scored = cut_lineage(
        perplexities(chosen, train(trusted, text_column), text_column, (id_column, *carried, "lang"))
    )
    limits = (
        scored.filter(held_out).join(ids, id_column, "left_semi")
        .rollup("lang")
        .agg(
            *[F.percentile_approx(score, quantile, 10_000).alias(score) for score in ("perplexity", "improbable")],
            F.count("perplexity").alias("n"),
            F.grouping_id().alias("all"),
        )
        .filter((F.col("n") >= least_texts) | (F.col("all") == 1))
        .collect()
    )

    def limit(score: str) -> F.Column:
        common = F.lit(next((row[score] for row in limits if row["all"]), None)).cast("double")
        own = {row["lang"] or "": row[score] for row in limits if not row["all"] and row[score] is not None}
        if not own:
            return common
        table = F.create_map(*[F.lit(x) for item in own.items() for x in item])
        return F.coalesce(F.element_at(table, F.coalesce("lang", F.lit(""))), common)

    within = lambda score, most: F.coalesce(F.col(score) <= F.col(most), F.lit(True))
    return (
        scored.withColumn("highest", limit("perplexity"))
        .withColumn("most_improbable", limit("improbable"))
        .withColumn("keep", within("perplexity", "highest") & within("improbable", "most_improbable"))
    )
