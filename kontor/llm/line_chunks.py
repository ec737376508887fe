"""Remove passages that occur more than once in a corpus: several lines, or one long line.

A document is cut into chunks of lines where the content says so. How lines
follow each other is counted over the corpus first: two lines are parted unless
they always occur together, so every copy of a passage is cut alike, whatever
stands next to it. Within lines that always occur together, a chunk starts where
the rolling hash (over a line and the one before) is lower than its neighbours'.
A short line that is a chunk of its own is compared together with the line
before and the line after it. Chunks with equal hashes are compared by a
SHA-256 digest of their text; of equal ones the first stays. Neighbouring
repeated chunks count as one passage, and a passage of few words always stays:
closing braces and other short lines belong to the text around them.

Blank lines belong to the line before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.rows import attach, row_key
from kontor.llm.texts import cut_lineage

# A line break before a line that isn't blank.
BREAK = r"\n(?=[^\S\n]*+\S)"
# A line of over 50 words.
LONG = r"^\s*+(?:\S++\s++){50}\S"


def _lines() -> F.Column:
    return F.split(F.coalesce("text", F.lit("")), BREAK)


def _bare(line: F.Column) -> F.Column:
    """A line without the blank ones after it."""
    return F.rtrim(line, F.lit("\n"))


def line_places(texts: DataFrame) -> DataFrame:
    """Every line that isn't blank: ``key``, ``place`` (from 0), hashes of it and its neighbours, and whether it is ``long``."""
    hashed = F.transform(
        _lines(), lambda x: F.when(x.rlike(r"\S"), F.struct(F.xxhash64(_bare(x)).alias("line"), x.rlike(LONG).alias("long")))
    )
    return (
        texts.select("key", hashed.alias("hashed"))
        .select("key", F.explode(F.transform("hashed", lambda x, i: F.struct(
            i.alias("place"), x["line"].alias("line"), x["long"].alias("long"),
            F.get("hashed", i - 1)["line"].alias("before"), F.get("hashed", i + 1)["line"].alias("after"),
        ))).alias("line"))
        .select("key", "line.*")
        .filter("line is not null")
    )


def passages(places: DataFrame) -> DataFrame:
    """What may be a repeated passage: ``key``, ``start`` and ``end`` (lines), and a ``hash``."""
    always = lambda side: (F.min(side) == F.max(side)) & (F.count(side) == F.count("*"))
    known = places.groupBy("line").agg(
        F.count("*").alias("n"),
        F.coalesce(always("before"), F.lit(False)).alias("led"),
        F.coalesce(always("after"), F.lit(False)).alias("followed"),
    ).filter("n > 1")
    own = places.join(known, "line").groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("place", "line", "long", "led", "followed"))).alias("own")
    )
    before = lambda i: F.get("own", i - 1)
    parted = F.transform("own", lambda x, i: F.coalesce(
        (before(i)["place"] != x["place"] - 1) | ~before(i)["followed"] | ~x["led"], F.lit(True)
    ))
    rolling = F.transform("own", lambda x, i: F.xxhash64(before(i)["line"], x["line"]))
    # A missing neighbour counts as lower, so a boundary keeps two lines on either side.
    lower = lambda i, other, edge: ~F.coalesce(F.get("parted", edge), F.lit(True)) & (
        F.get("rolling", i) < F.get("rolling", other)
    )
    starts = F.filter(
        F.sequence(F.lit(0), F.size("own") - 1),
        lambda i: F.get("parted", i) | (lower(i, i - 1, i - 1) & lower(i, i + 1, i + 1)),
    )
    span = lambda first, last: F.struct(first.alias("first"), last.alias("last"))
    # A pair reaches over the edge or a gap where its second line isn't the next one.
    pairs = lambda i: F.filter(
        F.array(span(i - 1, i), span(i, i + 1)),
        lambda x: F.coalesce(F.get("own", x["last"])["place"] == F.get("own", x["first"])["place"] + 1, F.lit(False)),
    )
    spans = F.flatten(F.transform("starts", lambda start, n: F.when(
        (F.coalesce(F.get("starts", n + 1), F.size("own")) - start > 1) | F.get("own", start)["long"],
        F.array(span(start, F.coalesce(F.get("starts", n + 1), F.size("own")) - 1)),
    ).otherwise(pairs(start))))
    return (
        own.withColumn("parted", parted).withColumn("rolling", rolling).withColumn("starts", starts)
        .select("key", "own", F.explode(F.array_distinct(spans)).alias("span"))
        .select(
            "key",
            F.get("own", F.col("span.first"))["place"].alias("start"),
            (F.get("own", F.col("span.last"))["place"] + 1).alias("end"),
            F.xxhash64(F.slice("own.line", F.col("span.first") + 1, F.col("span.last") - F.col("span.first") + 1)).alias("hash"),
        )
    )


def _long_runs(least_words: int) -> F.Column:
    """The places in ``gone`` that lie in unbroken runs of so many words of the ``lines``."""
    at = lambda i: F.get("gone", i)
    cuts = F.filter(F.sequence(F.lit(0), F.size("gone") - 1), lambda i: F.coalesce(at(i - 1) != at(i) - 1, F.lit(True)))
    # Each run ends where the next one starts.
    ends = F.concat(F.slice(cuts, 2, F.size("gone")), F.array(F.size("gone")))
    runs = F.zip_with(cuts, ends, lambda first, end: F.slice("gone", first + 1, end - first))
    words = lambda run: F.size(F.filter(
        F.split(F.array_join(F.slice("lines", F.get(run, F.lit(0)) + 1, F.size(run)), " "), r"\s+"), lambda x: x != ""
    ))
    return F.when(F.size("gone") > 0, F.flatten(F.filter(runs, lambda run: words(run) >= least_words)))


def remove_repeated_chunks(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    carried: Sequence[str] = (), least_words: int = 40,
) -> DataFrame:
    """Texts without the passages that occurred earlier in the corpus: several lines, or one of over 50 words.

    Passages of fewer than ``least_words`` words stay.

    Returns one row per input row: the id column as it is, ``text``, ``n_lines``
    and ``n_removed`` (lines). "Earlier" means a lower id, then a lower place in
    the text; null ids come first. A short line is only removed along with a
    neighbour that it had before. Null texts stay (they have one empty line). Rows that repeat an id and a text
    count as one document and keep the same lines. Columns named in ``carried``
    follow as they are; others are not read.
    """
    texts = documents.select(
        row_key(id_column, text_column).alias("key"),
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.struct(F.lit(None).alias("none"), *carried).alias("carried"),
    )
    places = cut_lineage(passages(line_places(texts)))
    shared = places.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    suspects = places.join(shared, "hash").groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("suspects")
    )
    # The text decides: suspects are grouped by its SHA-256 digest, which is short to shuffle.
    compared = cut_lineage(attach(texts, suspects).filter("suspects is not null").select(
        "key",
        F.transform(_lines(), _bare).alias("lines"),
        F.explode("suspects").alias("chunk"),
    ).select(
        "key", "chunk",
        F.unhex(F.sha2(F.array_join(
            F.slice("lines", F.col("chunk.start") + 1, F.col("chunk.end") - F.col("chunk.start")), "\n"
        ), 256)).alias("passage"),
    ))
    first = compared.groupBy("passage").agg(
        F.min(F.struct("key", "chunk")).alias("first"), F.count("*").alias("n")
    ).filter("n > 1")
    removed = (
        compared.join(first, "passage")
        # In a row of equal lines, a pair isn't a copy of the one that it overlaps.
        .filter((F.col("key") != F.col("first.key")) | (F.col("chunk.start") >= F.col("first.chunk.end")))
        .groupBy("key")
        .agg(F.collect_set("chunk").alias("removed"))
    )
    gone = F.array_distinct(F.flatten(F.transform("removed", lambda x: F.sequence(x["start"], x["end"] - 1))))
    count = lambda text: (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).cast("long")
    found = (
        attach(texts, removed)
        .withColumn("lines", F.when(F.col("removed").isNotNull(), _lines()))
        .withColumn("gone", F.array_sort(gone))
        .withColumn("gone", _long_runs(least_words))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    return found.select(
        F.col("id").alias(id_column),
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
        .alias("text"),
        count(F.col("text")).alias("n_lines"),
        F.coalesce(
            F.aggregate("gone", F.lit(0).cast("long"), lambda n, i: n + count(F.get("lines", i))), F.lit(0)
        ).alias("n_removed"),
        *[F.col("carried")[name].alias(name) for name in carried],
    )
