"""Find credentials in texts: by their form, and by how random they look.

Three forms are recognized by patterns. Other long runs of letters and digits
are put through a battery of tests against the alphabet of their encoding
(hexadecimal, base 32 or base 64): collisions of symbols (chi-squared), runs
above and below the middle, and serial correlation. Short runs give the tests
little power, so false discoveries are controlled within bands of length: the
Benjamini-Hochberg rule finds the runs that are certainly not random, and what
remains is reported.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.texts import cut_lineage

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Kind, pattern, group whose length counts, least length; kinds in this order where starts are equal.
FORMS = [
    ("assign", ASSIGN, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
DIGITS = "0123456789"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BASE32, BASE64 = UPPER + "234567", UPPER + UPPER.lower() + DIGITS + "+/"
# Lowest length of each band.
BANDS = [20, 32, 64, 128]
STEPS = 200
# Matches of a text that are gone through together.
PACK = 256


def _packs(array: str) -> F.Column:
    """An array in parts of ``PACK`` elements, so that no step has to go through all of it."""
    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(array) - 1, F.lit(0)), F.lit(PACK)),
        lambda first: F.slice(array, first + 1, F.lit(PACK)),
    )


def _sums_before(sizes: F.Column, first: F.Column) -> F.Column:
    """For each of some ``sizes``, ``first`` and the sizes before it added up."""
    return F.aggregate(
        sizes,
        F.array(first),
        lambda sums, size: F.concat(sums, F.array(F.element_at(sums, -1) + size)),
        lambda sums: F.slice(sums, 1, F.size(sums) - 1),
    )


def with_spans(texts: DataFrame, name: str, pattern: str, group: int, least: int) -> DataFrame:
    """Add the start, end (code points) and value of every match in ``text`` whose group is long enough.

    What lies between the matches gives their places: its lengths are added up
    within packs of matches, and over the packs. Every step is a column of its
    own, so that a text is searched once and not once for every match.
    """
    counted = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else F.col("found")
    # The text after the last match comes last; it has no match and falls out in the end.
    matches = F.transform(
        F.arrays_zip("found", F.split("text", pattern, -1).alias("before"), counted.alias("counted")),
        lambda x: F.struct(
            F.length(x["before"]).alias("before"),
            (F.length(x["before"]) + F.coalesce(F.length(x["found"]), F.lit(0))).alias("both"),
            x["found"].alias("value"),
            F.length(x["counted"]).alias("size"),
        ),
    )
    none = "array<struct<start:int,end:int,value:string,size:int>>"
    both = lambda pack: F.transform(pack, lambda x: x["both"])
    total = lambda pack: F.aggregate(pack, F.lit(0), lambda n, x: n + x["both"])
    spans = F.flatten(F.zip_with(
        "packs",
        _sums_before(F.transform("packs", total), F.lit(0)),
        lambda pack, first: F.filter(
            F.zip_with(pack, _sums_before(both(pack), first), lambda x, at: F.struct(
                (at + x["before"]).alias("start"),
                (at + x["both"]).alias("end"),
                x["value"].alias("value"),
                x["size"].alias("size"),
            )),
            lambda x: x["size"] >= least,
        ),
    ))
    some = F.size("found") > 0
    return (
        texts.withColumn("found", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        .withColumn("matches", F.when(some, matches))
        .withColumn("packs", F.when(some, _packs("matches")))
        .withColumn(name, F.when(some, spans).otherwise(F.array().cast(none)))
        .drop("found", "matches", "packs")
    )


def _tagged(kind: str, order: int) -> Callable[[F.Column], F.Column]:
    """Turns a span into (start, order, end, kind), which sorts by place and then kind."""
    return lambda x: F.struct(
        x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end"),
        F.lit(kind).alias("kind"),
    )


def _above(z: F.Column) -> F.Column:
    """Probability that a standard normal value is this high (logistic approximation)."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _alphabet(value: F.Column) -> F.Column:
    """The symbols of the encoding that a run seems to have."""
    return (
        F.when(value.rlike("^[0-9a-f]+$"), DIGITS + "abcdef")
        .when(value.rlike("^[0-9A-F]+$"), DIGITS + "ABCDEF")
        .when(value.rlike("^[A-Z2-7]+$"), BASE32)
        .otherwise(BASE64)
    )


def randomness(runs: F.Column) -> F.Column:
    """Runs (start, end, value, size) with ``p``: how likely a uniformly random run of the same encoding looks this uneven.

    That is the smallest of the three tests' probabilities, times three, and at
    most 1. Each step is a transformation of its own, so that no symbol makes
    the steps before it run again.
    """
    kept = lambda x: [x[name].alias(name) for name in ("start", "end", "size")]
    known = F.transform(runs, lambda x: F.struct(
        *kept(x), F.translate(x["value"], "-_", "+/").alias("plain"), _alphabet(x["value"]).alias("alphabet"),
    ))
    # How often each symbol occurs, squared, and where in the alphabet each one stands (-0.5 to 0.5).
    placed = F.transform(known, lambda x: F.struct(
        *kept(x),
        F.length(x["alphabet"]).cast("double").alias("k"),
        F.aggregate(
            F.split(x["alphabet"], ""), F.lit(0.0),
            lambda total, c: total + F.pow(x["size"] - F.length(F.replace(x["plain"], c, F.lit(""))), F.lit(2.0)),
        ).alias("squares"),
        F.transform(
            F.split(x["plain"], ""),
            lambda c: (F.instr(x["alphabet"], c) - 0.5) / F.length(x["alphabet"]) - 0.5,
        ).alias("places"),
    ))
    # A product of neighbours is negative where the run crosses the middle; no symbol stands there.
    paired = F.transform(placed, lambda x: F.struct(
        *kept(x), x["k"].alias("k"), x["squares"].alias("squares"), x["size"].cast("double").alias("n"),
        F.zip_with(
            F.slice(x["places"], 1, x["size"] - 1), F.slice(x["places"], 2, x["size"] - 1), lambda a, b: a * b
        ).alias("products"),
    ))
    # Sums that have these moments for uniform symbols, whose places have variance 1/12.
    scored = F.transform(paired, lambda x: F.struct(
        *kept(x),
        ((x["squares"] - x["n"] - x["n"] * (x["n"] - 1) / x["k"])
         / F.sqrt(2 * x["n"] * (x["n"] - 1) * (x["k"] - 1) / (x["k"] * x["k"]))).alias("uniform"),
        F.abs((F.size(F.filter(x["products"], lambda y: y < 0)) - (x["n"] - 1) / 2)
              / F.sqrt((x["n"] - 1) / 4)).alias("runs"),
        F.abs(F.aggregate(x["products"], F.lit(0.0), lambda total, y: total + y) * 12 / F.sqrt(x["n"] - 1)).alias("serial"),
    ))
    return F.transform(scored, lambda x: F.struct(*kept(x), F.least(
        3 * _above(x["uniform"]), 6 * _above(x["runs"]), 6 * _above(x["serial"]), F.lit(1.0)
    ).alias("p")))


def with_runs(texts: DataFrame) -> DataFrame:
    """Add ``runs``: long runs with letters and digits outside the recognized forms, and their probability."""
    meet = lambda x, y: (x["start"] < y["end"]) & (y["start"] < x["end"])
    # Forms are in order, so a pack of them lies between its first start and its last end.
    packs = F.transform(_packs("forms"), lambda pack: F.struct(
        F.get(pack, F.lit(0))["start"].alias("start"),
        F.array_max(F.transform(pack, lambda x: x["end"])).alias("end"),
        pack.alias("forms"),
    ))
    mixed = lambda packs: F.filter(
        "long",
        lambda x: x["value"].rlike("[0-9]") & x["value"].rlike("[A-Za-z]")
        & ~F.exists(packs, lambda pack: F.coalesce(meet(x, pack), F.lit(False))
                    & F.exists(pack["forms"], lambda y: meet(x, y))),
    )
    # As the one element of an array, the packs are made once and not for every run.
    outside = F.flatten(F.transform(F.array(packs), mixed))
    return (
        with_spans(texts, "long", RUN, 0, BANDS[0])
        .withColumn("runs", randomness(F.when(F.size("long") > 0, outside).otherwise(F.col("long"))))
        .drop("long")
    )


def _limits(runs: DataFrame, rate: float) -> dict[int, float]:
    """Per band of length, the Benjamini-Hochberg limit below which a run isn't random.

    Counts over a fixed grid of probabilities stand for the sorted list, so a
    handful of rows comes out whatever the corpus holds.
    """
    band = reduce(lambda low, x: F.when(F.col("size") >= x, x).otherwise(low), BANDS[1:], F.lit(BANDS[0]))
    # A grid that is finer towards 0: the square root of the probability in equal steps.
    step = F.ceil(F.sqrt("p") * STEPS)
    counts = runs.groupBy(band.alias("band"), step.alias("step")).count().collect()
    limits = {}
    for low in BANDS:
        own = {row["step"]: row["count"] for row in counts if row["band"] == low}
        total, below, limits[low] = sum(own.values()), 0, 0.0
        for at in sorted(own):
            below += own[at]
            edge = (at / STEPS) ** 2
            if edge * total <= rate * below:
                limits[low] = edge
    return limits


def find_secrets(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", rate: float = 0.05
) -> DataFrame:
    """Credentials in every whole text.

    Returns one row per input row: the id column as it is, ``forms`` and
    ``random``, arrays of (start, kind, end) in the order of the text; places
    are code points, ends exclusive. A null text has none. Repeated rows and
    null ids stay. ``rate`` is the share of truly random runs among those that
    are put aside as not random. Other columns are not read.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    for kind, pattern, group, least in FORMS:
        texts = with_spans(texts, kind, pattern, group, least)
    forms = F.concat(*[
        F.transform(kind, _tagged(kind, order)) for order, (kind, *_) in enumerate(FORMS)
    ])
    # Written down, as the limits need all runs first: places and probabilities, no text.
    found = cut_lineage(with_runs(texts.select("id", "text", F.array_sort(forms).alias("forms"))).drop("text"))
    limits = _limits(found.select(F.inline("runs")), rate)
    limit = lambda x: reduce(
        lambda low, band: F.when(x["size"] >= band, limits[band]).otherwise(low),
        BANDS[1:], F.lit(limits[BANDS[0]]),
    )
    random = F.transform(
        F.filter("runs", lambda x: x["p"] > limit(x)), _tagged("random", len(FORMS))
    )
    return found.select(F.col("id").alias(id_column), "forms", random.alias("random"))


def listed(spans: F.Column) -> F.Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )
