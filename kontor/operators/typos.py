"""Companies that two systems hold under names with typos or swapped words, wherever in the name these are.

Names within two edits of each other have most of their pairs of neighbouring
letters in common. If the letter pairs of every name are ordered from rare to
frequent, the first five of two such names share at least one. So a name is only
looked up under its five rarest letter pairs, and no match is missed. Words are
compared as they stand and in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.operators.joins import pairs_on_key
from kontor.operators.matching import check_weights, prepare_parties, score_pairs


def sorted_words(name: Column) -> Column:
    """A name with its words in code-point order."""
    return F.array_join(F.array_sort(F.split(name, " ")), " ")


def _letter_pairs(text: Column) -> Column:
    """The letter pairs of a text, each with the number of its occurrence, so that repeated ones differ."""
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1))), lambda i: F.substring(text, i, F.lit(2)))
    return F.transform(
        pairs, lambda pair, i: F.concat(pair, F.size(F.filter(F.slice(pairs, 1, i + 1), lambda x: x == pair)).cast("string"))
    )


def rare_keys(names: DataFrame, max_edits: int) -> DataFrame:
    """The keys that each ``name`` is looked up under, ``key``, for both word orders (``form``), with its ``text``.

    One edit changes two letter pairs at most. Names so short that edits can
    change all of their letter pairs share a key of their own.
    """
    forms = names.select(
        "name", F.posexplode(F.array("name", sorted_words(F.col("name")))).alias("form", "text")
    )
    pairs = forms.select("name", "form", "text", F.explode(_letter_pairs(F.col("text"))).alias("pair"))
    # Few rows: there are only so many letter pairs.
    frequency = pairs.groupBy("form", "pair").agg(F.count("*").alias("n"))
    kept = 2 * max_edits + 1
    rarest = pairs.join(frequency, ["form", "pair"]).groupBy("name", "form", "text").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("n", "pair"))), 1, kept)["pair"].alias("pairs")
    )
    short = F.when(F.length("text") <= kept + max_edits, F.array(F.lit("short"))).otherwise(F.array().cast("array<string>"))
    return rarest.select(
        "name", "form", "text", F.explode(F.concat("pairs", short)).alias("pair")
    ).select("name", "text", F.concat_ws(":", "form", "pair").alias("key"))


def near_names(left: DataFrame, right: DataFrame, max_edits: int = 2, bound: int = 250_000) -> DataFrame:
    """All pairs of a left and a right ``name`` within ``max_edits`` edits in either word order, with the fewest ``edits``.

    Frequencies are those of all names together, so that both sides order their letter pairs alike.
    """
    both = left.select("name", F.lit(True).alias("is_left")).unionByName(right.select("name", F.lit(False).alias("is_left"))).distinct()
    keys = rare_keys(both.select("name").distinct(), max_edits).join(both, "name")
    side = lambda is_left, name: keys.where(F.col("is_left") == is_left).select(
        "key", F.col("name").alias(f"{name}_name"), F.col("text").alias(f"{name}_text")
    )
    near = pairs_on_key(side(True, "left"), side(False, "right"), "key", "left_name", "right_name", bound).where(
        (F.abs(F.length("left_text") - F.length("right_text")) <= max_edits)
        & (F.levenshtein("left_text", "right_text", max_edits) >= 0)
    )
    one, other = F.col("left_name"), F.col("right_name")
    edits = F.least(F.levenshtein(one, other), F.levenshtein(sorted_words(one), sorted_words(other)))
    return near.select("left_name", "right_name").distinct().withColumn("edits", edits)


def typo_tolerant_matches(
    parties: DataFrame,
    store: Callable[[DataFrame, str], DataFrame],
    left_source: str = "crm",
    right_source: str = "erp",
    max_edits: int = 2,
    threshold: float = 0.85,
    weights: tuple[float, float] = (0.7, 0.3),
) -> DataFrame:
    """Record pairs of two sources whose names are at most ``max_edits`` edits apart and whose score reaches ``threshold``.

    ``same_key`` tells whether the names begin alike; pairs where it is false are
    those that a search by name beginnings misses. Records without a name match nothing.
    """
    check_weights(*weights)
    prepared = store(prepare_parties(parties).where("name_norm <> ''"), "named_parties")

    def side(source: str, name: str) -> DataFrame:
        columns = ("record_id", "name_norm", "address_norm", "block_key")
        return prepared.where(F.col("source") == source).select(*[F.col(c).alias(f"{name}_{c}") for c in columns])

    left, right = side(left_source, "left"), side(right_source, "right")
    names = store(near_names(
        left.select(F.col("left_name_norm").alias("name")), right.select(F.col("right_name_norm").alias("name")), max_edits
    ), "near_names")
    pairs = names.withColumnsRenamed({"left_name": "left_name_norm", "right_name": "right_name_norm"}).join(
        left, "left_name_norm"
    ).join(right, "right_name_norm")
    total = weights[0] * F.col("name_score") + weights[1] * F.col("address_score")
    return score_pairs(pairs).where(total >= threshold).select(
        F.col("left_record_id").alias("left_id"), F.col("right_record_id").alias("right_id"), "edits",
        "name_score", "address_score", (F.col("left_block_key") == F.col("right_block_key")).alias("same_key"),
    )
