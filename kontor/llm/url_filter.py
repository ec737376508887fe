"""Allow or block web addresses by rules for hosts and paths, and by a list of blocked addresses.

The list can be long. A blocked Bloom filter of its canonical addresses, a table
of 512-bit blocks, is sent to the tasks and passes the few addresses that may be
listed. An exact join on the canonical address then removes the false positives.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.texts import cut_lineage

# Words of 64 bits in a block; an address sets one bit in each.
WORDS = 8
# Addresses per block at which about one in 200 others passes by chance.
PER_BLOCK = 48
# A million blocks hold 64 MB. A longer list shares them: more addresses pass to the exact join.
MOST_BLOCKS = 1 << 20
# Query parameters that tell where a visitor came from, not which page is shown.
TRACKING = r"^(utm_[^=]*|ref|fbclid|gclid|msclkid|mc_[ce]id)(=|$)"


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` every address of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: F.Column, path: F.Column) -> F.Column:
        own = (host == self.host) | host.endswith("." + self.host)
        return own & path.startswith(self.path)


def parts(url: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """Host (A-Z in lower case), path and query of an address; all empty without ``://`` or for null."""
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)\??([^#]*)"
    host, path, query = [F.coalesce(F.regexp_extract(url, form, i), F.lit("")) for i in (1, 2, 3)]
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path, query


def canonical(url: F.Column) -> F.Column:
    """One form for the spellings of an address; null for what is no address.

    Scheme, ``www.``, the usual ports, fragment, closing slashes and tracking
    parameters go; the other parameters are sorted.
    """
    host, path, query = parts(url)
    host = F.regexp_replace(host, r"^www\.|:(80|443)?$", "")
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(TRACKING)))
    address = F.concat(host, F.regexp_replace(path, "/+$", ""), F.when(F.size(kept) > 0, F.lit("?")).otherwise(""),
                       F.array_join(kept, "&"))
    return F.when(host != "", address)


def _bits(hashed: F.Column) -> list[F.Column]:
    """One bit per word of the block, from six bits of the hash each."""
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.shiftright(hashed, 6 * i).bitwiseAND(63).cast("int"))
            for i in range(WORDS)]


def _block(address: F.Column, blocks: int) -> F.Column:
    return F.pmod(F.xxhash64(address, F.lit("block")), F.lit(blocks))


def bloom_blocks(addresses: DataFrame, blocks: int) -> DataFrame:
    """The filter of the column ``address``: ``block`` and its ``words``; blocks without an address are absent."""
    set_bits = _bits(F.xxhash64("address"))
    return (
        addresses.select(_block(F.col("address"), blocks).alias("block"), *[b.alias(f"w{i}") for i, b in enumerate(set_bits)])
        .groupBy("block")
        .agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)])
    )


def mark_possible(rows: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """Adds ``possible``: whether all bits of the row's ``address`` are in the filter. False for a null address."""
    set_there = F.lit(True)
    for i, bit in enumerate(_bits(F.xxhash64("address"))):
        set_there &= F.col(f"w{i}").bitwiseAND(bit) != 0
    blocks_of = F.when(F.col("address").isNotNull(), _block(F.col("address"), blocks))
    return (
        rows.withColumn("block", blocks_of)
        .join(F.broadcast(bloom), "block", "left")  # at most MOST_BLOCKS rows
        .select(*rows.columns, F.coalesce(set_there, F.lit(False)).alias("possible"))
    )


def judge_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: list[Rule],
    url_column: str = "url",
    carried: tuple[str, ...] = ("page_id",),
) -> DataFrame:
    """One row per page: the ``carried`` columns, ``host``, ``path``, ``rule`` and ``verdict``.

    Of the rules that fit, the longest decides (of equal ones, that of the longer
    host). The rules are a short, hand-kept list. Addresses without a rule are
    blocked if their canonical form is that of an address in ``listed``.
    ``listed`` needs a column of the name ``url_column``; its repeats and nulls don't matter.

    A null address, or one without ``://``, has an empty host and path, no rule,
    and is allowed. Repeated pages and null ids stay. Other columns are not read.
    """
    url = F.col(url_column)
    host, path, _ = parts(url)
    rows = pages.select(F.struct(*carried).alias("row"), url.alias("url"), host.alias("host"), path.alias("path"))
    decided = [
        F.when(rule.fits(F.col("host"), F.col("path")), F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host)), reverse=True)
    ]
    nothing = F.lit(None).cast("struct<rule:string,verdict:string>")
    rows = rows.withColumn("choice", F.coalesce(*decided, nothing)).select(
        "row", "host", "path", "choice.rule", "choice.verdict",
        F.when(F.col("choice").isNull(), canonical(F.col("url"))).alias("address"),
    )
    addresses = cut_lineage(
        listed.select(canonical(url).alias("address")).filter("address is not null").distinct()
    )
    blocks = min(max(addresses.count() // PER_BLOCK, 1), MOST_BLOCKS)
    rows = mark_possible(rows, cut_lineage(bloom_blocks(addresses, blocks)), blocks)
    # Only addresses that may be listed are shuffled.
    exact = rows.filter("possible").join(addresses.withColumn("listed", F.lit("block")), "address", "left")
    verdict = F.coalesce("verdict", "listed", F.lit("allow")).alias("verdict")
    return (
        rows.filter("not possible").withColumn("listed", F.lit(None).cast("string"))
        .unionByName(exact)
        .select("row.*", "host", "path", "rule", verdict)
    )
