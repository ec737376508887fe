"""Group spelling variants: rare words that differ from a much more frequent one by a single letter.

Two words that differ by one inserted, deleted or replaced letter share their
first or their last half. Words are dealt to the tasks by these halves. Within
each half, a trie arranges the words by how many letters of each group they have
in the rest; a depth-first search over it may spend one surplus and one missing
letter, and the words of the leaves that it reaches are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.texts import cut_lineage, groups, text_buffer, words

# The levels of the trie: frequent letters first, as they tell most words apart. Other letters form the last level.
LETTER_GROUPS = ("e", "n", "t", "i", "a", "r", "h", "o", "us", "cl", "dg", "bmz", "fwyqxvpkj")
_GROUP = {letter: i for i, letters in enumerate(LETTER_GROUPS) for letter in letters}
_LEVELS = len(LETTER_GROUPS) + 1
_LATIN = 0xC3  # the first byte of U+00C0 to U+00FF


def letters_only(data: np.ndarray) -> np.ndarray:
    """UTF-8 text with A-Z in lower case, and 0 for every byte outside A-Z, a-z and U+00C0 to U+00FF."""
    lower = data | np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    kept = ((lower >= 97) & (lower <= 122)) | (data == _LATIN)
    kept[1:] |= data[:-1] == _LATIN
    return np.where(kept, lower, np.uint8(0))


def count_words(documents: DataFrame, text_column: str, least_letters: int) -> DataFrame:
    """Every distinct ``word`` of at least so many letters, and how often it occurs, ``n``."""
    same = np.arange(256, dtype=np.uint8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for first, last in groups(offsets):
                own = offsets[first : last + 1]
                text = letters_only(data[own[0] : own[-1]])
                starts, ends, hashes, _ = words(text, own - own[0], same)
                size = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))  # characters, not bytes
                long = size[ends] - size[starts] >= least_letters
                _, at, n = np.unique(hashes[long], return_index=True, return_counts=True)
                starts, ends = starts[long][at], ends[long][at]
                bounds = np.concatenate(([0], np.cumsum(ends - starts)))
                inside = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)
                found = pa.Array.from_buffers(
                    pa.large_string(), len(n), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text[inside])]
                )
                yield pa.RecordBatch.from_arrays([found.cast(pa.string()), pa.array(n)], names=["word", "n"])

    counted = documents.select(text_column).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def one_edit(short: str, long: str) -> bool:
    """Whether one letter replaced (equal lengths) or inserted into ``short`` gives ``long``."""
    at = 0
    while at < len(short) and short[at] == long[at]:
        at += 1
    if len(short) == len(long):
        return at < len(short) and short[at + 1 :] == long[at + 1 :]
    return short[at:] == long[at + 1 :]


def trie(entries: list[tuple[str, int]]) -> dict:
    """Words by the successive letter-group counts of their rests; a leaf is the list of its (rest, number) entries."""
    root: dict = {}
    for entry in entries:
        counts = [0] * _LEVELS
        for letter in entry[0]:
            counts[_GROUP.get(letter, -1)] += 1
        node = root
        for count in counts[:-1]:
            node = node.setdefault(count, {})
        node.setdefault(counts[-1], []).append(entry)
    return root


def near_leaves(one: dict, other: dict, surplus: int, missing: int, level: int = 0) -> Iterator[tuple[list, list]]:
    """Pairs of leaves whose counts differ by at most so many letters more, and so many fewer, in ``other``."""
    for count, below in one.items():
        for change in range(-missing if missing else 0, surplus + 1):
            match = other.get(count + change)
            if match is None:
                continue
            if level == _LEVELS - 1:
                yield below, match
            else:
                yield from near_leaves(below, match, surplus - (change > 0), missing - (change < 0), level + 1)


def _halves(words_seen: DataFrame) -> DataFrame:
    """Each word under the halves it may share: with words of its length and longer (``long`` false), and with shorter ones."""
    def parts(size: F.Column, long: bool) -> list[F.Column]:
        half = F.floor(size / 2).cast("int")
        word, whole = F.col("word"), F.length("word")
        first, last = F.substring(word, F.lit(1), half), F.substring(word, whole - (size - half) + 1, size - half)
        rest_of_first = F.substring(word, half + 1, whole - half)
        rest_of_last = F.substring(word, F.lit(1), whole - (size - half))
        make = lambda side, half_word, rest: F.struct(
            size.cast("int").alias("size"), F.lit(side).alias("side"), half_word.alias("half"),
            F.lit(long).alias("long"), rest.alias("rest"),
        )
        return [make(0, first, rest_of_first), make(1, last, rest_of_last)]

    length = F.length("word")
    return words_seen.select(
        "word", "n", F.explode(F.array(*parts(length, False), *parts(length - 1, True))).alias("part")
    ).select("part.*", "word", "n")


def _search(rows: list[tuple]) -> dict[int, list]:
    """Near words within one half: by row number, how many there are, and the most frequent one."""
    found: dict[int, list] = {}

    def note(at: int, near: int) -> None:
        word, n = rows[near][5], rows[near][6]
        own = found.setdefault(at, [0, n, word])
        own[0] += 1
        if n > own[1] or (n == own[1] and word < own[2]):
            own[1:] = n, word

    side = rows[0][1]
    short = trie([(row[4], i) for i, row in enumerate(rows) if not row[3]])
    long = trie([(row[4], i) for i, row in enumerate(rows) if row[3]])
    half = rows[0][0] // 2
    for other, missing in ((short, 1), (long, 0)):
        for leaf, match in near_leaves(short, other, 1, missing):
            for rest, i in leaf:
                for text, j in match:
                    # Words of one length meet twice; those that share both halves were found by the first.
                    if (missing and i >= j) or not one_edit(rest, text):
                        continue
                    if side and rows[i][5][:half] == rows[j][5][:half]:
                        continue
                    note(i, j)
                    note(j, i)
    return found


def near_words(words_seen: DataFrame) -> DataFrame:
    """For every word that has near words: their number ``n_near``, and the most frequent one with its count.

    ``words_seen`` has distinct words with their count ``n``. Of near words with
    equal counts, the smallest in code-point order is taken.
    """
    keys = ["size", "side", "half"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        out: list[tuple] = []
        for _, same in groupby(rows, key=lambda row: row[:3]):
            held = list(same)
            if len(held) > 1:
                out += [(held[i][5], *found) for i, found in _search(held).items()]
            if len(out) > 10_000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    dealt = _halves(words_seen).repartition(*keys).sortWithinPartitions(*keys)
    best = F.struct((-F.col("near_n")).alias("n"), "near")
    return (
        dealt.mapInArrow(search, "word string, n_near long, near_n long, near string")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(best).alias("best"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n"))
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "near_n", "near"])


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and the last word, ``root``, that its forms lead to; ``forms`` has each ``word`` once with its ``form``.

    Each step doubles the number of forms followed. Forms must not lead in a circle.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(
            roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        )
        if roots.filter("next is not null").isEmpty():
            return roots.drop("next")
        roots = roots.drop("next")


def spelling_variants(
    documents: DataFrame, text_column: str = "text", least_letters: int = 6, least_count: int = 5, ratio: int = 5
) -> DataFrame:
    """The words of all texts with their more frequent spelling: ``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root``.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, of at
    least ``least_letters`` letters (two or more) and ``least_count`` occurrences.
    ``n_near`` counts the words that differ by one inserted, deleted or replaced
    letter. The most frequent of them is the word's ``form`` if it occurs at least
    ``ratio`` times as often (more than once); ``root`` is where the forms end, the word itself without one.

    Null and empty texts have no words; repeated rows count each time. Other columns are not read.
    """
    seen = cut_lineage(count_words(documents, text_column, least_letters).filter(F.col("n") >= least_count))
    near = seen.join(near_words(seen), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    near = cut_lineage(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"),
    ))
    roots = follow(near.filter("form is not null"))
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
