"""Company groups and match reports of lists with different headers, on made-up companies."""

import logging
import random

import pytest

from helpers import tables_dir
from kontor.operators.typos import near_names

SCHEMA = "record_id long, source string, name string, name2 string, name3 string, address1 string, registry_code string"


def _parties(spark, rows):
    return spark.createDataFrame([(i, s, n, None, None, a, c) for i, s, n, a, c in rows], SCHEMA)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_typo_tolerant_search_misses_no_pair(spark):
    """Names of one to thirty letters, with up to three random edits or swapped words, against all pairs."""
    rng = random.Random(12)
    letters = "abcdeoß "
    names = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 30))) for _ in range(60)] + ["aaaaaaaa", "ab", "gmbh meier"]
    def changed(name):
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", *letters]) + name[at + rng.randint(0, 1):]
        words = name.split()
        rng.shuffle(words)
        return " ".join(words)
    left = {" ".join(n.split()) for n in names} - {""}
    right = {changed(n) for n in names * 3} - {""}
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "name string")
    found = {(r.left_name, r.right_name): r.edits for r in near_names(frame(left), frame(right)).collect()}
    in_order = lambda name: " ".join(sorted(name.split()))
    expected = {(a, b): min(_edits(a, b), _edits(in_order(a), in_order(b))) for a in left for b in right}
    assert found == {pair: edits for pair, edits in expected.items() if edits <= 2} and len(found) > 60
