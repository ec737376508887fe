"""Spelling groups, the address filter and the dataset manifest against plain Python on made-up rows."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from kontor.llm import manifest, spelling, url_filter
from kontor.llm.url_filter import Rule

RNG = random.Random(5)
STEMS = ["".join(RNG.choice("aberétß") for _ in range(RNG.randint(5, 9))) for _ in range(40)]


def _variant(word):
    at = RNG.randrange(len(word))
    return RNG.choice([word, word, word, word[:at] + word[at + 1 :], word[:at] + "ö" + word[at:], word[:at] + "a" + word[at + 1 :]])


WORD_TEXTS = [" ".join(_variant(RNG.choice(STEMS)) for _ in range(400)) for _ in range(12)]
WORD_TEXTS += [None, "", "x" * 300_000, "Großer Ärger, großer ärger! " * 6, "ΑΒΓδεζηθ 日本語 " * 9, "straße×straße " * 7]
WORD_TEXTS += ["aaaaaa " * 60 + "aaaaaaa " * 6 + "aaaaab " * 6] * 2


def _plain_variants(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    seen = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    out, forms = {}, {}
    for word, n in seen.items():
        others = [w for w in seen if near(word, w)]
        best = min(others, key=lambda w: (-seen[w], w), default=None)
        form = best if best and seen[best] >= 5 * n else None
        forms[word] = form
        out[word] = [n, len(others), form, seen.get(form)]
    for word, row in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        row.append(root)
    return out


def test_spelling_variants_equal_brute_force(spark):
    rows = [(t, 1, "w") for t in WORD_TEXTS]
    texts = spark.createDataFrame(rows, "text string, n int, word string")
    found = {r.word: [r.n, r.n_near, r.form, r.form_n, r.root] for r in spelling.spelling_variants(texts).collect()}
    expected = _plain_variants(WORD_TEXTS)
    assert found == expected
    assert any(row[2] for row in found.values()) and found["großer"][0] == 12
    assert spelling.spelling_variants(texts.limit(0)).count() == 0


def test_forms_are_followed_to_the_end(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(13)], "word string, form string")
    assert {r.root for r in spelling.follow(chain).collect()} == {"w13"}


RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]
PAGES = [
    ("http://WWW.Example.com/en/x", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
    ("https://m.example.com/en/?q#f", "m.example.com", "/en/", "example.com/en/", "block"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com?a=/en/", "example.com", "", None, "allow"),
    ("https://notexample.org/bad", "notexample.org", "/bad", None, "allow"),
    ("http://www.listed.org:80/bad/?utm_source=x&b=2&a=1#top", "www.listed.org:80", "/bad/", None, "block"),
    ("https://listed.org/bad?a=1&b=2", "listed.org", "/bad", None, "block"),
    ("https://listed.org/bad?a=1&b=3", "listed.org", "/bad", None, "allow"),
    ("https://listed.com/bad", "listed.com", "/bad", "com/", "allow"),
    ("no address", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
]
LISTED = ["https://listed.org/bad?b=2&a=1", "https://listed.org/bad?b=2&a=1", "http://listed.com/bad", None, "no address"]


@pytest.mark.parametrize("per_block", [48, 1])
def test_urls_are_judged_by_rule_then_by_list(spark, monkeypatch, per_block):
    monkeypatch.setattr(url_filter, "PER_BLOCK", per_block)
    pages = spark.createDataFrame([(p[0], i, "r") for i, p in enumerate(PAGES * 2)], "url string, page_id long, rule string")
    listed = spark.createDataFrame([(u,) for u in LISTED], "url string")
    found = url_filter.judge_urls(pages, listed, RULES)
    assert [tuple(r)[1:] for r in found.orderBy("page_id").collect()] == [p[1:] for p in PAGES * 2]
    without = url_filter.judge_urls(pages, listed.limit(0), [])
    assert {r.verdict for r in without.collect()} == {"allow"} and without.count() == len(PAGES) * 2
    assert url_filter.judge_urls(pages.limit(0), listed, RULES).count() == 0


def test_the_filter_passes_every_listed_address_and_few_others(spark):
    addresses = spark.range(20_000).select(F.concat(F.lit("a.org/"), F.col("id")).alias("address"))
    own = addresses.filter("cast(substring(address, 7) as int) < 5000")
    blocks = 5000 // url_filter.PER_BLOCK
    marked = url_filter.mark_possible(addresses, url_filter.bloom_blocks(own, blocks), blocks)
    passed = marked.filter("possible").select("address")
    assert own.exceptAll(passed).isEmpty()
    assert passed.count() < 5000 + 15_000 * 0.03


def _hash(texts):
    return sha256("".join(texts).encode()).hexdigest()


def _levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([_hash(out[-1][i : i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def test_every_proof_leads_to_the_root(spark):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "big": 4097 + 40, "é": 257}
    rows = [(name, i, "node") for name, size in sizes.items() for i in range(size)] + [("a", None, "x"), ("a", 3, "node")]
    RNG.shuffle(rows)
    table = spark.createDataFrame(rows, "name string, id long, place string").repartition(7)
    leaf = manifest.digest(F.col("name"), F.col("id"), F.col("place"))
    tree = manifest.build(table.select("name", "id", leaf.alias("leaf")), "name", ["id"])

    sized = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for name in sizes:
        own = sorted((r for r in rows if r[0] == name), key=lambda r: (r[1] is not None, r[1] or 0))
        trees[name] = _levels([_hash(map(sized, r)) for r in own])
    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    assert tree.root == _levels([trees[name][-1][0] for name in names])[-1][0]
    found = tree.proofs().select(
        "name", "place", "node", "subroot", manifest.fold(F.col("node"), F.col("path")).alias("root"), F.size("path").alias("steps")
    ).collect()
    assert len(found) == len(rows)
    for row in found:
        own = trees[row.name]
        assert (own[0][row.place], own[-1][0], tree.root) == (row.node, row.subroot, row.root)
        assert row.steps == len(own) - 1 + 1


def test_manifest_of_few_rows(spark):
    empty = spark.createDataFrame([], "name string, id long, leaf string")
    tree = manifest.build(empty, "name", ["id"])
    assert tree.root is None and tree.proofs().count() == 0
    one = spark.createDataFrame([(None, None, "ab")], "name string, id long, leaf string")
    tree = manifest.build(one, "name", ["id"])
    assert tree.root == "ab" and tree.proofs().first()["path"] == []
