"""Each stage of the corpus pipeline on made-up documents: what goes, what stays, and odd rows."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(11)
WORDS = ["".join(RNG.choice("aeinorst") for _ in range(RNG.randint(3, 8))) for _ in range(900)]


def _prose(count):
    return " ".join(RNG.choice(WORDS) for _ in range(count))


CLEAN = [_prose(RNG.randint(30, 90)) for _ in range(150)]
ITEM = _prose(30)
PASSAGE = "\n".join(_prose(9) for _ in range(8))
ODD = [(None, CLEAN[0] + " and more of it", "en"), (900, None, None), (901, "", "en"), (902, "short", "xx")]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 1, 0) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def clean(spark):
    return [(i, t, "en") for i, t in enumerate(CLEAN)]


def _after(spark, stage, rows, tables):
    docs = _docs(spark, rows)
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    assert stage(spark, docs.limit(0), tables).count() == 0
    return [(r.doc_id, r.text, r.lang) for r in kept.collect()]


def test_bad_quality_goes(spark, tables, clean):
    bad = [(500 + i, "#$%XQ" * 30, "en") for i in range(5)]
    kept = _after(spark, pipeline.keep_good_quality, [*clean, *ODD, clean[3], *bad], tables)
    assert not {r[0] for r in kept} & {r[0] for r in bad}
    assert len(kept) >= 0.97 * (len(clean) + 5) and {900, 901} <= {r[0] for r in kept}


def test_repeated_passages_are_cut(spark, tables, clean):
    rows = [(600 + i, f"{CLEAN[i]}\n{PASSAGE}\n{CLEAN[-i - 1]}", "en") for i in range(4)] + [(700, PASSAGE, "en")]
    kept = dict((r[0], r[1]) for r in _after(spark, pipeline.remove_repeated_lines, [*rows, *ODD], tables))
    assert kept[600] == rows[0][1] and 700 not in kept and {900, 901, 902, None} <= set(kept)
    assert all(kept[600 + i] == f"{CLEAN[i]}\n{CLEAN[-i - 1]}" for i in (1, 2, 3))


def test_one_of_similar_stays(spark, tables, clean):
    rows = [*clean[:60], *ODD, clean[3], clean[3], (None, CLEAN[5], "en"), (800, CLEAN[0] + " and more of it too", "en")]
    kept = _after(spark, pipeline.keep_one_of_similar, rows, tables)
    texts = [r[1] for r in kept]
    assert texts.count(CLEAN[3]) == texts.count(CLEAN[5]) == 1
    assert sum((t or "").startswith(CLEAN[0]) for t in texts) == 1
    assert len(kept) == 60 + 3


def test_benchmark_passages_go(spark, tables, clean):
    rows = [*clean[:20], *ODD, (810, f"{CLEAN[1]} {ITEM} {CLEAN[2]}", "en"), (None, ITEM, "en"), clean[3]]
    kept = _after(spark, pipeline.drop_contaminated, rows, tables)
    assert len(kept) == 20 + 4 + 1 and not any(ITEM in (r[1] or "") for r in kept)


def test_run_keeps_clean_documents_and_encodes_them(spark, tables, clean, scratch):
    _docs(spark, [*clean, *ODD, clean[3]]).write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    found = {r.doc_id: r for r in pipeline.run(spark, scratch).collect()}
    assert len(found) >= 0.97 * len(clean) and found[900].n_tokens == found[901].n_tokens == 2
    assert all(r.decoded == (CLEAN[i] if i is not None and i < 150 else r.decoded) for i, r in found.items())
