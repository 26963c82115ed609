"""Every stage of the corpus pipeline on a table with null ids, repeated rows, empty texts and columns named like internal ones."""

import random

import pytest

import corpus_pipeline as pipeline
from motorlens.llm.near_copies import find_near_copies
from motorlens.session import scratch_path

WORDS = [a + b for a in ("wal", "tor", "min", "sel", "gra", "fen", "dol") for b in ("ka", "mi", "ros", "ten", "ul", "er", "ing", "o")]
EXTRA = ("rank", "paths", "edges", "branching", "key", "n_words", "span_starts", "others", "document", "size", "id", "best", "a b")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{name}` string" for name in EXTRA)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(9)
    prose = lambda n: " ".join(rnd.choices(WORDS, k=n))
    near = prose(200)
    texts = [(i, prose(120)) for i in range(60)] + [(None, prose(120)) for _ in range(20)]
    texts += [(100, near), (100, near), (101, near + " end"), (None, near), (None, texts[70][1]), (102, texts[3][1]), (103, None), (104, " "), (104, " "), (None, None)]
    texts += [(105, f"{prose(50)} {texts[0][1]} {prose(50)}"), (106, "#$% @! " * 100)]
    return [(i, t, "en" if (i or 0) % 9 else None, f"s{(i or 0) % 3}", len(t or ""), *(f"{name} of {i}" for name in EXTRA)) for i, t in texts]


@pytest.fixture(scope="module")
def folder(spark, rows):
    path = scratch_path(spark, "pipeline-test")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(rows[5][1].split()[20:40])), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def key(row):
    return [(x is not None, x) for x in row]


def test_quality_keeps_rows_as_they_are(spark, rows, folder):
    got = pipeline.keep_good_texts(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    kept = sorted((tuple(r) for r in got.collect()), key=key)
    assert got.columns[5:] == list(EXTRA)
    prose = [r for r in rows if r[1] and "wal" in r[1] or r[1] and "tor" in r[1]]
    assert all(r in rows for r in kept) and len(kept) > 0.8 * len(prose)
    assert sum(r[0] is None for r in kept) > 10 and sum(r[0] == 100 for r in kept) == 2 and not [r for r in kept if r[0] in (103, 104, 106)]


def test_one_row_of_each_class_stays(spark, rows, folder):
    got = [tuple(r) for r in pipeline.keep_first_copies(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()]
    expected = {r for r in rows if r[0] not in (101, 102)} - {r for r in rows if r[0] is None and r[1] == rows[80][1]}
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_links_of_repeated_rows(spark):
    text = " ".join(WORDS * 3)
    for ids in ((1, 1, 2), (None, None, None)):
        docs = spark.createDataFrame([(ids[0], text), (ids[1], text), (ids[2], text + " more")], "doc_id long, text string")
        assert [(r["class_id"], r["n_links"]) for r in find_near_copies(docs).collect()] == [(ids[0], 2)] * 3


def test_cut_passages_and_their_other_columns(spark, rows, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (pipeline.cut_repeats, pipeline.cut_benchmarks):
        got = stage(spark, docs, folder)
        assert got.schema == docs.schema
        new = [tuple(r) for r in got.collect()]
        assert len(new) >= len([r for r in rows if (r[1] or "").strip()]) - 2
        assert all((r[0], *r[2:4], *r[5:]) in {(x[0], *x[2:4], *x[5:]) for x in rows} and r[4] == len(r[1]) for r in new)
        if stage is pipeline.cut_repeats:
            assert 102 not in {r[0] for r in new} and {r[0]: len(r[1].split()) for r in new}[105] == 100
        else:
            assert {r[0]: len(r[1].split()) for r in new}[5] == 100


def test_the_mix_takes_repeated_rows_once(spark, rows, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = pipeline.mix(spark, docs, folder).collect()
    distinct = {(r[0], r[1], r[3]) for r in rows}
    assert sum(r["words"] for r in got) == pytest.approx(1.5 * sum(len((t or "").split()) for _, t, _ in distinct), abs=5)
    assert len({(r["position"], r["doc_id"], r["text"], r["first_word"]) for r in got}) == len(got)


def test_whole_pipeline_and_empty_table(spark, folder):
    assert pipeline.run(spark, folder).count() > 50
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
