"""The stages of the corpus pipeline on documents made up for these tests."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    """Labelled documents: English and German prose, and insults that are labelled toxic."""
    rng = random.Random(1)
    words = {"en": "the river house town road light water stone bread market evening window".split(),
             "de": "der fluss das haus stadt weg licht wasser stein brot markt abend fenster".split()}
    prose = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    rows = [(i, prose(lang := "en" if i % 3 else "de", 60) + (" you stupid idiot moron" * 3 if i % 4 == 1 else ""), lang, "s", 1)
            for i in range(120)]
    long = prose("en", 70)
    rows += [(200, f"{prose('en', 30)} first {long} {prose('en', 10)}", "en", "s", 1), (201, f"{prose('en', 89)} then {long}", "en", "s", 1),
             (202, long, "en", "s", 1), (203, rows[0][1], "de", "s", 1), (204, None, None, None, None), (205, "", "en", "s", 0),
             (206, "12 %", "en", "s", 4), (207, "\u0434\u043e\u043c \u0438 \u0440\u0435\u043a\u0430 " * 9, None, "s", 1)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 1)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def run(spark, tables_dir, docs, stage):
    return pipeline.STAGES[stage][1](spark, docs, tables_dir)


def test_stages_keep_what_they_should(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    named = {r["doc_id"]: r["lang"] for r in run(spark, tables_dir, docs, 0).collect()}
    assert set(named) == {*range(120), 200, 201, 202, 203} and named[1] == "en" and named[3] == "de"
    clean = {r["doc_id"] for r in run(spark, tables_dir, docs, 1).collect()}
    assert not clean & set(range(1, 120, 4)) and clean >= {i for i in range(120) if i % 4 != 1} | {204, 205, 206}
    single = {r["doc_id"] for r in run(spark, tables_dir, docs, 2).collect()}
    assert single == set(range(208)) - set(range(120, 200)) - {203}
    texts = {r["doc_id"]: r for r in run(spark, tables_dir, docs, 3).collect()}
    assert 202 not in texts and 203 not in texts and len(texts[201]["text"].split()) == 90
    assert texts[201]["n_chars"] == len(texts[201]["text"]) and texts[204]["text"] is None
    packed = run(spark, tables_dir, docs, 4)
    assert packed.select("doc_id").distinct().count() == docs.count()


@pytest.mark.parametrize("stage", range(4))
def test_stages_take_empty_tables_and_clashing_columns(spark, tables_dir, stage):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    more = docs.selectExpr("*", *(f"{i} as {x}" for i, x in enumerate(["lang_pred", "_kept", "score", "kept", "component_id", "n_removed"])))
    found = run(spark, tables_dir, more, stage)
    assert found.columns == more.columns
    assert sorted(map(repr, found.select(docs.columns).collect())) == sorted(map(repr, run(spark, tables_dir, docs, stage).collect()))
    assert run(spark, tables_dir, docs.where("false"), stage).collect() == []


def test_the_whole_pipeline_packs_what_is_left(spark, tables_dir):
    packed = pipeline.run(spark, tables_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {
        *(i for i in range(120) if i % 4 != 1), 200, 201}
