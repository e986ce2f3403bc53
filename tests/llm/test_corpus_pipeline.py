"""Every stage of the corpus pipeline on small made-up documents, with odd rows and with none."""

import random

import pytest

import corpus_pipeline
from shoplake.session import fresh_work_dir

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = {"en": "the of and to in that was with for this from they have which people water through should house garden".split(),
         "de": "der die und nicht mit sich auf für über schön straße werden können zwischen häuser wasser durch garten".split()}
ODD = [(None, "the water of a text without an id", None), (900, None, "en"), (901, "", "en"), (902, " \n\t", None), (903, "12 34 !?", "en"),
       (904, "they have the water", "en"), (904, "they have the water", "en"), (905, "the people of this house " * 20_000, "en")]


def prose(seed, lang="en", n=60):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS[lang]) + r.choice(["", "", "s", "er", "ing"]) for _ in range(n)) + "."


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", None if t is None else len(t)) for i, t, lang in rows], DOCS)


@pytest.fixture(scope="module")
def location(spark):
    folder = fresh_work_dir(spark, "test-pipeline")
    items = [(1, prose(1000)), (2, None), (3, ""), (3, "")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def clean():
    return [(i, prose(i, "de" if i % 3 == 0 else "en"), "de" if i % 3 == 0 else "en") for i in range(60)]


def left(result):
    return {r.doc_id: r.text for r in result.collect()}


def test_stages_remove_what_they_are_for_and_keep_the_rest(spark, location):
    stages = dict(corpus_pipeline.STAGES)
    rows = clean()
    texts = {i: t for i, t, _ in rows}

    found = left(stages["language"](spark, documents(spark, rows + ODD), location))
    assert len(texts.keys() & found.keys()) >= 57 and not {900, 901, 902, 903} & found.keys()

    shared = prose(2000, n=55)
    passages = [(100 + i, f"{prose(100 + i)}\n{shared}\n{prose(200 + i)}", "en") for i in range(4)]
    found = left(stages["lines"](spark, documents(spark, rows + passages + ODD), location))
    assert all(found[i] == t for i, t in texts.items()) and found[900] is None
    assert [shared in found[100 + i] for i in range(4)] == [True, False, False, False]

    copies = [(100 + i, texts[i] + " water" * (i % 2), "en") for i in range(8)]
    result = stages["near duplicates"](spark, documents(spark, rows + copies + ODD), location)
    assert texts.items() <= left(result).items() and not set(range(100, 108)) & left(result).keys()

    leaks = [(100, f"{prose(300)}\n{prose(1000)}\n{prose(301)}", "en")]
    found = left(stages["benchmarks"](spark, documents(spark, rows + leaks + ODD), location))
    assert texts.items() <= found.items() and 100 not in found

    pieces = stages["packing"](spark, documents(spark, rows), location).collect()
    assert {p.id for p in pieces} == texts.keys()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_accept_odd_rows_and_empty_tables(spark, location, name, stage):
    assert stage(spark, documents(spark, []), location).count() == 0
    result = stage(spark, documents(spark, ODD), location)
    result.collect()
    assert name == "packing" or result.columns == documents(spark, []).columns
