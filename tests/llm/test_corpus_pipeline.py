"""Every stage of the corpus pipeline on small made-up documents: what it drops, what it keeps, and odd rows."""

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
VOCABULARY = {"en": "the house and garden with those things over there", "de": "das haus und garten mit diesen dingen dort drüben", "nl": "het huis een tuin van deze dingen daar ginds"}


def _text(lang: str, words: int, rng: random.Random) -> str:
    return " ".join(rng.choice(VOCABULARY[lang].split()) + rng.choice(["", "", "a", "o", "u"]) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """300 documents in three languages; every fifth is shouted symbols, marked as bad."""
    rng, root = random.Random(1), str(tmp_path_factory.mktemp("corpus"))
    rows = []
    for i in range(300):
        lang = list(VOCABULARY)[i % 3]
        text = _text(lang, 80, rng)
        rows.append((i, text.upper() + " ###!!" * 30 if i % 5 == 0 else text, lang, "s", len(text)))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] % 5 > 0), 0) for r in rows], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, rows[1][1][:200])], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def _ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_bad_documents_go(spark, folder, docs):
    kept = P.good_quality(spark, docs, folder)
    assert kept.columns == docs.columns and _ids(kept) == [i for i in range(300) if i % 5]


def test_all_learned_languages_stay(spark, folder, docs):
    odd = spark.createDataFrame([(900, None, "en", "s", 0), (901, "123 456 !", None, "s", 9)], SCHEMA)
    assert _ids(P.known_language(spark, docs.union(odd), folder)) == list(range(300))
    assert _ids(P.known_language(spark, docs, folder, ["nl"])) == list(range(2, 300, 3))


def test_one_of_each_group_stays(spark, folder, docs):
    text = docs.where("doc_id = 6").first().text
    copies = spark.createDataFrame([(700, text, "de", "t", 1), (3, text + " and more", "de", "t", 1), (701, text.upper(), None, None, None), (None, text, None, None, None)], SCHEMA)
    rows = docs.where("doc_id % 5 > 0 and doc_id <> 3").union(copies)
    kept = P.without_near_duplicates(spark, rows.union(rows.limit(20)), folder)
    assert _ids(kept) == [i for i in range(300) if i % 5 and i != 6]


def test_benchmark_passages_go(spark, folder, docs):
    assert _ids(P.without_benchmarks(spark, docs, folder)) == [i for i in range(300) if i != 1]


def test_whole_pipeline_and_empty_tables(spark, folder, docs):
    packed = P.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == {i for i in range(300) if i % 5 and i != 1}
    for _, stage in P.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0
