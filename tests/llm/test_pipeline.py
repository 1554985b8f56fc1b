"""The stages of the corpus pipeline on a small table of invented documents."""

import random

import pytest

import corpus_pipeline

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def prose(seed: int, n: int = 120) -> str:
    source = random.Random(seed)
    return " ".join(source.choice(WORDS) for _ in range(n))


# Invented texts; the number in document 7 has the form of a phone number.
TEXTS = {
    0: None, 1: "", 2: "too short", 3: "same words again and again\n" * 30, 4: prose(4), 5: prose(4) + " end",
    6: prose(6), 7: prose(7) + " 212-555-0147", 8: prose(8), 9: prose(9, 40).replace(" ", "ung ") + "ung",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables whose documents repeat a row and have columns named like those that the operators add."""
    root = tmp_path_factory.mktemp("tables")
    columns = "doc_id long, text string, lang string, source string, n_chars long, kept string, copies string, n_replaced string, decoded string, _bucket string"
    rows = [(i, t, "de" if i == 9 else "en", "web", len(t or ""), "k", "c", "r", "d", "b") for i, t in TEXTS.items()]
    spark.createDataFrame([*rows, rows[6]], columns).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i > 3), 0) for i in TEXTS]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


def test_every_stage_takes_effect(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    rows = result.collect()
    assert {r.doc_id for r in rows} == {4, 6, 7, 8, 9}
    assert all(r.round_trip and (r.kept, r.copies, r.n_replaced, r.decoded, r._bucket) == ("k", "c", "r", "d", "b") for r in rows)
    texts = {r.doc_id: r.text for r in rows}
    assert texts[7] != TEXTS[7] and len(texts[7]) == len(TEXTS[7])
    assert all(texts[i] == TEXTS[i] for i in (4, 6, 8, 9))
    # Four English documents of 120 words stand for half of the mix, so a fifth of it, the German
    # share, takes 192 words: the German document of 40 words is repeated four or five times.
    times = {i: sum(r.doc_id == i for r in rows) for i in texts}
    assert times[6] == 1 and times[9] in (4, 5)


def test_stages_return_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).dtypes == docs.dtypes
        assert stage(spark, docs.limit(0), folder).count() == 0
