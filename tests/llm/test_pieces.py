"""SentencePiece ids and texts against the library's own, on invented texts."""

import random

import pytest
from pyspark.sql import functions as F

from reviewlake.llm import jobs, pieces

RANDOM = random.Random(6)
PARTS = [" ", "  ", "▁", "a", "the", "\n", "\t", "é", "日本", " ", "\x00", "😀", "<s>", "</s>", "<unk>", "<0x41>", "12", "'s", "　", "."]
TEXTS = [
    None, "", " ", "   ", "▁", "\n", "x" * 50_000, " " * 3000, "word " * 20_000,
    *("".join(RANDOM.choice(PARTS) for _ in range(RANDOM.choice([1, 2, 5, 40]))) for _ in range(2000)),
]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=jobs.vocabulary(name=jobs.PIECE_MODEL))


def test_ids_and_texts_equal_the_library(spark, library):
    rows = [(i, t, 0.5, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids double, _key string").repartition(3)
    path = jobs.vocabulary(name=jobs.PIECE_MODEL)
    at_once = pieces.encode(docs.union(docs.limit(5)), path, decoded="decoded")
    later = pieces.decode(pieces.encode(docs, path), path)
    assert at_once.columns == later.columns == ["doc_id", "text", "_key", "ids", "decoded"]
    assert at_once.count() == len(TEXTS) + 5
    for row in [*at_once.collect(), *later.collect()]:
        ids = library.encode(TEXTS[row.doc_id] or "")
        assert row.ids == ids and row.text == TEXTS[row.doc_id] and row._key == "x"
        assert row.decoded == (library.decode(ids) if ids else "")


def test_any_ids_are_decoded_like_the_library_does(spark, library):
    lists = [[RANDOM.randrange(32_000 if i % 2 else 262) for _ in range(RANDOM.randrange(6))] for i in range(3000)]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate([*lists, None])], "i long, ids array<int>")
    found = {r.i: r.decoded for r in pieces.decode(rows, jobs.vocabulary(name=jobs.PIECE_MODEL)).collect()}
    assert found.pop(len(lists)) is None
    assert all(found[i] == (library.decode(ids) if ids else "") for i, ids in enumerate(lists))


def test_a_full_table_starts_anew(spark, library, monkeypatch):
    model = pieces.Model(pieces.model_content(jobs.vocabulary(name=jobs.PIECE_MODEL)))
    monkeypatch.setattr(pieces, "TABLE_WORDS", 10)
    import pyarrow as pa

    from reviewlake.llm.text import text_blocks

    texts = [t or "" for t in TEXTS[9:400]]
    for block in text_blocks(pa.array(texts), 200):
        ids, bounds = pieces.encode_block(block, model)
        for i in range(block.rows):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == library.encode(texts[block.first + i])


def test_digests_of_a_folder_of_tables(spark, tmp_path, library):
    import hashlib

    docs = spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.piece_encoded_documents(spark, str(tmp_path)).orderBy(F.col("doc_id")).collect()}
    ids = library.encode("two words")

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(found[1]) == (1, len(ids), digest(",".join(map(str, ids))), digest("two words"))
    assert tuple(found[2]) == (2, 0, digest(""), digest(""))
