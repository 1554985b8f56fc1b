"""The voters and the lookup of labelled documents, on invented texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reviewlake.llm import labelled, toxicity
from reviewlake.llm.text import text_blocks


def test_patterns_around_insults_are_told_apart():
    texts = ["the idiot left", "you are idiot", "an IDIOT left", "idiot and moron", "what an idiot!!! he", "you there", "", "go! an idiot", "idiot"]
    lexicon = np.sort(toxicity._insults())
    votes, text, entry = toxicity.cast_votes(next(text_blocks(pa.array(texts))), lexicon, toxicity.voters(lexicon))
    patterns = [[int(v) >> (toxicity.LEXICON_VOTERS + k) & 1 for k in range(4)] for v in votes]
    none = [0, 0, 0, 0]
    assert patterns == [none, [1, 0, 0, 0], [0, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1], none, none, none, none]
    assert text.tolist() == [0, 1, 2, 3, 3, 4, 7, 8]
    assert [bool(v & (1 << (toxicity.LEXICON_VOTERS - 1))) for v in votes] == [True] * 5 + [False] * 2 + [True] * 2


def test_members_are_exact_where_ids_share_marks(spark, monkeypatch):
    monkeypatch.setattr(labelled, "ID_BITS", 256)
    docs = spark.range(2000).select(F.col("id").cast("int").alias("doc_id"), F.lit("t").alias("text"), F.lit(1).alias("place"))
    docs = docs.union(docs.where("doc_id < 10")).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("int")))
    ids = spark.range(0, 4000, 40).select(F.col("id").alias("doc_id"))
    found = labelled.members(docs, ids.union(ids).union(spark.sql("SELECT CAST(null AS bigint)")))
    assert found.columns == ["doc_id", "text"]
    assert sorted(r.doc_id for r in found.collect()) == sorted([*range(0, 2000, 40), 0])
    assert labelled.members(docs, ids.limit(0)).count() == 0


def test_a_word_in_copies_of_one_text_counts_once(spark):
    texts = [f"{i} words around the waterfall in front of us" for i in range(9)] + ["waterfall", None, "a waterfall"]
    docs = spark.createDataFrame([(t or "",) for t in texts], "text string")
    waterfall = toxicity._hashes(["waterfall"]) << np.uint64(2)
    rows = toxicity.contexts(docs, waterfall).collect()
    assert len(rows) == 11 and len({r.before for r in rows}) == 3 and len({r.after for r in rows}) == 3
