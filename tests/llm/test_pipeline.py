"""Stages of the corpus pipeline on odd rows, and all of them in a row. All texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def rows_of(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_near_copies_go_whatever_their_ids(spark):
    text, other = (" ".join(f"{w}{k}" for k in range(60)) for w in "ab")
    docs = spark.createDataFrame([(None, text + " end"), (5, text), (5, text), (5, other), (7, other + " end")], SCHEMA)
    assert rows_of(corpus_pipeline.drop_near_copies(spark, docs, "")) == [(5, text), (5, other)]


def test_leaks_go_and_clean_rows_of_the_same_id_stay(spark, tmp_path):
    item = "What is the tallest tower of the old harbour town ? It is the north light house"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leak, clean = "before it " * 50 + item + " after it" * 50, "nothing of that kind"
    docs = spark.createDataFrame([(7, leak), (7, clean), (None, leak), (None, clean)], SCHEMA)
    assert rows_of(corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))) == [(7, clean), (None, clean)]


COLUMNS = "doc_id long, text string, n_chars long, row string"
ITEM = "What is the tallest tower of the old harbour town ? It is the north light house"


@pytest.fixture
def corpus(spark, tmp_path):
    """A folder with rated junk and prose, one near copy, one leak and one text with a made-up address."""
    prose = lambda k: " ".join(f"prose{(k * 7 + j * j) % 97}" for j in range(60))
    rated = [(k, prose(k) if k % 2 else f"$$ {k} zz## " * 20) for k in range(100, 160)]
    own = [(1, prose(1) + " first of two"), (2, prose(1) + " first of two"), (3, prose(30) + " " + ITEM + " " + prose(31)),
           (4, prose(50) + " write to a.b@c.org"), (5, "$$ 5 zz## " * 20)]
    docs = [(i, t, len(t), f"r{i}") for i, t in own + rated]
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    save(docs, COLUMNS, "documents")
    save([(i, i % 2, 0) for i, _ in rated], "doc_id long, quality int, toxic int", "labels")
    save([(1, ITEM)], "item_id long, text string", "benchmark")
    return str(tmp_path)


def test_whole_pipeline(spark, corpus):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, corpus).collect()}
    assert 1 in got and 4 in got and not {2, 3, 5} & set(got)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = np.frombuffer(got[4].ids, "<u4").tolist()
    assert len(ids) == got[4].n_tokens
    text = library.decode(ids, skip_special_tokens=False)
    assert "email" in text and "c.org" not in text


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_keeps_columns_and_takes_an_empty_table(spark, corpus, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = spark.createDataFrame([(4, "some prose1 prose2 prose3", 25, "own value"), (None, None, None, None)], COLUMNS)
    out = stage(spark, docs, corpus)
    assert stage(spark, docs.limit(0), corpus).count() == 0
    if name != corpus_pipeline.STAGES[-1][0]:
        assert out.columns == docs.columns
        assert {r.row for r in out.collect()} <= {"own value", None}


def test_token_ids_come_with_the_text_that_they_decode_to(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.createDataFrame([(1, "Some plain words, and 12 more."), (2, "naïve “quotes” 漢字"), (3, None)], SCHEMA)
    for r in corpus_pipeline.encode_tokens(spark, docs, "").collect():
        assert r.decoded == library.decode(np.frombuffer(r.ids, "<u4").tolist(), skip_special_tokens=False)
