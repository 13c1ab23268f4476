"""Operators on empty tables, repeated rows and columns named like their results."""

import pytest
from pyspark.sql import functions as F

from millwright.llm import bpe, pii, token_store, toxicity
from millwright.llm.queries import tokenizer_file
from millwright.session import fresh_folder

SCHEMA = "doc_id long, text string, score string, token_ids string, base_spans string, proposed_spans string, row int"


@pytest.fixture(scope="module")
def docs(spark):
    # The address is made up.
    texts = [(1, "write to a@b.com"), (1, "write to a@b.com"), (2, None), (None, ""), (3, "word " * 20_000)]
    return spark.createDataFrame([(i, t, "own", "own", "own", "own", 1) for i, t in texts], SCHEMA)


def test_toxicity(spark, docs):
    # Made-up labels.
    rows = [(i, "grobnik talk" if i % 2 else "calm talk", i % 2) for i in range(40)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    found = toxicity.score(docs, model).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 and r.row == 1 and r.base_spans == "own" for r in found)
    assert len({r.score for r in found if r.doc_id == 1}) == 1
    assert toxicity.score(docs.limit(0), model).isEmpty()


def test_personal_data(docs):
    judge = pii.SpanJudge([(1.0, 1.0)], {"email": 0.5})
    found = pii.find_personal_data(docs, judge).collect()
    assert [len(r.base_spans) for r in sorted(found, key=lambda r: r.doc_id or 0)] == [0, 1, 1, 0, 0]
    assert all(r.proposed_spans == "own" and r.score == "own" for r in found)
    assert pii.find_personal_data(docs.limit(0), judge).isEmpty()
    assert pii.fit_judge(docs.limit(0)).thresholds == {}


def test_thresholds_come_from_documents_beyond_the_training_bound(spark):
    # Addresses are made up; the trees see about a fifth of the documents.
    names = ["ann", "bob.lee", "c", "dora-may", "eve7"]
    rows = [(i, f"so {names[i % 5]}{i if i % 2 else ''}@{'mail.' * (i % 3)}host.com then 5 @ 3.50 and on") for i in range(1_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    judge = pii.fit_judge(table, max_documents=200)
    assert "email" in judge.thresholds
    loose = spark.createDataFrame([(1, "so bob [at] host [dot] com came")], "doc_id long, text string")
    assert [tuple(s) for s in pii.find_personal_data(loose, judge).first().spans] == [("email", 3, 26)]


@pytest.mark.usefixtures("tokenizers_folder")
def test_tokens(spark, docs):
    from tokenizers import Tokenizer

    found = bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json"), decode=True).collect()
    assert len(found) == 5 and all(r.score == "own" and r.row == 1 for r in found)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    want = tokenizer.decode(tokenizer.encode("write to a@b.com", add_special_tokens=False).ids, skip_special_tokens=False)
    assert {r.decoded for r in found if r.doc_id == 1} == {want}
    assert bpe.encode_texts(docs.limit(0), tokenizer_file("word_bpe_49k.json")).isEmpty()
    written = token_store.write_tokens(docs.limit(0), fresh_folder(spark, "no-tokens"), tokenizer_file("byte_bpe_50k.json"))
    assert token_store.read_tokens(spark, written).select(F.count("*")).first()[0] == 0
