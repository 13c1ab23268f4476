"""The corpus pipeline stage by stage, on made-up documents."""

import random
import struct

import pytest

import corpus_pipeline
from millwright.llm.common import stored
from millwright.llm.queries import tokenizer_file

DOCUMENTS = "doc_id long, text string, lang string, source string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of documents and labels, and the ids of each kind. "grobnik" stands for an insult."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices(["ta", "ri", "mo", "len", "su", "ka", "pe", "dor"], k=3))
    rows, toxic = {}, set()
    for i in range(1, 401):
        words = [word() for _ in range(80)]
        if i % 4 == 0:
            toxic.add(i)
            for at in draw.sample(range(80), 8):
                words[at] = "grobnik"
        rows[i] = " ".join(words)
    rows |= {500 + i: rows[i].replace(" ", "  ", 3) for i in range(1, 40, 4)}
    rows |= {600 + i: rows[i] + " zzz" for i in range(2, 40, 4)}
    rows |= {700: None, 701: ""}
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", None) for i, t in rows.items()], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 3 and 1, int(i in toxic)) for i in range(1, 301)]
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder, rows, toxic


def test_every_stage_takes_effect_and_keeps_the_rest(spark, tables, tokenizers_folder):
    from tokenizers import Tokenizer

    folder, rows, toxic = tables
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name)
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "encode" or docs.columns == columns
    clean = set(rows) - toxic
    assert len(ids["toxicity"] & toxic) <= 2 and len(clean - ids["toxicity"]) <= 2
    exact = {500 + i for i in range(1, 40, 4)} | {701}
    assert ids["exact_copies"] == ids["toxicity"] - {i for i in exact if i == 701 or i - 500 in ids["toxicity"]}
    near = {i for i in range(602, 640, 4) if i - 600 in ids["exact_copies"]}
    assert ids["near_copies"] == ids["exact_copies"] - near
    assert ids["mix"] == ids["near_copies"] == ids["encode"]
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for r in docs.collect():
        want = tokenizer.encode(rows[r.doc_id] or "", add_special_tokens=False).ids
        assert bytes(r.token_ids) == struct.pack(f"<{len(want)}I", *want)


def test_empty_tables(spark, tmp_path, tokenizers_folder):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
