"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage is a function of (spark, docs, folder), where ``folder`` holds the tables that
a stage learns from. What a stage returns is written and read again as the documents of
the next one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from millwright.llm.common import stored
from millwright.llm.queries import labelled_domains, tokenizer_file, toxicity_model, with_token_counts
from millwright.session import fresh_folder
from millwright.sources.tables import read_table

#: Token shares of the mix. Every document stays at least once, so good text is repeated.
MIX = {"good": 0.8, "poor": 0.2}


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity model doesn't reject."""
    scored = toxicity.score(docs, toxicity_model(docs, read_table(spark, folder, "labels")))
    return scored.where("predicted = 0").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    index = exact_dedup.DigestIndex(spark, fresh_folder(spark, "digest-index"))
    return exact_dedup.mark_copies(docs, index, carry=True).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.mark_near_copies(docs, carry=True).where("kept").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated until good and poor text have their target shares."""
    model = mixing.fit_domains(labelled_domains(docs, read_table(spark, folder, "labels")), list(MIX))
    mixed = mixing.mix_to_targets(with_token_counts(docs), model, list(MIX.values()), least_rate=1.0, carry=True)
    return mixing.repeated_to_rate(mixed).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in place of their texts."""
    return bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
