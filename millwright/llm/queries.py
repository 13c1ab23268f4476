"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm import bpe, exact_dedup, graph_ann, line_dedup, mixing, near_dedup, packing, phrases, pii, token_store, toxicity, vector_codes, warc
from millwright.llm.common import labelled_texts, stored
from millwright.session import fresh_folder
from millwright.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more documents share, as digests."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs, min_documents=10, min_length=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with equal text stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    index = exact_dedup.DigestIndex(spark, fresh_folder(spark, "digest-index"))
    return exact_dedup.mark_copies(docs, index)


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents encoded with the word tokenizer and decoded again, as digests."""
    path = tokenizer_file("word_bpe_49k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, path, decode=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as binary token shards and read back from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    written = token_store.write_tokens(docs, fresh_folder(spark, "token-shards"), tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_tokens(spark, stored(written, "token-shard-list"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of them, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The model fitted on about 10,000 labelled documents of each class at most, none of them held out."""
    return toxicity.train(labelled_texts(docs, labels.where(~held_out()), "toxic", 10_000))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC archives and read back: type, size and digest of each record."""
    files = stored(warc.write_archives(read_table(spark, folder, "pages"), fresh_folder(spark, "archives")), "archive-list")
    records = warc.read_archives(spark, files, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return graph_ann.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of near copies it belongs to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_dedup.mark_near_copies(docs, width=4, percent=80)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit_judge(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, pii.KINDS), F.sha2(pii.span_list("base_spans"), 256).alias("base_sha256"), pii.span_list("spans").alias("spans")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).drop("token_ids")


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors as eight codes each, with what is lost by vector and by label."""
    coded, books = vector_codes.encode_vectors(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(books.digest_text().encode()).hexdigest()
    return vector_codes.with_group_errors(stored(coded.select("vec_id", "label", "codes", "error"), "coded-vectors"), "label").select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", F.col("group_error").alias("label_error"), F.lit(digest).alias("codebooks_sha256")
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two or three words that hold together most tightly in each language."""
    return phrases.collocations(read_table(spark, folder, "documents").select("lang", "text"))


#: Share of each domain's tokens in the training mix.
TARGET_MIX = {"good": 0.9, "poor": 0.08, "toxic": 0.02}


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """About 5,000 labelled documents of each domain at most as (id, text, domain): toxic, or good or poor by their quality."""
    domain = F.when(labels.toxic == 1, "toxic").when(labels.quality == 1, "good").when(labels.quality == 0, "poor")
    return labelled_texts(docs, labels.select("doc_id", domain.alias("domain")), "domain", 5_000).withColumnRenamed("doc_id", "id")


def with_token_counts(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``n_tokens``, counted with the word tokenizer."""
    return bpe.count_tokens(docs, tokenizer_file("word_bpe_49k.json"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rate in a mix with the target shares of good, poor and toxic text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = mixing.fit_domains(labelled_domains(docs, read_table(spark, folder, "labels")), list(TARGET_MIX))
    return mixing.mix_to_targets(with_token_counts(docs), model, list(TARGET_MIX.values()))
