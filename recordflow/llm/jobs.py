"""The operators applied to the tables of a corpus folder.

Every job takes ``(spark, folder)``, reads whole tables and returns one
DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import (fingerprints, language_id, mixing, near_dedup, packing, personal_data,
                            quality, repeats, sharding, toxicity, url_rules)

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"),
             ("example.com/de/", "block"), ("org/fr/", "allow"))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of the documents by source weight takes of each document."""
    return mixing.mix_plan(read(spark, folder, "documents"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    return url_rules.judge_urls(read(spark, folder, "pages"), url_rules.rule_table(spark, URL_RULES))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of near equal bytes, and its slot there."""
    placed = sharding.shard_documents(read(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one to keep."""
    return near_dedup.near_duplicates(read(spark, folder, "documents"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that stand earlier."""
    return repeats.remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in the sequences."""
    pieces = packing.token_pieces(read(spark, folder, "documents"), tokenizer_path())
    summed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(summed).select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                       "sequence_id", "offset")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it."""
    return fingerprints.fingerprint_edits(read(spark, folder, "documents"))


def group_fingerprinted_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, found by joining bands of the
    fingerprints and confirmed on the full texts."""
    return fingerprints.near_copies(read(spark, folder, "documents"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures and the quality verdict of every document. Documents that
    are labelled good are the trusted ones."""
    trusted = read(spark, folder, "labels").where("quality = 1")
    return quality.judge_quality(read(spark, folder, "documents"), trusted)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the fixed
    patterns find, and all spans."""
    found = personal_data.find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda span: span["base"])
    count = lambda kind: F.size(F.filter("spans", lambda span: span["base"] & (span["kind"] == kind)))
    return found.select(
        "doc_id", *(count(kind).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from its text, the language declared for it
    and its source."""
    found = language_id.identify(read(spark, folder, "documents").select("doc_id", "text", "lang", "source"),
                                 F.col("text"), F.col("lang"), F.col("source"))
    return found.select("record.doc_id", "language", "probability", "kept")


def identify_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from its text, the language its markup
    declares, its host and the host's suffix."""
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    declared = F.nullif(F.regexp_extract("html", r"""(?i)<html[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1), F.lit(""))
    host = url_rules.host(F.col("url"))
    found = language_id.identify(read(spark, folder, "pages"), text, declared, host,
                                 F.substring_index(host, ".", -1))
    return found.select("record.page_id", "language", "probability", "kept")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. Labels are learnt from four fifths of the
    documents; the rest is held out to measure the classifier."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read(spark, folder, "documents")
    learnt = read(spark, folder, "labels").where(~held_out)
    return toxicity.score_toxicity(docs, learnt).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold", "flagged")
