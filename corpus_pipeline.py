"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the documents that the stage
before it kept, with the columns ``doc_id, text, lang, source, n_chars``, and
returns what it keeps; the last returns the packed pieces. ``run`` writes each
stage's result to the session's checkpoint folder and reads it back, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import jobs, language_id, mixing, near_dedup, packing, personal_data
from recordflow.sources.scratch import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages, with ``lang`` set to it."""
    found = language_id.identify(docs.select(*COLUMNS), F.col("text"), F.col("lang"), F.col("source"))
    return found.where("kept").select("record.doc_id", "record.text", F.col("language").alias("lang"),
                                      "record.source", "record.n_chars")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs.select(*COLUMNS))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    clean = personal_data.redact(docs.select(*COLUMNS))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mix_documents(docs.select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document's pieces and their places in the sequences."""
    return packing.pack(packing.token_pieces(docs, jobs.tokenizer_path()))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
