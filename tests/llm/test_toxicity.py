import random

import numpy as np
import pyarrow as pa
from corpora import DOCUMENTS, sentence
from pyspark.sql import functions as F

from recordflow.llm import toxicity


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(13)
    rows, labels = [], []
    for i in range(1500):
        words = sentence(rng, rng.randrange(20, 80)).split()
        toxic = int(rng.random() < 0.3)
        if toxic:  # a phrase of invented insults somewhere in the text
            words.insert(rng.randrange(len(words)), rng.choice(("grubble you", "vile snorker", "drop snorker")))
        rows.append((i, " ".join(words), "en", None, None))
        labels.append((i, toxic))
    docs = spark.createDataFrame(rows, DOCUMENTS)
    truth = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    scores = toxicity.score_toxicity(docs, truth.where("doc_id < 1000")).where("doc_id >= 1000")
    right = scores.join(truth, "doc_id").where((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count()
    assert right >= 0.97 * 500


def test_odd_rows(spark, odd_documents, no_documents):
    some = odd_documents.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    for labels in (some, some.limit(0)):
        scores = toxicity.score_toxicity(odd_documents, labels)
        assert scores.count() == odd_documents.count()
        assert scores.where("score is null or not score between 0 and 1 or flagged is null").isEmpty()
    assert toxicity.score_toxicity(no_documents, some.limit(0)).isEmpty()


def test_every_labelled_text_is_learnt_from(spark):
    """Texts of several blocks, of which one in a hundred has an invented insult."""
    rng = random.Random(3)
    count = toxicity.BLOCK_TEXTS + 500
    rows = [(i, sentence(rng, 12) + (" snorker" if i % 100 == 0 else ""), "en", None, None) for i in range(count)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    labels = docs.select("doc_id", F.col("text").endswith("snorker").cast("int").alias("toxic"))
    assert toxicity.labelled_texts(docs, labels).count() == count
    scores = toxicity.score_toxicity(docs, labels).join(labels, "doc_id")
    least, most = (scores.where(f"toxic = {t}").agg(f("score")).first()[0] for t, f in ((1, F.min), (0, F.max)))
    assert least > most
    assert scores.where("flagged != (toxic = 1)").isEmpty()


def test_a_block_is_one_short_run_of_bytes(spark):
    """Two bytes a word, in the order of the documents, however the rows arrive."""
    rows = [(i, "en" if i % 2 else None, "rain " * i + "snorker", i % 2) for i in (4, 0, 3, 1, 2)]
    texts = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, toxic int")
    vocabulary = toxicity.Vocabulary(toxicity.word_forms(toxicity.shingles.words(pa.array(["rain snorker"])))[0])
    block = toxicity._blocks(texts, vocabulary, 1).first()
    assert (block["size"], block["toxic"]) == ([1, 2, 3, 4, 5], [0, 1, 0, 1, 0])
    assert block["lang"] == [None, "en", None, "en", None]
    assert np.frombuffer(block["words"], np.uint16).tolist() == [w for n in range(5) for w in [1] * n + [2]]


def test_runs_of_texts_are_short_and_whole():
    bounds = np.array([0, 3, 3, 9, 30, 31])
    assert [run.tolist() for run in toxicity._runs(bounds, 9)] == [[0, 3, 3, 9], [9, 30], [30, 31]]


def test_few_texts_without_a_label_are_moved(spark):
    docs = spark.range(-3000, 3000).selectExpr("id AS doc_id", "'a text' AS text", "'en' AS lang")
    labels = docs.where("doc_id % 10 = 0").selectExpr("doc_id", "1 AS toxic")
    kept = {r["doc_id"] for r in toxicity._maybe_in(docs, labels).collect()}
    wanted = set(range(-3000, 3000, 10))
    assert wanted <= kept and len(kept) < len(wanted) + 10
    assert {r["doc_id"] for r in toxicity.labelled_texts(docs, labels).collect()} == wanted
