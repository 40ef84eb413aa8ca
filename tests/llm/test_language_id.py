import random

from corpora import DOCUMENTS
from pyspark.sql import functions as F

from recordflow.llm import language_id

# Syllables of three invented languages.
SYLLABLES = {"aa": ("ka", "to", "mi", "ru", "se"), "ee": ("sch", "ung", "ver", "ein", "ost"),
             "ii": ("él", "ión", "qua", "ña", "dor")}


def text(rng: random.Random, language: str, words: int = 30) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 5))) for _ in range(words))


def identify(docs):
    return language_id.identify(docs, F.col("text"), F.col("lang"), F.col("source"))


def test_texts_outweigh_missing_and_wrong_declarations(spark):
    rng = random.Random(9)
    truth, rows = {}, []
    for i in range(900):
        truth[i] = rng.choice("aei") * 2
        said = rng.choices([truth[i], None, rng.choice("aei") * 2], [8, 1, 1])[0]
        rows.append((i, text(rng, truth[i]), said, "host" + truth[i][0], None))
    for i in range(900, 920):  # no language: evenly drawn characters
        rows.append((i, "".join(chr(rng.randrange(33, 0x2000)) for _ in range(300)), "aa", "hosta", None))
    found = {r["record"]["doc_id"]: r for r in identify(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert len(found) == len(rows)
    right = sum(found[i]["language"] == truth[i] and found[i]["kept"] for i in truth)
    assert right >= 0.99 * len(truth)
    assert not any(found[i]["kept"] for i in range(900, 920))


def test_an_empty_text_leans_on_its_host(spark):
    rng = random.Random(10)
    rows = [(i, text(rng, lang), lang, lang + ".host", None) for i in range(200) for lang in ("aa", "ee")]
    rows += [(1000, "", None, "ee.host", None), (1001, None, None, "aa.host", None)]
    found = identify(spark.createDataFrame(rows, DOCUMENTS)).where("record.doc_id >= 1000").collect()
    assert {r["record"]["doc_id"]: r["language"] for r in found} == {1000: "ee", 1001: "aa"}


def test_a_rare_language_is_known_by_its_few_records(spark):
    rng = random.Random(12)
    rows = [(i, text(rng, lang), lang, "host", None) for i in range(600) for lang in ("aa", "ee")]
    rows += [(1000 + i, text(rng, "ii", 100), "ii" if i < 8 else None, "host", None) for i in range(10)]
    found = identify(spark.createDataFrame(rows, DOCUMENTS)).where("record.doc_id >= 1000").collect()
    assert [(r["language"], r["kept"]) for r in found] == [("ii", True)] * 10


def test_junk_declarations_change_nothing(spark):
    """Thousands of declared values that are no language, and codes with a region."""
    rng = random.Random(13)
    rows = [(i, text(rng, lang), said, "host", None) for i in range(300)
            for lang, said in (("aa", "AA-dj"), ("ee", "ee_GH"))]
    rows += [(1000 + i, text(rng, "ii", 100), "ii" if i < 8 else None, "host", None) for i in range(10)]
    junk = [(2000 + i, text(rng, "aa", 8), f"junk{i // 5}" if i % 2 else "qq", "host", None) for i in range(5000)]
    frame = identify(spark.createDataFrame(rows + junk, DOCUMENTS))
    found = {r["record"]["doc_id"]: r["language"] for r in frame.collect() if r["record"]["doc_id"] >= 1000}
    assert set(found.values()) == {"aa", "ii"}
    assert [i for i, language in found.items() if language == "ii"] == list(range(1000, 1010))
    assert len(frame._jdf.queryExecution().optimizedPlan().toString()) < 50_000


def test_texts_are_judged_once(odd_documents):
    kept = identify(odd_documents).where("kept").select("record.text", "language")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_odd_rows(odd_documents, no_documents):
    found = identify(odd_documents)
    assert found.count() == odd_documents.count()
    assert found.where("language is null or kept is null or not probability between 0 and 1").isEmpty()
    assert identify(no_documents).isEmpty()
    unknown = identify(odd_documents.withColumn("lang", F.lit(None).cast("string")))
    assert unknown.count() == odd_documents.count()
