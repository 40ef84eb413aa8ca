"""Skill tagging: requests to a chat model, label extraction from raw
responses, and applying returned labels to persons.

The model call is pluggable: any Python callable from request JSON text to
response JSON text. Calls run inside Arrow-batched ``mapInPandas`` tasks,
each task holding its share of a calls-per-second budget, so the number of
calls in flight grows with the partitions and never passes the budget.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.text import strip
from recordflow.operators.numbering import dense_index

# The three categories a model may answer.
CATEGORIES = ("automation-heavy", "web dev", "data")
PROMPT_TEMPLATE = ("Classify this person's skill set into exactly ONE category: "
                   "automation-heavy, web dev, or data. Skills: {skills}. "
                   "Reply with ONLY the category name, nothing else.")
DEFAULT_MODEL = "offline-keywords"

_RESPONSE_SCHEMA = T.StructType([
    T.StructField("choices", T.ArrayType(T.StructType([
        T.StructField("index", T.LongType()),
        T.StructField("message", T.StructType([T.StructField("content", T.StringType())])),
    ]))),
])


# Fields of a tag record as the importer receives them.
TAG_RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType())
                                  for c in ("person_id", "name", "skills", "skill_category")])


def select_taggable(persons: DataFrame) -> DataFrame:
    """Persons whose stored skills text is neither null nor empty."""
    return (persons.where(F.col("skills").isNotNull() & (F.col("skills") != ""))
            .select("person_id", "name", "skills"))


def prompt(skills: Column) -> Column:
    """The classification prompt with the skills text inserted verbatim."""
    before, after = PROMPT_TEMPLATE.split("{skills}")
    return F.concat(F.lit(before), skills, F.lit(after))


def build_requests(taggable: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """One chat request per person: ``person_id, prompt, request``. Only the
    skills go into the request, never the name or id."""
    with_prompt = taggable.select("person_id", prompt(F.col("skills")).alias("prompt"))
    message = F.struct(F.lit("user").alias("role"), F.col("prompt").alias("content"))
    request = F.to_json(F.struct(F.lit(model).alias("model"),
                                 F.array(message).alias("messages")))
    return with_prompt.select("person_id", "prompt", request.alias("request"))


def response_label(response: Column) -> Column:
    """Content of the first listed choice's message, edge whitespace removed;
    null for a null, malformed or choice-less response."""
    # Inside another object, text after the response's end is malformed too.
    held = F.concat(F.lit('[{"held":'), response, F.lit("}]"))
    parsed = F.from_json(held, T.ArrayType(T.StructType([T.StructField("held", _RESPONSE_SCHEMA)])),
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    first = F.get(F.get(parsed, 0)["held"]["choices"], 0)
    return strip(first["message"]["content"])


def extract_label(replies: DataFrame) -> DataFrame:
    """``reply_id, person_id, name, skills, label, label_valid`` per reply."""
    label = response_label(F.col("response"))
    return replies.select(
        "reply_id", "person_id", "name", "skills", label.alias("label"),
        F.coalesce(label.isin(*CATEGORIES), F.lit(False)).alias("label_valid"))


def extract_label_with_time(replies: DataFrame) -> DataFrame:
    """:func:`extract_label` plus ``received_at``, for ordering replies."""
    label = response_label(F.col("response"))
    return replies.select(
        "reply_id", "person_id", "received_at", label.alias("label"),
        F.coalesce(label.isin(*CATEGORIES), F.lit(False)).alias("label_valid"))


# -- the model call -------------------------------------------------------

# Keywords of the offline classifier, per category, checked in category order.
OFFLINE_KEYWORDS = {
    "automation-heavy": ("n8n", "selenium", "web scraping", "airflow", "docker", "kubernetes",
                         "zapier", "bash", "ci/cd", "terraform", "ansible", "rpa"),
    "web dev": ("react", "django", "flask", "fastapi", "node.js", "javascript", "typescript",
                "html", "css", "rest apis", "angular", "vue"),
    "data": ("sql", "pandas", "spark", "excel", "machine learning", "tableau", "power bi",
             "statistics", "numpy", "mongodb", "kafka"),
}


def offline_model(request_json: str) -> str:
    """A local stand-in for a chat model: counts category keywords in the
    skills of the prompt and answers with the best category in a
    chat-completion shaped body. Deterministic, no network."""
    request = json.loads(request_json)
    text = request["messages"][0]["content"]
    skills_part = text.split("Skills: ", 1)[-1].rsplit(". Reply with", 1)[0]
    skills = [s.strip().lower() for s in skills_part.split(",")]
    scores = {c: sum(s in words for s in skills) for c, words in OFFLINE_KEYWORDS.items()}
    best = max(CATEGORIES, key=lambda c: (scores[c], -CATEGORIES.index(c)))
    return json.dumps({"object": "chat.completion", "model": request.get("model"),
                       "choices": [{"index": 0, "message": {"role": "assistant",
                                                            "content": best}}]})


# Calls made for one request before its error is kept.
ATTEMPTS = 3


def _call_partitions(model: Callable[[str], str], interval: float):
    """Call ``model`` on each request of a task's batches, spacing calls by
    ``interval`` seconds."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_at = time.monotonic()
        for batch in batches:
            responses, errors = [], []
            for request in batch["request"]:
                response, error = None, None
                for _ in range(ATTEMPTS):
                    time.sleep(max(0.0, next_at - time.monotonic()))
                    next_at = max(next_at, time.monotonic()) + interval
                    try:
                        response, error = model(request), None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                responses.append(response)
                errors.append(error)
            yield batch.assign(response=responses, error=errors)
    return run


def call_model(requests: DataFrame, model: Callable[[str], str] = offline_model,
               calls_per_second: float | None = None,
               partitions: int | None = None) -> DataFrame:
    """One model call per distinct ``request`` text: ``request, response,
    error``. Persons with the same skills send the same request, so each
    distinct request is called once; the de-duplication is a partial
    aggregation, so a skill list shared by a third of all persons is one row
    before the shuffle.

    The requests are spread over ``partitions`` tasks (default: as many as run
    at once). With ``calls_per_second`` each task has an equal share of the
    budget and waits so that it stays under it. A failed call is tried up to
    :data:`ATTEMPTS` times, every time within the budget."""
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    # Round-robin after the de-duplication: a hash repartition on the same
    # key would be merged into the distinct's shuffle, which adaptive
    # execution may coalesce into one task, leaving the budget unused.
    distinct = requests.select("request").distinct().repartition(n)
    interval = 0.0 if not calls_per_second else n / float(calls_per_second)
    schema = "request string, response string, error string"
    return distinct.mapInPandas(_call_partitions(model, interval), schema)


def classify_skills(requests: DataFrame, model: Callable[[str], str] = offline_model,
                    calls_per_second: float | None = None,
                    partitions: int | None = None, store=None) -> DataFrame:
    """Every request with its model response and any error: ``person_id,
    request, response, error``.

    The model is called once per distinct request (:func:`call_model`).
    ``store``, a function from DataFrame to DataFrame, keeps the responses
    before they are joined back, e.g. by writing them to shared storage:
    task retries and later actions then read the stored responses and
    never call the model again."""
    responses = call_model(requests, model, calls_per_second, partitions)
    if store is not None:
        responses = store(responses)
    return requests.select("person_id", "request").join(responses, "request").select(
        "person_id", "request", "response", "error")


# -- applying labels ------------------------------------------------------

def last_tags(tags: DataFrame) -> DataFrame:
    """Per id in the tag records: the category of the last record in ``rec_pos``
    order. Records are reduced before they are joined to persons, so a repeated id
    costs one row."""
    return tags.groupBy("person_id").agg(F.max_by("skill_category", "rec_pos").alias("skill_category"))


def apply_tags(persons: DataFrame, tags: DataFrame) -> DataFrame:
    """Persons with ``skill_category`` set from their last tag record; ids
    that match no person change nothing and add no row. ``persons`` are read once."""
    base = persons if "skill_category" in persons.columns else persons.withColumn(
        "skill_category", F.lit(None).cast("string"))
    applied = last_tags(tags).select("person_id", F.col("skill_category").alias("__new"),
                                     F.lit(True).alias("__hit"))
    joined = base.join(applied, "person_id", "left")
    return (joined.withColumn("skill_category",
                              F.when(F.col("__hit"), F.col("__new"))
                              .otherwise(F.col("skill_category")))
            .drop("__new", "__hit"))


def category_distribution(tagged: DataFrame) -> DataFrame:
    """Persons per non-null category, compared exactly."""
    return (tagged.where(F.col("skill_category").isNotNull())
            .groupBy("skill_category").agg(F.count(F.lit(1)).cast("long").alias("persons")))


def tag_summary(tags: DataFrame, persons: DataFrame) -> DataFrame:
    """``tags_read`` (all records) and ``updates_applied`` (records whose
    id is a person's id, each repeat counted). Records are counted per id
    first; one aggregation then gives both figures."""
    per_id = tags.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
    ids = persons.select("person_id", F.lit(True).alias("__hit"))
    marked = per_id.join(ids, "person_id", "left")
    return marked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("tags_read"),
        F.coalesce(F.sum(F.when(F.col("__hit"), F.col("n"))), F.lit(0)).cast("long")
        .alias("updates_applied"))


def bundle_results(labels: DataFrame, max_items: int) -> DataFrame:
    """Consecutive runs of ``max_items`` extracted rows (by reply_id) as
    JSON documents ``{"data": [...]}``: ``bundle, doc``. A bundle holds at
    most ``max_items`` items, so no group grows with the data."""
    if max_items < 1:
        raise ValueError("max_items must be positive")
    numbered = dense_index(labels, ["reply_id"], "__i")
    item = F.struct(F.col("__i").alias("i"), F.struct(
        "person_id", "name", "skills", F.col("label").alias("skill_category")).alias("item"))
    grouped = (numbered.select((F.col("__i") / max_items).cast("long").alias("bundle"),
                               item.alias("e"))
               .groupBy("bundle").agg(F.array_sort(F.collect_list("e")).alias("items")))
    return grouped.select("bundle", F.to_json(F.struct(
        F.transform("items", lambda e: e["item"]).alias("data")), {"ignoreNullFields": "false"}).alias("doc"))
