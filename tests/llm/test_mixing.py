import random
import re
from collections import defaultdict

import pytest

from recordflow.llm import mixing


def expected_targets(sizes: dict) -> dict:
    """Share 150% of all words by weight and pass on what exceeds twice a source."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    target, open_names = {}, set(names)
    left = 1.5 * sum(sizes.values())
    while open_names:
        level = left / sum(weight[n] for n in open_names)
        full = {n for n in open_names if weight[n] * level > 2 * sizes[n]}
        if not full:
            return target | {n: weight[n] * level for n in open_names}
        for name in full:
            target[name] = 2.0 * sizes[name]
            left -= target[name]
        open_names -= full
    return target


def test_targets_and_sizes(odd_documents):
    rows = mixing.mix_plan(odd_documents).collect()
    source_of = defaultdict(int)
    for row in odd_documents.collect():
        source_of[row["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
    want = expected_targets(source_of)
    assert sorted(round(t, 6) for t in want.values()) == sorted(
        {r["source_size"]: round(r["target"], 6) for r in rows}.values())
    assert len(rows) == odd_documents.count()
    assert all(r["taken"] == r["copies"] * r["size"] <= 2 * r["size"] for r in rows)
    assert sum(r["size"] for r in rows) == sum(source_of.values())


def test_taken_words_come_near_the_targets_and_reruns_agree(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame(
        [(i, "word " * rng.randrange(1, 60), None, rng.choice("aaaaabbc"), None) for i in range(6000)],
        "doc_id bigint, text string, lang string, source string, n_chars bigint")
    rows = mixing.mix_plan(docs).collect()
    taken, target = defaultdict(int), {}
    for row in rows:
        taken[row["source_size"]] += row["taken"]
        target[row["source_size"]] = row["target"]
    for size in target:
        assert taken[size] == pytest.approx(target[size], rel=0.05)
    assert sorted(rows) == sorted(mixing.mix_plan(docs.repartition(5)).collect())
    assert mixing.mix_documents(docs).count() == sum(r["copies"] for r in rows)


def test_mixed_rows_keep_their_columns(odd_documents, no_documents):
    mixed = mixing.mix_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert mixed.subtract(odd_documents).isEmpty()
    assert mixing.mix_plan(no_documents).isEmpty()
