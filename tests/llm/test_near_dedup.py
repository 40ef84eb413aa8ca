import random

from corpora import DOCUMENTS, sentence

from recordflow.llm import near_dedup


def shingle_set(text: str | None) -> frozenset:
    text = (text or "").translate({c: c + 32 for c in range(65, 91)} | {c: 32 for c in range(9, 14)})
    words = [w for w in text.split(" ") if w]
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def expected(rows: list[tuple]) -> dict:
    """Smallest reachable id by comparing all pairs."""
    sets = [(row[0], shingle_set(row[1])) for row in rows]
    near = {i: [j for j, (_, b) in enumerate(sets) if a and b and 100 * len(a & b) >= 75 * len(a | b)]
            for i, (_, a) in enumerate(sets)}
    out = {}
    for start in near:
        reached, queue = {start}, [start]
        while queue:
            fresh = set(near[queue.pop()]) - reached
            reached |= fresh
            queue += fresh
        out[sets[start][0]] = (len(sets[start][1]), min(sets[i][0] for i in reached))
    return out


def check(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(4)
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_links_of_edited_copies_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(25):
        words = sentence(rng, rng.randrange(20, 120)).split()
        for _ in range(rng.randrange(1, 9)):
            for _ in range(rng.choice((0, 1, 1, 2, 3))):
                words[rng.randrange(len(words))] = sentence(rng, 1, "edit")
            rows.append((len(rows) * 7 % 1009, " ".join(words), None, None, None))
    check(spark, rows)


def test_a_chain_of_small_edits_is_one_group(spark):
    words = [f"t{i}" for i in range(80)]
    rows = []
    for i in range(30):
        rows.append((100 - i, " ".join(words), None, None, None))
        words[2 * i] = f"new{i}"
    check(spark, rows)


def test_copies_in_a_large_group_with_a_shared_passage(spark):
    """Every two texts share a passage, which is too short to make them alike; only
    the two texts of a pair also share the few words that lift them over the bound."""
    rng = random.Random(11)
    passage = sentence(rng, 300)
    rows = []
    for _ in range(120):
        common = sentence(rng, 8, "pair")
        for _ in range(2):
            rows.append((len(rows) * 7 % 1009, f"{passage} {common} {sentence(rng, 48, 'own')}", None, None, None))
    assert len({lowest for _, lowest in expected(rows).values()}) == 120
    check(spark, rows)


def test_odd_rows(spark, odd_documents, no_documents):
    found = near_dedup.near_duplicates(odd_documents)
    assert found.count() == odd_documents.count()
    rows = [tuple(r)[:5] for r in odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()]
    check(spark, rows)
    kept = near_dedup.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.count() == found.where("kept").distinct().count()
    assert near_dedup.near_duplicates(no_documents).isEmpty()
