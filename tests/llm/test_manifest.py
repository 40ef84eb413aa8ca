import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from recordflow.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record(fields) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over ``nodes`` and the joined siblings of each on its way there."""
    proofs, above = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, members = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for i in range(len(run)):
                for leaf in above[at + i]:
                    proofs[leaf] += "".join(run[:i] + run[i + 1:])
            parents.append(digest("".join(run)))
            members.append([leaf for group in above[at:at + 8] for leaf in group])
        nodes, above = parents, members
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    """Leaf, subroot, root and proof digest of every row, one tree at a time."""
    key = lambda r: (r[2] is not None, (r[2] or "").encode())
    trees = []
    for _, group in groupby(sorted(rows, key=key), key):
        leaves = sorted((r[0] is not None, r[0] or 0, record(r)) for r in group)
        trees.append((leaves, *climb([leaf for *_, leaf in leaves])))
    root, upper = climb([subroot for _, subroot, _ in trees])
    return sorted((leaf, subroot, root, digest(proof + top)) for (leaves, subroot, proofs), top in zip(trees, upper)
                  for (*_, leaf), proof in zip(leaves, proofs))


@pytest.mark.parametrize("langs, rows", [(1, 1), (3, 3), (1, 65), (20, 900), (2, 9000)])
def test_equals_building_the_trees_one_by_one(spark, langs, rows):
    """Trees of one leaf, of one block and of several; more languages than one parent
    has children."""
    data = [(i * 7, "web", None if i % langs == 0 else f"l{i % langs}", 3, f"Text {i}") for i in range(rows)]
    docs = spark.createDataFrame(data, "doc_id bigint, source string, lang string, n_chars bigint, text string")
    found = manifest.audit(docs, {}).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found) == expected(data)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in found)


def test_changed_copies_are_found(spark, odd_documents, no_documents):
    docs = odd_documents.withColumn("copy", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    same = docs.select("doc_id", F.col("copy").eqNullSafe(F.col("text"))).collect()
    found = manifest.audit(docs, {"text": "copy"})
    rows = [tuple(r) for r in odd_documents.select(*manifest.RECORD).collect()]
    assert sorted(found.select("leaf", "subroot", "root", "proof_sha256").collect()) == expected(rows)
    assert sorted(found.select("doc_id", "verified").collect(), key=str) == sorted(same, key=str)
    assert not all(r[1] for r in same)
    assert manifest.audit(no_documents, {}).isEmpty()
