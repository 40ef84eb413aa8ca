import hashlib

import pytest

from recordflow.llm import fingerprints, near_dedup


def test_edited_texts_and_likeness(odd_documents):
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    order = sorted(texts, reverse=True)
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs).collect()}
    assert len(found) == len(texts)
    for doc_id, following in zip(order, [*order[1:], order[0]]):
        text, row = texts[doc_id], found[doc_id]
        tail = len(text) // 3
        edited = text[:len(text) - tail] + texts[following][:tail]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["near_edited"] == pytest.approx(_jaccard(text, edited), abs=0.17)
        assert row["near_next"] == pytest.approx(_jaccard(text, texts[following]), abs=0.17)
        for other in found.values():
            if texts[other["doc_id"]] == text:
                assert other["fingerprint"] == row["fingerprint"]


def _shingles(text: str) -> set:
    for space in "\t\n\x0b\x0c\r":
        text = text.replace(space, " ")
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in text.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def _jaccard(a: str, b: str) -> float:
    x, y = _shingles(a), _shingles(b)
    return len(x & y) / len(x | y) if x | y else 1.0


def test_null_and_repeated_ids_and_no_rows(odd_documents, no_documents):
    assert fingerprints.fingerprint_edits(odd_documents).count() == odd_documents.count()
    assert fingerprints.fingerprint_edits(no_documents).isEmpty()


def test_joined_bands_find_the_same_copies(odd_documents):
    by_bands = fingerprints.near_copies(odd_documents)
    by_tensor = near_dedup.near_duplicates(odd_documents)
    assert sorted(by_bands.collect(), key=str) == sorted(by_tensor.collect(), key=str)
