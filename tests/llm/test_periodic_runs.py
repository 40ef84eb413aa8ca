import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa

from recordflow.llm import periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying every period."""
    out, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j > i:
                length = j - i + period
                if length >= max(6, 4 * period):
                    out.setdefault((i, length), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in out.items())


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def looped_texts() -> list[str]:
    """Made-up texts of few words with loops of all kinds."""
    rng = random.Random(5)
    texts = []
    for _ in range(400):
        words: list[str] = []
        while len(words) < rng.choice((0, 10, 60)):
            part = [rng.choice("abcdefghij"[:rng.choice((1, 2, 3, 10))]) for _ in range(rng.randrange(1, 8))]
            words += part * rng.choice((1, 1, 2, 4, 5)) + part[:rng.randrange(len(part))]
        texts.append(rng.choice((" ", "\n ", "\t")).join(words) + rng.choice(("", " ")))
    return texts


def test_equals_trying_every_period():
    texts = looped_texts()
    runs, bounds, collapsed = periodic_runs.find_runs(pa.array(texts))
    assert len(runs) > 200
    for i, text in enumerate(texts):
        words = split(text)
        expected = all_runs(words)
        assert [tuple(r) for r in runs[bounds[i]:bounds[i + 1]].tolist()] == expected
        assert collapsed[i].as_py() == collapse(words, expected)


def test_long_texts_take_time_in_proportion():
    """One word all over, and a text in which each cut makes one more word rare."""
    chain = [w for k in range(20_000) for w in (k, k + 1, k, k + 1)]
    began = time.monotonic()
    same, *_ = periodic_runs.find_runs(pa.array(["x " * 300_000]))
    periodic_runs.find_runs(pa.array([" ".join(map(str, chain))]))
    assert same.tolist() == [[0, 300_000, 1]]
    assert time.monotonic() - began < 60


def test_segments_keep_frequent_words_only():
    words = np.array([0, 1, 0, 1, 0, 1, 0, 1, 2, 0, 1, 1, 3, 3, 3, 3, 3, 3])
    begins, ends = periodic_runs.dense_segments(words, np.array([0, len(words)]))
    assert sorted(zip(begins.tolist(), ends.tolist())) == [(0, 8), (12, 18)]


def test_odd_rows(spark, odd_documents, no_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    found = {}
    for row in periodic_runs.report_runs(odd_documents).collect():
        found.setdefault(row["doc_id"], []).append(row)
    assert sum(map(len, found.values())) == len(rows)
    for doc_id, text in rows:
        words = split(text)
        runs = [] if len(words) > 5000 else all_runs(words)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        longest = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        expected = (doc_id, len(runs), *longest, longest[1] and longest[1] * 1000 // longest[2],
                    hashlib.sha256(listed.encode()).hexdigest(),
                    hashlib.sha256(collapse(words, runs).encode()).hexdigest())
        assert expected in [tuple(r) for r in found[doc_id]]
    assert periodic_runs.report_runs(no_documents).isEmpty()
