import random
from itertools import groupby

import numpy as np
import pytest
from corpora import DOCUMENTS

from recordflow.llm import repeats


def expected(rows: list[tuple[int, str]]) -> list[tuple]:
    """Every window of 100 bytes looked up among all earlier ones."""
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(raw[i:i + 100])
        out.append((doc_id, len(raw), sum(gone), sum(k for k, _ in groupby(gone)),
                    bytes(b for b, g in zip(raw, gone) if not g)))
    return out


def patched_texts(seed: int) -> list[tuple[int, str]]:
    """Made-up texts that share passages, whole copies, a common line and loops."""
    rng = random.Random(seed)
    letters = lambda n, of="abcdefgh \n\0é": "".join(rng.choices(of, k=n))
    passages = [letters(rng.randrange(90, 400)) for _ in range(12)]
    texts = ["".join(rng.choice((letters(rng.randrange(1, 150)), rng.choice(passages), passages[0][:110]))
                     for _ in range(rng.randrange(0, 7))) for _ in range(150)]
    texts += [texts[3], texts[4][:-1], "ab" * 200, "x" * 1000, "x" * 99, "ab" * 49 + "c", passages[1][7:], "", None]
    return [(i * 5, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("crowd", [repeats.CROWD, 3])
def test_equals_looking_up_every_window(spark, crowd):
    """With a small crowd most shared anchors are cut into windows."""
    rows = patched_texts(crowd)
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], DOCUMENTS).repartition(5)
    found = sorted(tuple(r) for r in repeats.remove_repeats(docs, crowd).collect())
    assert [(*r[:4], bytes(r[4])) for r in found] == expected(rows)
    assert sum(r[2] for r in found) > 10_000


def test_fragments_hold_each_window_once():
    texts = [(t or "").encode() for _, t in patched_texts(9)]
    bounds = np.cumsum([0, *map(len, texts)])
    raw = np.frombuffer(b"".join(texts), np.uint8)
    for chunk in (250, 1 << 20):
        begins, count, *_ = repeats.cut_fragments(raw, bounds, chunk)
        windows = [i for b, n in zip(begins.tolist(), count.tolist()) for i in range(b, b + n)]
        assert windows == [i for a, b in zip(bounds.tolist(), bounds.tolist()[1:]) for i in range(a, b - 99)]


def test_maximal_repeats_come_with_all_occurrences():
    rng = random.Random(1)
    word = bytes(rng.choices(range(97, 123), k=130))
    parts = [b"1" + word[:120] + b"1", b"2" + word[:120] + b"2", b"2" + word[5:125], b"3" + word[:110]]
    bounds = np.cumsum([0, *map(len, parts)])
    raw = np.frombuffer(b"".join(parts), np.uint8)
    lengths, places, ends = repeats.maximal_repeats(raw, bounds)
    found = {raw[places[a]:places[a] + n].tobytes(): sorted(places[a:b].tolist())
             for n, a, b in zip(lengths.tolist(), ends[:-1], ends[1:])}
    starts = bounds.tolist()
    assert found == {word[:120]: [1, starts[1] + 1], word[:110]: [1, starts[1] + 1, starts[3] + 1],
                     word[5:120]: [6, starts[1] + 6, starts[2] + 1],
                     word[5:110]: [6, starts[1] + 6, starts[2] + 1, starts[3] + 6]}


def test_odd_rows(spark, odd_documents, no_documents):
    """Rows without an id come first; rows repeated as a whole are one document."""
    rows = [(-1 if r["doc_id"] is None else r["doc_id"], r["text"] or "") for r in odd_documents.collect()]
    known = expected(list(set(rows)))
    found = [(-1 if r["doc_id"] is None else r["doc_id"], *r[1:4], bytes(r["kept"]))
             for r in repeats.remove_repeats(odd_documents).collect()]
    assert len(found) == len(rows) and sorted(set(found)) == sorted(known)
    assert repeats.remove_repeats(no_documents).isEmpty()
