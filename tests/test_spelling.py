import random

from recordflow.functions.clean import CITY_SYNONYMS
from recordflow.operators import spelling


def close(a: str, b: str) -> bool:
    """Whether one edit makes b of a, by trying all of them."""
    letters = set(a + b)
    edits = {a[:i] + a[i + 1:] for i in range(len(a))}
    edits |= {a[:i] + c + a[i + k:] for i in range(len(a) + 1) for c in letters for k in (0, 1)}
    edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return a != b and b in edits


def test_equals_comparing_all_spellings(spark):
    rng = random.Random(6)
    counts = {"".join(rng.choices("abé", k=rng.randrange(1, 6))): rng.randrange(1, 9) for _ in range(150)}
    counts |= {"pune": 9, "puen": 2, "pne": 1, "noida": 3, "noidaa": 3, "noidda": 1, "delhi": 1, "dehli": 2}
    rows = [(f" {name.upper()} " if i % 2 else name,) for name, n in counts.items() for i in range(n)]
    want = {}
    for name, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if m > n and close(name, other)]
        if near and name not in CITY_SYNONYMS:
            best = min(near)[1]
            want[name] = (n, CITY_SYNONYMS.get(best, best.title()))
    frame = spark.createDataFrame([*rows, (None,), (" ",), ("",)], "city string")
    found = {r["spelling"]: (r["row_count"], r["suggested_city"])
             for r in spelling.suggest_city_spellings(frame).collect()}
    assert len(want) > 50 and found == want
