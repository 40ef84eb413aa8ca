"""Slipped worker rows, made up for the test."""

from recordflow.operators import repair
from recordflow.operators.conform import WORKER_COLUMNS

SCHEMA = ", ".join(["row_id string", "row_pos long", *(f"{c} string" for c in WORKER_COLUMNS)])
CITIES, STATES = ("Pune", "Delhi", "Mumbai"), ("active", "Paused ", "inactive")


def worker(i):
    return [f"w{i}@example.com", f"Name{i} Sur{i}", f"{100 + i}/hr", CITIES[i % 3], STATES[i % 3], "sql, python"]


def rows(spark, fields):
    return spark.createDataFrame([(f"r{i}", i, *f) for i, f in enumerate(fields)], SCHEMA)


def test_every_shift_is_undone_with_and_without_email(spark):
    want, slipped = [], []
    for i in range(12):
        fields, shift = worker(100 + i), i % 6
        if i > 6:
            fields[0] = None
        want.append((f"r{i}", i, shift, *fields))
        slipped.append([fields[(c - shift) % 6] for c in range(6)])
    found = repair.repair_shifted_rows(rows(spark, slipped), rows(spark, [worker(i) for i in range(60)]))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == want


def test_unclear_rows_stay_and_are_not_given_back(spark):
    learnt = rows(spark, [worker(i) for i in range(60)])
    unclear, clear = ["zzz", None, None, None, None, ""], worker(70)[-1:] + worker(70)[:-1]
    raw = rows(spark, [unclear, clear, [None] * 6])
    found = repair.repair_shifted_rows(raw.where("row_pos < 2"), learnt)
    assert {tuple(r) for r in found.collect()} == {("r0", 0, None, *unclear), ("r1", 1, 1, *worker(70))}
    given = repair.give_back(raw.drop("row_id"), found)
    assert {tuple(r) for r in given.collect()} == {(0, *unclear), (1, *worker(70)), (2, *[None] * 6)}


def test_nothing_to_learn_from(spark):
    none = rows(spark, [worker(0)]).where("false")
    assert [r["shift"] for r in repair.repair_shifted_rows(rows(spark, [worker(1)]), none).collect()] == [None]
    assert repair.repair_shifted_rows(none, none).count() == 0
