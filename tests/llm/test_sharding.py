import random
import zlib
from collections import defaultdict

from corpora import DOCUMENTS

from recordflow.llm import sharding


def fewest(sizes: list[int], shards: int) -> int:
    """The smallest possible largest run, trying every capacity."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        runs, fill = 1, 0
        for size in sizes:
            runs, fill = (runs, fill + size) if fill + size <= capacity else (runs + 1, size)
        if runs <= shards:
            return capacity
    raise AssertionError


def test_cuts_are_contiguous_and_minimax(spark):
    rng = random.Random(2)
    for shards, count in ((1, 5), (3, 3), (4, 40), (7, 60), (6, 2)):
        sizes = [rng.randrange(1, 30) for _ in range(count)]
        frame = spark.createDataFrame(list(enumerate(sizes)), "group int, bytes long")
        rows = sharding.cut_groups(frame, shards).collect()
        large = {g for g, s in enumerate(sizes) if s * shards > sum(sizes)}
        order = sorted(range(count), key=lambda g: (-sizes[g] if g in large else 0, g))
        shard = {r["group"]: r["shard"] for r in rows}
        assert [shard[g] for g in order] == sorted(shard.values())
        fill = defaultdict(int)
        for group, size in enumerate(sizes):
            fill[shard[group]] += size
        assert max(fill.values()) == fewest([sizes[g] for g in order], shards)
        assert max(fill) < shards


def test_documents(spark, odd_documents, no_documents):
    rng = random.Random(4)
    rows = [(i, "x" * rng.randrange(200), None, None, None) for i in range(5000)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, DOCUMENTS), 8).collect()
    fill = defaultdict(int)
    for row in placed:
        fill[row["shard"]] += row["size"]
        assert row["text_crc32"] == zlib.crc32(rows[row["doc_id"]][1].encode())
    assert len(fill) == 8 and max(fill.values()) < 1.1 * sum(fill.values()) / 8

    slots, shards = defaultdict(list), defaultdict(set)
    for row in sharding.shard_documents(odd_documents, 5).collect():
        slots[row["shard"]].append(row["slot"])
        shards[row["text_crc32"]].add(row["shard"])
    assert sum(map(len, slots.values())) == odd_documents.count()
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in shards.values())
    assert sharding.shard_documents(no_documents).isEmpty()
