import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from recordflow.llm import jobs, packing


def test_pieces_join_to_the_tokenizers_ids(odd_documents, no_documents):
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack(packing.token_pieces(docs, jobs.tokenizer_path())).collect()
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert piece["start"] == len(ids[piece["doc_id"]])
        ids[piece["doc_id"]] += np.frombuffer(bytes(piece["ids"]), "<u4").tolist()
        assert piece["start"] + piece["length"] == len(ids[piece["doc_id"]]) <= piece["doc_tokens"]
    for row in docs.collect():
        want = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [packing.END_ID]
        assert ids[row["doc_id"]] == want
    assert packing.pack(packing.token_pieces(no_documents, jobs.tokenizer_path())).isEmpty()


def test_sequences_have_no_gaps_and_little_padding(spark):
    rng = random.Random(11)
    rows = [(i, 0, rng.choice((rng.randrange(1, 300), rng.randrange(1, 4097)))) for i in range(9000)]
    pieces = spark.createDataFrame(rows + rows[:5], "doc_id bigint, start bigint, length bigint")
    sequences = defaultdict(list)
    for piece in packing.pack(pieces).collect():
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    assert sum(map(len, sequences.values())) == len(rows) + 5
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    tokens = sum(length for places in sequences.values() for _, length in places)
    assert tokens > 0.98 * packing.SEQUENCE_TOKENS * len(sequences)


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(12)
    for _ in range(200):
        lengths = [rng.randrange(1, 40) for _ in range(rng.randrange(1, 50))]
        fill: list[int] = []
        want = {}
        for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            at = next((b for b, used in enumerate(fill) if used + lengths[item] <= 40), len(fill))
            fill += [0] * (at == len(fill))
            want[item] = (at, fill[at])
            fill[at] += lengths[item]
        bins, offsets = packing.first_fit_decreasing(lengths, 40)
        assert list(zip(bins, offsets)) == [want[i] for i in range(len(lengths))]
