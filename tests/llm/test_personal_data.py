import itertools
import re
import time

import numpy as np
from corpora import DOCUMENTS
from hypothesis import given, settings
from hypothesis import strategies as st

from recordflow.llm import personal_data
from recordflow.llm.personal_data import Span


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(sum(map(int, str(d))) for d in doubled) % 10 == 0


def digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and luhn(digits(t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15)}


def by_patterns(text: str) -> list[Span]:
    return [Span(kind, *m.span()) for kind, (pattern, fits) in RULES.items()
            for m in re.finditer(pattern, text) if fits(m.group())]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from([*"0125@@..--+ ()aZ%é\n", "4111111111111111", "192.168.0.1", "x@y.z", "+44 20"]),
                max_size=30).map("".join))
def test_base_spans_are_the_patterns_matches(text):
    assert personal_data.base_spans(text) == by_patterns(text)


# Invented personal data, to learn from and to find.
def samples() -> list[str]:
    rng = np.random.default_rng(1)
    out = []
    for i in range(300):
        number = "".join(map(str, rng.integers(0, 10, 15)))
        card = next(number + str(d) for d in range(10) if luhn(number + str(d)))
        card = card if i % 2 else " ".join(card[j:j + 4] for j in range(0, 16, 4))
        out += [f"pay with card {card} today", f"write to user{i}@mail{i % 7}.example.com soon",
                f"host {i % 250}.{i % 99}.3.{i % 17} answered", f"call +44 20 7946 0{i:03d} now",
                f"about {i} people met in {1900 + i % 120} for {i % 12}.5 hours"]
    return out


def test_the_field_adds_mistyped_cards_and_leaves_plain_numbers(spark, odd_documents, no_documents):
    weights = personal_data.fit(samples())
    texts = ["my card 4111 1111 1111 1112 was refused", "pay with card 4111111111111111 today",
             "about 120 people met in 1999 for 3.5 hours", "", None, "é 😀 x@y.example.com"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENTS)
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]]
             for r in personal_data.find_personal_data(docs, weights).collect()}
    assert found == {0: [("card", 8, 27, False)], 1: [("card", 14, 30, True)], 2: [], 3: [], 4: [],
                     5: [("email", 4, 19, True)]}
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, weights).collect()}
    assert clean == {0: "my card <card> was refused", 1: "pay with card <card> today", 2: texts[2], 3: "",
                     4: None, 5: "é 😀 <email>"}
    assert personal_data.find_personal_data(odd_documents).count() == odd_documents.count()
    assert personal_data.find_personal_data(no_documents).isEmpty()


def secrets(rng, letters: str, count: int) -> list[str]:
    """Made-up credentials."""
    return ["".join(rng.choice(list(letters), int(rng.integers(32, 65)))) for _ in range(count)]


def field():
    rng = np.random.default_rng(8)
    quoted = [f'{name} = "{value}" is set' for name in ("password", "token", "key")
              for value in secrets(rng, "0123456789abcdefghijklmnopqrstuvwxyz", 100)]
    return personal_data.fit(samples() + quoted)


def test_credentials_are_found_at_every_place():
    """Whole, in a text full of numbers, and also when they hold letters only."""
    weights, rng = field(), np.random.default_rng(9)
    for value in [*secrets(rng, "0123456789abcdef", 3), "a1" * 32, *secrets(rng, "abcdefghijklmnopqrstuvwxyz", 3)]:
        for before in range(0, 460, 7):
            text = ("3 of 17 in 1999 or " * 40)[:before] + f' password = "{value}" and ' + "5 of 12 by 2001 or " * 20
            start = text.index(value)
            assert Span("secret", start, start + len(value), False) in personal_data.all_spans(text, weights)


def test_time_grows_with_the_length_of_a_text():
    weights = field()
    line = "10.0.{}.{} sent 17 of 2048 bytes to user@example.com\n"
    seconds = []
    for lines in (1500, 6000):
        text = "".join(line.format(i % 250, i % 99) for i in range(lines))
        start = time.process_time()
        assert sum(s.base for s in personal_data.all_spans(text, weights)) == 2 * lines
        seconds.append(time.process_time() - start)
    assert seconds[1] < 8 * seconds[0]


def segmentations(spans, at, count):
    """All ways to choose spans that don't overlap, as lists of their indexes."""
    if at >= count:
        yield []
        return
    yield from segmentations(spans, at + 1, count)
    for i, (first, end) in enumerate(spans):
        if first == at:
            yield from ([i, *rest] for rest in segmentations(spans, end, count))


def test_decoding_and_marginals_equal_an_enumeration():
    weights = np.random.default_rng(2).normal(0, 1, (personal_data.FEATURES, len(personal_data.KINDS)))
    for text in ("12 a 3", "x@1.b 7", "+4 5-6", "a b", "1 2 3 4 5"):
        found = personal_data.candidates(text)
        if not found.spans:
            assert personal_data.decode(text, weights) == []
            continue
        scores = weights[found.features].sum(axis=1)
        marginals, total, best = np.zeros_like(scores), 0.0, (-1.0, [])
        for chosen in segmentations(found.spans, 0, len(found.tokens)):
            for kinds in itertools.product(range(len(personal_data.KINDS)), repeat=len(chosen)):
                score = sum(scores[i, k] for i, k in zip(chosen, kinds))
                total += np.exp(score)
                for i, k in zip(chosen, kinds):
                    marginals[i, k] += np.exp(score)
                best = max(best, (score, list(zip(chosen, kinds))))
        assert np.allclose(personal_data._marginals(found, scores), marginals / total)
        assert personal_data.decode(text, weights) == [
            Span(personal_data.KINDS[k], found.tokens[found.spans[i][0]][0], found.tokens[found.spans[i][1] - 1][1], False)
            for i, k in best[1]]


def test_rare_kinds_are_in_the_sample(spark):
    """The credentials and the card are made up."""
    rare = [f'password = "{i:032x}"' for i in range(9)] + ["card 4111 1111 1111 1111"]
    texts = [f"sold in {1000 + i} pieces" for i in range(4000)] + rare
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENTS)
    sample = personal_data.sample_passages(docs)
    assert set(rare) <= set(sample)
    assert len(sample) == 1500 + len(rare)
