"""Personal data in texts, by patterns and a semi-Markov conditional random field.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. The field adds what they miss, such as card numbers with a digit
mistyped, and quoted credentials. It scores whole spans: their shape, the
characters they hold, and what stands around them. Dynamic programming over
spans of at most :data:`MOST_TOKENS` tokens then chooses boundaries and kinds
together. Its weights are fitted to the patterns' own matches in a sample of
passages, so it needs no labels.

Only passages around digits, ``@`` and the names of credentials are looked at; all
texts are read whole.
"""

from __future__ import annotations

import bisect
import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.llm import shingles

KINDS = ("email", "ip", "card", "phone", "secret")
MOST_TOKENS = 16
PASSAGES_OF_KIND = 300
PLAIN_PASSAGES = 1500
FEATURES = 1 << 13
EPOCHS = 12
LONGEST = 96  # characters of a span that the field can find
LEAST_SECRET = 32

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r'\b(?:token|key|secret|password)\s{0,3}=\s{0,3}"([0-9a-z]{32,64})"', re.IGNORECASE)
_NAMES = r"\b(?:token|key|secret|password)\b"
_NEAR_TRIGGER = re.compile(rf"[0-9@]+|{_NAMES}", re.IGNORECASE)
_TOKEN = re.compile(r"[^\W_]+|\S")
_TRIGGER_BYTE = np.zeros(256, dtype=bool)
_TRIGGER_BYTE[[64, *range(48, 58)]] = True

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("base", T.BooleanType())]))


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of one kind; ``base`` if a
    fixed pattern found them."""

    kind: str
    start: int
    end: int
    base: bool = True


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by kind and then by start. The search takes
    time in proportion to the text, whatever it holds."""
    found = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append(Span("email", start, last))
        at = text.find("@", at + 1)
    for match in _DOTTED.finditer(text):
        parts, start = match.group().split("."), match.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + len(".".join(parts[i:i + 4]))
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts[i:i + 4]):
                found.append(Span("ip", start, end))
            start = end + 1
    for match in _CARD.finditer(text):
        digits = _digits(match.group())
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_digits(match.group())) <= 15:
            found.append(Span("phone", *match.span()))
    return found


class Passage(NamedTuple):
    """``text[begin:end]``, in which spans that start from ``first`` on and before
    ``last`` are looked for."""

    begin: int
    end: int
    first: int
    last: int


def _token_start(text: str, at: int) -> int:
    """Where the word around ``at`` begins; a word longer than any span may be cut."""
    start = at
    while start > max(0, at - LONGEST) and text[start - 1].isalnum() and text[start:start + 1].isalnum():
        start -= 1
    return start if start > at - LONGEST else at


def passages(text: str, margin: int = 24, most: int = 360) -> Iterator[Passage]:
    """Stretches around digits, ``@`` and the names of credentials. Long ones are cut
    between words into parts of about ``most`` characters, each seen with more than the
    longest span on both sides, so every span lies whole in the part where it starts."""
    def parts(begin: int, end: int) -> Iterator[Passage]:
        first = begin
        while first < end:
            last = end if end - first <= most + margin else _token_start(text, first + most)
            yield Passage(max(begin, first - LONGEST - margin), min(end, last + LONGEST + margin), first, last)
            first = last

    begin = end = None
    for match in _NEAR_TRIGGER.finditer(text):
        if begin is not None and match.start() - margin > end:
            yield from parts(begin, end)
            begin = None
        begin = max(0, match.start() - margin) if begin is None else begin
        end = min(len(text), match.end() + (margin if match.group()[0] in "0123456789@" else LONGEST + margin))
    if begin is not None:
        yield from parts(begin, end)


def _token_shape(token: str) -> str:
    if token.isdigit():
        return f"d{min(len(token), 20)}"
    if token.isalpha() and len(token) < LEAST_SECRET:
        return "a"
    return token if not token.isalnum() else "x" if len(token) < 24 else "X"


class Candidates(NamedTuple):
    """Spans that may be personal data: first token, end token, and features."""

    tokens: list[tuple[int, int]]
    spans: list[tuple[int, int]]
    features: np.ndarray


def candidates(text: str) -> Candidates:
    """All spans of a passage that hold a digit, ``@`` or a word as long as a credential
    and could be an entity."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    words = [text[s:e] for s, e in tokens]
    shapes = [_token_shape(w) for w in words]
    spans, rows = [], []
    for first, (start, _) in enumerate(tokens):
        if not (words[first].isalnum() or words[first] == "+"):
            continue
        before = text[start - 1] if start else " "
        previous = words[first - 1].lower() if first else ""
        shape, held, digits, useful = "", set(), 0, False
        for last in range(first, min(first + MOST_TOKENS, len(tokens))):
            if last > first:
                gap = tokens[last][0] - tokens[last - 1][1]
                if gap > 1 or gap and text[tokens[last - 1][1]] == "\n":
                    break
                shape += "_" * gap
                held.update("_" * gap)
            shape += shapes[last]
            held.add(shapes[last][0])
            digits += sum("0" <= c <= "9" for c in words[last])
            useful = useful or digits > 0 or words[last] == "@" or len(words[last]) >= LEAST_SECRET
            if not (useful and words[last].isalnum()):
                continue
            end = tokens[last][1]
            after = text[end:end + 1] or " "
            more = text[end + 1:end + 2].isalnum() and not after.isspace()
            kinds = "".join(sorted(held))
            facts = (f"shape {shape}", f"held {kinds}", f"digits {digits} {kinds}",
                     f"size {last - first} {kinds}", f"before {before.isspace()} {before} {kinds}",
                     f"after {more} {kinds}", f"previous {previous} {kinds}")
            spans.append((first, last + 1))
            rows.append([zlib.crc32(fact.encode()) % FEATURES for fact in facts])
    return Candidates(tokens, spans, np.array(rows, dtype=np.int64).reshape(len(rows), 7))


def _log_sum(values: list[float]) -> float:
    most = max(values)
    return most + math.log(sum(math.exp(value - most) for value in values))


def _marginals(found: Candidates, scores: np.ndarray) -> np.ndarray:
    """Probability of every span and kind under the field; a token outside all
    entities scores 0."""
    count = len(found.tokens)
    weight = np.logaddexp.reduce(scores, axis=1).tolist()
    ending: list[list[int]] = [[] for _ in range(count + 1)]
    starting: list[list[int]] = [[] for _ in range(count + 1)]
    for i, (first, end) in enumerate(found.spans):
        ending[end].append(i)
        starting[first].append(i)
    ahead, behind = [0.0] * (count + 1), [0.0] * (count + 1)
    for t in range(1, count + 1):
        ahead[t] = _log_sum([ahead[t - 1], *(ahead[found.spans[i][0]] + weight[i] for i in ending[t])])
    for t in range(count - 1, -1, -1):
        behind[t] = _log_sum([behind[t + 1], *(behind[found.spans[i][1]] + weight[i] for i in starting[t])])
    outside = np.array([ahead[first] + behind[end] for first, end in found.spans])
    return np.exp(scores + outside[:, None] - ahead[count])


def fit(samples: list[str]) -> np.ndarray:
    """Weights of the field, ``(FEATURES, kinds)``, by stochastic gradient ascent
    on the likelihood of what the patterns find in ``samples``. Passages with a
    number that only fails its check digit say nothing and are left out."""
    weights = np.full((FEATURES, len(KINDS)), -0.5)
    lessons = []
    for text in samples:
        gold = {(s.start, s.end): KINDS.index(s.kind) for s in base_spans(text)}
        gold |= {m.span(1): KINDS.index("secret") for m in _SECRET.finditer(text)}
        if any(16 <= len(_digits(m.group())) <= 19 and m.span() not in gold
               and not any(a <= m.start() and m.end() <= b for a, b in gold)
               for m in _CARD.finditer(text)):
            continue
        found = candidates(text)
        if found.spans:
            truth = np.zeros((len(found.spans), len(KINDS)))
            for i, (first, end) in enumerate(found.spans):
                kind = gold.get((found.tokens[first][0], found.tokens[end - 1][1]))
                if kind is not None:
                    truth[i, kind] = 1
            lessons.append((found, truth))
    order = np.random.default_rng(4)
    for epoch in range(EPOCHS):
        for i in order.permutation(len(lessons)):
            found, truth = lessons[i]
            step = truth - _marginals(found, weights[found.features].sum(axis=1))
            np.add.at(weights, found.features, (0.3 / (1 + epoch)) * step[:, None, :])
    return weights


def decode(text: str, weights: np.ndarray) -> list[Span]:
    """The best choice of spans and kinds in a passage."""
    found = candidates(text)
    if not found.spans:
        return []
    scores = weights[found.features].sum(axis=1)
    kinds, gains = scores.argmax(axis=1), scores.max(axis=1)
    best: list[tuple[float, int]] = [(0.0, -1)] * (len(found.tokens) + 1)
    by_end: list[list[int]] = [[] for _ in best]
    for i in np.flatnonzero(gains > 0):
        by_end[found.spans[i][1]].append(int(i))
    for t in range(1, len(best)):
        best[t] = max([(best[t - 1][0], -1),
                       *((best[found.spans[i][0]][0] + float(gains[i]), i) for i in by_end[t])])
    spans, t = [], len(found.tokens)
    while t:
        i = best[t][1]
        if i < 0:
            t -= 1
            continue
        first, end = found.spans[i]
        spans.append(Span(KINDS[kinds[i]], found.tokens[first][0], found.tokens[end - 1][1], False))
        t = first
    return spans[::-1]


def all_spans(text: str, weights: np.ndarray) -> list[Span]:
    """Spans of the patterns, and those of the field that overlap none of them,
    by kind and then by start."""
    spans = base_spans(text)
    # The patterns' spans as stretches that don't overlap, to look up by bisection.
    starts, ends = [], []
    for start, end in sorted((s.start, s.end) for s in spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    done = 0
    for passage in passages(text):
        for span in decode(text[passage.begin:passage.end], weights):
            start, end = span.start + passage.begin, span.end + passage.begin
            before = bisect.bisect_left(starts, end)
            if (passage.first <= start < passage.last and start >= done
                    and (not before or ends[before - 1] <= start)):
                spans.append(Span(span.kind, start, end, False))
                done = end
    return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def _with_triggers(texts: pa.Array) -> np.ndarray:
    """Indexes of the texts that hold a digit, ``@`` or the name of a credential."""
    raw, bounds = shingles.utf8_buffer(texts)
    hits = np.flatnonzero(_TRIGGER_BYTE[raw])
    named = pc.match_substring_regex(texts, _NAMES, ignore_case=True).to_numpy(zero_copy_only=False)
    return np.flatnonzero((np.diff(np.searchsorted(hits, bounds)) > 0) | named)


def _matched(passage: str) -> set[str]:
    """Kinds that the patterns find in a passage, or an empty name for none."""
    kinds = {span.kind for span in base_spans(passage)}
    return kinds | ({"secret"} if _SECRET.search(passage) else set()) or {""}


def sample_passages(docs: DataFrame, of_kind: int = PASSAGES_OF_KIND, plain: int = PLAIN_PASSAGES) -> list[str]:
    """Distinct passages from all texts, fixed by a hash: for each kind at most
    ``of_kind`` in which the patterns find it, however rare it is, and at most
    ``plain`` in which they find nothing. Each task sends no more than that."""
    most = dict.fromkeys(KINDS, of_kind) | {"": plain}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[str, set[tuple[int, str]]] = {kind: set() for kind in most}
        for batch in batches:
            for part in shingles.text_slices(batch):
                texts = part.column("text")
                for text in texts.take(pa.array(_with_triggers(texts))).to_pylist():
                    for a, b, *_ in passages(text):
                        for kind in _matched(text[a:b]):
                            drawn[kind].add((zlib.crc32(text[a:b].encode()), text[a:b]))
                            if len(drawn[kind]) > 2 * most[kind]:
                                drawn[kind] = set(sorted(drawn[kind])[:most[kind]])
        rows = [(kind, *row) for kind, held in drawn.items() for row in sorted(held)[:most[kind]]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], kept) for i, kept in enumerate((pa.string(), pa.int64(), pa.string()))],
            names=["kind", "draw", "passage"])

    place = F.row_number().over(Window.partitionBy("kind").orderBy("draw", "passage"))
    rows = (docs.select(F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(cut, "kind string, draw bigint, passage string").distinct().withColumn("place", place)
            .where(F.col("place") <= F.when(F.col("kind") == "", plain).otherwise(of_kind))
            .select("draw", "passage").distinct().collect())
    return [row["passage"] for row in sorted(rows)]


def find_personal_data(docs: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """``docs`` with column ``spans``: kind, start, end (exclusive, in code
    points) and whether a pattern found it, by kind and then by start.

    ``weights`` come from :func:`fit`, by default on a sample of ``docs``. A null
    or empty text has no spans; repeated rows have the same. A column that is
    already named ``spans`` is replaced."""
    docs = docs.drop("spans")
    if weights is None:
        weights = fit(sample_passages(docs))
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    schema = T.StructType([T.StructField("row", docs.schema), T.StructField("spans", SPANS)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("base", pa.bool_())]))
        for batch in batches:
            for part in shingles.text_slices(batch):
                texts = part.column("text")
                spans: list[list[dict]] = [[] for _ in range(len(texts))]
                for i in _with_triggers(texts):
                    spans[i] = [s._asdict() for s in all_spans(texts[i].as_py(), shared.value)]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(spans, kind)],
                                                 names=["row", "spans"])

    return (docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                        F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(find, schema).select("row.*", "spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets. Texts
    without spans, null included, stay as they are."""
    found = find_personal_data(docs, weights)
    # From the last span back, so that the places of the others stay right. Where
    # spans overlap, what is left of the earlier one is replaced.
    backwards = F.reverse(F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))))
    begin = F.struct(F.col("text").alias("text"), F.lit(2**31 - 1).alias("next"))
    clean = F.aggregate(backwards, begin, lambda done, s: F.struct(
        F.concat(F.substring(done["text"], F.lit(1), s["start"]), F.lit("<"), s["kind"], F.lit(">"),
                 F.substring(done["text"], F.least(s["end"], done["next"]) + 1, F.lit(2**31 - 1)))
        .alias("text"), s["start"].alias("next")))["text"]
    return found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))).drop("spans")
