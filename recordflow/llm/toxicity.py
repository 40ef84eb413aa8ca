"""Toxicity by a convolutional text classifier.

A word is looked up in the embedding table by the hashes of the whole word and
of its beginnings, of which the most telling one counts; words that are too rare
in the training texts share one row. Filters of one to three words slide
over the whole text, each keeps its highest response, and a logistic layer turns
these into a score. As convolution is linear in the embeddings, the filters are
applied to the table once, and a text is scored by looking its words up.

The network learns from all labelled texts. They are dealt into blocks of bounded
size; in every pass each block improves the same network with numpy, and the mean of
what the blocks changed goes into the next pass. Only the network passes through the
driver, and its size doesn't grow with the number of texts.

The decision threshold is calibrated for each language on all labelled texts; the
score itself knows nothing but the text.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm import shingles
from recordflow.sources.scratch import materialize

SLOT_BITS = 21
BEGINNINGS = (4, 5, 6, 7)  # bytes
# A word is known if it is in that many labelled texts, and in that share of them.
LEAST_TEXTS = 5
LEAST_SHARE = 1 / 1200
SHRINKAGE = 20.0
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
BLOCK_TEXTS = 6000
BLOCK_BYTES = 1 << 27
EPOCHS = 6
LEAST_CALIBRATED = 50
# Bits that mark which documents may have a label: 8 MB, however many have one.
LABEL_BITS = 1 << 26
# Words of a block that are scored at once.
SCORED_WORDS = 1 << 18
# Scores are counted in that many steps to find a language's threshold.
SCORE_STEPS = 4096
# Changes are added up as whole multiples of this, so their order decides nothing.
_UNIT = 2.0 ** -32


_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] = _FOLDED[97:123]


def word_forms(found: shingles.Words) -> np.ndarray:
    """``(forms, words)`` hashes of every word and of its longer and longer
    beginnings; 0 where a word has no more bytes than the beginning."""
    forms = np.zeros((1 + len(BEGINNINGS), len(found.hashes)), dtype=np.uint64)
    forms[0] = found.hashes
    rest = np.flatnonzero(found.ends - found.begins > BEGINNINGS[0])
    state = np.zeros(len(rest), dtype=np.uint64)
    for j in range(BEGINNINGS[-1]):
        state = state * np.uint64(0x100000001B3) + _FOLDED[found.raw[found.begins[rest] + j]] + np.uint64(1)
        if j + 1 in BEGINNINGS:
            forms[1 + BEGINNINGS.index(j + 1), rest] = shingles.mix(state)
            longer = found.ends[rest] - found.begins[rest] > j + 2
            rest, state = rest[longer], state[longer]
    return forms


class Vocabulary:
    """Rows of the embedding table by hash; row 0 is for unknown words."""

    def __init__(self, hashes: np.ndarray):
        """``hashes`` of the known forms, the most telling first. Of two forms in
        one slot the first stays."""
        self.known = np.concatenate((np.zeros(1, np.uint64), hashes))
        self.slots = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.slots[self._slot(hashes[::-1])] = np.arange(len(hashes), 0, -1)

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def rows(self, forms: np.ndarray) -> np.ndarray:
        """The row of each word: that of its most telling known form."""
        unknown = np.int32(len(self.known))
        best = np.full(forms.shape[1], unknown, dtype=np.int32)
        for hashes in forms:
            found = self.slots[self._slot(hashes)]
            found[(found == 0) | (self.known[found] != hashes)] = unknown
            np.minimum(best, found, out=best)
        best[best == unknown] = 0
        return best


class Network(NamedTuple):
    """Embeddings, one ``(width, dimensions, filters)`` array for each width, and the
    logistic layer's weights, of which the last is the bias."""

    words: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray

    def layers(self) -> np.ndarray:
        """All parameters but the embeddings in rows as long as theirs."""
        flat = np.concatenate([*(kernel.ravel() for kernel in self.filters), self.output])
        return np.pad(flat, (0, -len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)

    def plus(self, words: np.ndarray, layers: np.ndarray) -> Network:
        """The network after a change of its embeddings and :meth:`layers`."""
        flat, filters = layers.ravel(), []
        for kernel in self.filters:
            filters.append(kernel + flat[:kernel.size].reshape(kernel.shape))
            flat = flat[kernel.size:]
        return Network(self.words + words, filters, self.output + flat[:len(self.output)])


def new_network(odds: np.ndarray, share: float, rng: np.random.Generator) -> Network:
    """A network to start from, for texts of which ``share`` are toxic. One dimension of
    the embeddings starts as the rows' log-``odds``, so that the highest responses point
    at telling words from the beginning."""
    table = rng.normal(0, 0.05, (len(odds), DIMENSIONS))
    table[:, 0] = odds
    filters = [rng.normal(0, 0.05, (w, DIMENSIONS, FILTERS)) for w in WIDTHS]
    for kernel in filters:
        kernel[:, 0, :] += 1 / len(kernel)
    return Network(table, filters, np.append(np.full(len(WIDTHS) * FILTERS, 0.1), np.log(share / (1 - share)) - 1.0))


def train_pass(network: Network, inputs: list[np.ndarray], labels: np.ndarray, order: np.ndarray,
               rate: float) -> Network:
    """The network after one pass of stochastic gradient descent over texts given as rows
    of the embedding table."""
    table, filters = network.words.copy(), [kernel.copy() for kernel in network.filters]
    output, bias = network.output[:-1].copy(), float(network.output[-1])
    for i in order:
        words = inputs[i]
        rows = table[words]
        pooled = np.zeros(len(output))
        peaks: list[tuple[int, int, np.ndarray]] = []
        for k, kernel in enumerate(filters):
            count = len(words) - len(kernel) + 1
            if count < 1:
                continue
            response = sum(rows[j:j + count] @ kernel[j] for j in range(len(kernel)))
            top = response.argmax(axis=0)
            value = response[top, np.arange(FILTERS)]
            pooled[k * FILTERS:(k + 1) * FILTERS] = np.maximum(value, 0)
            peaks += [(k, f, top[f]) for f in np.flatnonzero(value > 0)]
        error = labels[i] - 1 / (1 + np.exp(-np.clip(output @ pooled + bias, -30, 30)))
        back = error * output
        output += rate * error * pooled
        bias += rate * error
        for k, f, at in peaks:
            width = len(filters[k])
            step = rate * back[k * FILTERS + f]
            part = words[at:at + width]
            change = step * rows[at:at + width]
            table[part] += step * filters[k][:, :, f]
            filters[k][:, :, f] += change
    return Network(table, filters, np.append(output, bias))


class Scorer:
    """A trained network with its filters applied to the embedding table."""

    def __init__(self, vocabulary: Vocabulary, network: Network):
        self.responses = [[(network.words @ part).astype(np.float32) for part in kernel]
                          for kernel in network.filters]
        self.vocabulary, self.output, self.bias = vocabulary, network.output[:-1], float(network.output[-1])

    def score(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Toxicity of each text from 0 to 1; a text without words has that of the
        bias alone."""
        pooled = np.zeros((len(bounds) - 1, len(self.output)))
        for k, parts in enumerate(self.responses):
            starts, ends = bounds[:-1], bounds[1:] - len(parts) + 1
            full = np.flatnonzero(ends > starts)
            if not len(full):
                continue
            count = len(words) - len(parts) + 1
            response = sum(part[words[j:j + count]] for j, part in enumerate(parts))
            # Every second run lies between two texts and is left out.
            cuts = np.stack([starts[full], ends[full]], axis=1).ravel()
            cuts = cuts[:-1] if cuts[-1] >= count else cuts
            most = np.maximum.reduceat(response, cuts, axis=0)[::2]
            pooled[full, k * FILTERS:(k + 1) * FILTERS] = np.maximum(most, 0)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias, -30, 30)))


def _maybe_in(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``docs`` without most of those whose ``doc_id`` isn't in ``known``. Ids are
    hashed to bits of a table of fixed size, so a join that follows moves few texts in
    vain; it has to drop the rows that share a bit with another id."""
    bit = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(LABEL_BITS))
    bits = (known.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "bucket")
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*docs.columns))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, lang, text, toxic`` of all labelled rows of ``docs``."""
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic")))
    return materialize(_maybe_in(docs, known).join(known, "doc_id").select("doc_id", "lang", "text", "toxic"),
                       "labelled_texts")


def learn_vocabulary(examples: DataFrame, count: int, share: float) -> tuple[Vocabulary, np.ndarray]:
    """Forms that occur in enough of the ``count`` texts in ``examples``, and for each row
    how much likelier a text with the form is toxic than the ``share`` of all: log-odds
    from text counts, shrunk towards none."""
    def count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shingles.text_slices(batch):
                found = shingles.words(part.column("text"))
                forms = word_forms(found)
                own = [np.unique(forms[:, a:b]) for a, b in zip(found.bounds, found.bounds[1:])]
                toxic = np.repeat(part.column("toxic").to_numpy(), [len(f) for f in own])
                known, at = np.unique(np.concatenate(own), return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(known.view(np.int64)), pa.array(np.bincount(at, minlength=len(known))),
                     pa.array(np.bincount(at, toxic, len(known)).astype(np.int64))], names=["form", "texts", "toxic"])

    rows = (examples.select("text", "toxic").mapInArrow(count_forms, "form bigint, texts bigint, toxic bigint")
            .where("form <> 0").groupBy("form").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
            .where(F.col("texts") >= max(LEAST_TEXTS, count * LEAST_SHARE)).toArrow())
    forms, texts, toxic = (rows.column(i).combine_chunks().to_numpy() for i in range(3))
    odds = np.log((toxic + SHRINKAGE * share) / (texts - toxic + SHRINKAGE * (1 - share))
                  * (1 - share) / share)
    order = np.lexsort((forms, -np.abs(odds)))
    return Vocabulary(forms[order].view(np.uint64)), np.concatenate(([0.0], odds[order]))


def _blocks(examples: DataFrame, vocabulary: Vocabulary, blocks: int) -> DataFrame:
    """The texts as rows of the embedding table, in one row for each block: ``toxic`` and
    ``lang`` of its texts, the ``size`` of each in words, and their joined ``words``.

    A block is put together in Python and stored as plain bytes, as short as the size of
    the table allows, so that Spark never holds its texts as objects."""
    shared = examples.sparkSession.sparkContext.broadcast(vocabulary)
    kind = _row_type(len(vocabulary.known))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shingles.text_slices(batch):
                found = shingles.words(part.column("text"))
                rows = shared.value.rows(word_forms(found)).astype(kind)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("toxic"), part.column("lang"),
                     pa.array([rows[a:b].tobytes() for a, b in zip(found.bounds, found.bounds[1:])],
                              pa.binary())], names=["doc_id", "toxic", "lang", "words"])

    def join(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by([(c, "ascending") for c in ("doc_id", "words", "toxic")])
        words = texts.column("words").to_pylist()
        return pa.table({"toxic": [texts.column("toxic").to_pylist()], "lang": [texts.column("lang").to_pylist()],
                         "size": [[len(w) // kind.itemsize for w in words]], "words": [b"".join(words)]},
                        schema=pa.schema({"toxic": pa.list_(pa.int32()), "lang": pa.list_(pa.string()),
                                          "size": pa.list_(pa.int32()), "words": pa.binary()}))

    return materialize(
        examples.mapInArrow(encode, "doc_id bigint, toxic int, lang string, words binary")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
        .repartitionById(blocks, "block").groupBy("block")
        .applyInArrow(join, "toxic array<int>, lang array<string>, size array<int>, words binary"), "text_blocks")


def _row_type(rows: int) -> np.dtype:
    """The shortest type that numbers so many rows of the embedding table."""
    return np.min_scalar_type(max(rows, 256))


def _read_blocks(batch: pa.RecordBatch, kind: np.dtype) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """Joined words, the texts' bounds in them, labels and languages of each block."""
    for toxic, lang, size, words in zip(*(batch.column(c) for c in ("toxic", "lang", "size", "words"))):
        yield (np.frombuffer(words.as_buffer(), kind), np.concatenate(([0], np.cumsum(size.values.to_numpy()))),
               toxic.values.to_numpy(), lang.values)


def train(blocks: DataFrame, network: Network, rng: np.random.Generator) -> Network:
    """Fit the network to all texts. An embedding changes by the mean over the blocks that
    changed it, everything else by the mean over all blocks."""
    columns = [f"d{i}" for i in range(DIMENSIONS)]
    for epoch in range(EPOCHS):
        shared = blocks.sparkSession.sparkContext.broadcast(network)
        kind = _row_type(len(network.words))

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = shared.value
            for batch in batches:
                for words, bounds, labels, _ in _read_blocks(batch, kind):
                    inputs = [words[a:b] for a, b in zip(bounds, bounds[1:])]
                    orders = copy.deepcopy(rng)
                    order = [orders.permutation(len(inputs)) for _ in range(epoch + 1)][-1]
                    after = train_pass(start, inputs, labels, order, 0.1 / (1 + epoch))
                    changed = np.flatnonzero((after.words != start.words).any(axis=1))
                    layers = after.layers() - start.layers()
                    change = np.concatenate((after.words[changed] - start.words[changed], layers))
                    change = np.rint(change / _UNIT).astype(np.int64)
                    at = np.concatenate((changed, len(start.words) + np.arange(len(layers))))
                    yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, change.T.copy())], names=["at", *columns])

        found = (blocks.mapInArrow(improve, ", ".join(f"{c} bigint" for c in ("at", *columns)))
                 .groupBy("at").agg(*((F.sum(c) / F.count(c)).alias(c) for c in columns)).toArrow())
        at, *change = (found.column(i).combine_chunks().to_numpy() for i in range(1 + DIMENSIONS))
        total = np.zeros((len(network.words) + len(network.layers()), DIMENSIONS))
        total[at] = np.column_stack(change) * _UNIT
        network = network.plus(total[:len(network.words)], total[len(network.words):])
    return network


def learn(examples: DataFrame, seed: int = 5) -> tuple[Scorer, dict[str, float]]:
    """A scorer trained on all ``examples`` and its thresholds by language."""
    count, size, toxic = examples.agg(F.count(F.lit(1)), F.sum(F.octet_length("text")), F.avg("toxic")).first()
    vocabulary, odds = learn_vocabulary(examples, count, float(np.clip(toxic or 0.5, 0.01, 0.99)))
    rng = np.random.default_rng(seed)
    network = new_network(odds, float(np.clip(0.5 if toxic is None else toxic, 0.01, 0.99)), rng)
    if not count:
        return Scorer(vocabulary, network), {}
    blocks = _blocks(examples, vocabulary, math.ceil(max(count / BLOCK_TEXTS, size / BLOCK_BYTES, 1)))
    scorer = Scorer(vocabulary, train(blocks, network, rng))
    return scorer, language_thresholds(blocks, scorer)


def _runs(bounds: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """``bounds`` of texts in runs of about ``limit`` words; a longer text is a run of its own."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1, start + 1)
        yield bounds[start:stop + 1]
        start = stop


def language_thresholds(blocks: DataFrame, scorer: Scorer) -> dict[str, float]:
    """For each language with enough texts, the threshold with the best F1."""
    shared = blocks.sparkSession.sparkContext.broadcast(scorer)
    kind = _row_type(len(scorer.vocabulary.known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, bounds, labels, languages in _read_blocks(batch, kind):
                scores = np.concatenate([shared.value.score(words[part[0]:part[-1]], part - part[0])
                                         for part in _runs(bounds, SCORED_WORDS)])
                yield pa.RecordBatch.from_arrays([languages, pa.array(scores), pa.array(labels)],
                                                 names=["lang", "score", "toxic"])

    steps = (blocks.mapInArrow(score, "lang string, score double, toxic int").where("lang is not null")
             .groupBy("lang", F.floor(F.col("score") * SCORE_STEPS).alias("step"))
             .agg(F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("toxic"), F.min("score").alias("low"),
                  F.max("score").alias("high")).toPandas().sort_values(["lang", "step"], ascending=[True, False]))
    out = {}
    for language, own in steps.groupby("lang"):
        hits, texts = own["toxic"].cumsum().to_numpy(), own["texts"].cumsum().to_numpy()
        if texts[-1] < LEAST_CALIBRATED or not hits[-1]:
            continue
        best = int((2 * hits / (texts + hits[-1])).argmax())
        below = own["high"].iloc[best + 1] if best + 1 < len(own) else 0.0
        out[language] = float((own["low"].iloc[best] + below) / 2)
    return out


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, threshold, flagged`` for every row of ``docs``
    (``doc_id, text, lang``), trained on all ``labels`` (``doc_id, toxic``).

    ``flagged`` compares the score with the language's threshold, 0.5 where a
    language, null included, has too few examples. Null texts count as empty,
    which have a score too, and repeated rows have equal ones. Without labels all
    scores are alike. Other columns are ignored."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                       F.coalesce("text", F.lit("")).alias("text"))
    scorer, thresholds = learn(labelled_texts(docs, labels))
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shingles.text_slices(batch):
                found = shingles.words(part.column("text"))
                rows = shared.value.vocabulary.rows(word_forms(found))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("lang"),
                     pa.array(shared.value.score(rows, found.bounds), pa.float64())],
                    names=["doc_id", "lang", "score"])

    threshold = F.lit(0.5)
    for language, value in thresholds.items():
        threshold = F.when(F.col("lang") == language, value).otherwise(threshold)
    return (docs.mapInArrow(score, "doc_id bigint, lang string, score double")
            .select("doc_id", "score", threshold.alias("threshold"))
            .withColumn("flagged", F.col("score") >= F.col("threshold")))
