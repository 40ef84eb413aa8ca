"""Language identification by Bayesian fusion of evidence.

Each record brings up to four kinds of evidence: its text, the language its
markup declares, the suffix of its address, and its host. The text's likelihood
comes from byte trigrams hashed into :data:`BUCKETS`, counted per declared
language over all records. A declaration is taken to be right in
:data:`TRUST_OF_DECLARATION` of all cases. Host priors are counted by host and
smoothed towards those of the host's suffix, and these towards all records, so a
host with few records leans on its surroundings. A text that no known language explains better
than evenly spread trigrams is of no language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.llm import shingles
from recordflow.sources.scratch import materialize

BUCKETS = 1 << 15
LEAST_RECORDS = 5
TEMPER = 4.0  # neighbouring trigrams repeat each other's evidence
HOST_STRENGTH = 20.0
TRUST_OF_DECLARATION = 0.9
LEAST_PROBABILITY = 0.5
UNKNOWN = "und"

_A, _B, _C = (np.uint32(m) for m in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte trigrams at every byte of ``texts`` but the last two,
    A-Z as a-z and all that is no letter as one space, and the texts' bounds."""
    raw, bounds = shingles.utf8_buffer(texts)
    letters = _LETTER[raw]
    mixed = letters[:-2] * _A + letters[1:-1] * _B + letters[2:] * _C
    return (mixed >> np.uint32(17)).astype(np.int64), bounds


_LETTER = np.full(256, 32, dtype=np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _ranges(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last bound of each text's own trigrams."""
    return bounds[:-1], np.maximum(bounds[1:] - 2, bounds[:-1])


def trigram_counts(records: DataFrame, languages: list[str]) -> np.ndarray:
    """``(languages, BUCKETS)`` counts over all ``records`` (``text, declared``).
    Each task sends one row per language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        place = {language: i for i, language in enumerate(languages)}
        for batch in batches:
            for part in shingles.text_slices(batch):
                grams, bounds = _trigrams(part.column("text"))
                declared = np.array([place.get(d, -1) for d in part.column("declared").to_pylist()])
                begins, ends = _ranges(bounds)
                owner = np.full(len(grams) + 1, -1)
                for i in np.flatnonzero(declared >= 0):
                    owner[begins[i]:ends[i]] = declared[i]
                for i in np.unique(declared[declared >= 0]):
                    totals[i] += np.bincount(grams[owner[:-1] == i], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(languages, pa.string()), pa.array(list(totals), pa.list_(pa.int64()))],
            names=["language", "counts"])

    # Sums over tasks, bucket by bucket, so that no task gathers all of them.
    rows = (records.select("text", "declared").mapInArrow(count, "language string, counts array<bigint>")
            .select("language", F.posexplode("counts").alias("bucket", "n")).where("n > 0")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n"))
            .groupBy("language").agg(F.collect_list(F.struct("bucket", "n")).alias("found")).collect())
    out = np.zeros((len(languages), BUCKETS))
    for row in rows:
        at = np.array([(f["bucket"], f["n"]) for f in row["found"]])
        out[languages.index(row["language"]), at[:, 0]] = at[:, 1]
    return out


def language_codes(records: DataFrame) -> list[str]:
    """The codes of all languages that Java knows, a few hundred. Whatever else
    records declare is no language, so that their number has a bound."""
    locale = records.sparkSession._jvm.java.util.Locale
    return sorted({*locale.getISOLanguages(), *(known.getLanguage() for known in locale.getAvailableLocales())} - {""})


def host_counts(records: DataFrame) -> DataFrame:
    """``suffix, host, own, above``: how many records of the host, and of all hosts with
    its suffix, declare each language (``language, n``), for every host."""
    counts = materialize(records.groupBy("suffix", "host", "language").agg(F.count(F.lit(1)).alias("n")),
                         "host_languages")
    listed = lambda column: F.collect_list(F.when(F.col("language") >= 0, F.struct("language", "n"))).alias(column)
    suffixes = (counts.groupBy("suffix", "language").agg(F.sum("n").alias("n"))
                .groupBy(F.col("suffix").alias("of")).agg(listed("above")))
    return (counts.groupBy("suffix", "host").agg(listed("own"))
            .join(suffixes, F.col("suffix").eqNullSafe(F.col("of"))).drop("of"))


def _dense(column: pa.Array, languages: int) -> np.ndarray:
    """Lists of ``language, n`` as one row of counts each."""
    out = np.zeros((len(column), languages))
    row = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
    language, n = column.flatten().flatten()
    out[row, language.to_numpy()] = n.to_numpy()
    return out


def _fuse(evidence: np.ndarray, declared: np.ndarray, own: np.ndarray, above: np.ndarray,
          everywhere: np.ndarray) -> np.ndarray:
    """Log-probabilities up to a constant of every language and, last, of none.
    ``declared`` is -1 where no language is declared. A record's own declaration is
    taken out of the counts of its host, so that it speaks once."""
    languages = len(everywhere)
    said = np.flatnonzero(declared >= 0)
    for counts in (own, above):
        counts[said, declared[said]] -= 1
    prior = everywhere
    for counts in (above, own):
        prior = (counts + HOST_STRENGTH * prior) / (counts.sum(axis=1, keepdims=True) + HOST_STRENGTH)
    # A declaration is right with TRUST_OF_DECLARATION, or names any other language.
    trust = np.zeros((len(declared), languages))
    trust[said] = np.log(max((1 - TRUST_OF_DECLARATION) / max(languages - 1, 1), 1e-9))
    trust[said, declared[said]] = np.log(TRUST_OF_DECLARATION)
    return np.column_stack((evidence[:, :-1] + np.log(prior) + trust, evidence[:, -1] + np.log(1e-3)))


def _judge(records: DataFrame, languages: list[str], counts: np.ndarray, everywhere: np.ndarray):
    """A function of text, declared language and host counts that returns the likeliest
    language and its probability. Only these columns go to Python, and once."""
    rates = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS))
    table = np.vstack([rates, np.full(BUCKETS, -np.log(BUCKETS))]).T.astype(np.float32)
    shared = records.sparkSession.sparkContext.broadcast(np.ascontiguousarray(table))
    names = pa.array([*languages, UNKNOWN])

    def weigh(texts: pa.Array) -> np.ndarray:
        logs = shared.value
        grams, bounds = _trigrams(texts)
        sums = np.zeros((len(texts), logs.shape[1]))
        begins, ends = _ranges(bounds)
        for i in np.flatnonzero(ends > begins):
            own = grams[begins[i]:ends[i]]
            sums[i] = np.bincount(own, minlength=BUCKETS) @ logs if len(own) > BUCKETS else \
                logs[own].sum(axis=0, dtype=np.float64)
        return sums / TEMPER

    @F.arrow_udf("struct<language: string, probability: double>")
    def judge(text: pa.Array, language: pa.Array, own: pa.Array, above: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([text, language, own, above], names=["text", "language", "own", "above"])
        parts = []
        for part in shingles.text_slices(rows):
            logs = _fuse(weigh(part.column("text")), part.column("language").to_numpy(),
                         _dense(part.column("own"), len(languages)), _dense(part.column("above"), len(languages)),
                         everywhere)
            best = logs.argmax(axis=1)
            share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            parts.append(pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(share)],
                                                    names=["language", "probability"]))
        return pa.concat_arrays(parts)

    # Otherwise a filter on the result would run the function a second time.
    return judge.asNondeterministic()


def identify(records: DataFrame, text: Column, declared: Column, host: Column,
             suffix: Column | None = None, least_records: int = LEAST_RECORDS,
             least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """``record`` (the row of ``records`` as a struct), ``language``,
    ``probability`` and ``kept``.

    The languages are those that at least ``least_records`` records declare, or
    one in a hundred where that is fewer. A declaration counts by its language code, as
    ``en`` in ``en-GB``; one without a known code is as good as none.
    ``kept`` is false for a text that fits none, or none with at least
    ``least_probability``. Null evidence says nothing; a null or empty text has the
    language that the other evidence makes likeliest, with its probability. If no
    record declares a language, none is known and no record is kept."""
    code = F.regexp_extract(F.lower(F.trim(declared)), "^([a-z]{2,3})([-_].*)?$", 1)
    rows = records.select(
        F.struct(*(records[c] for c in records.columns)).alias("record"),
        F.coalesce(text, F.lit("")).alias("text"), F.when(code.isin(language_codes(records)), code).alias("declared"),
        host.alias("host"), (F.lit(None).cast("string") if suffix is None else suffix).alias("suffix"))
    known = materialize(rows.where("declared is not null").groupBy("declared").count(), "declared_languages")
    found = {r["declared"]: r["count"] for r in known.orderBy("declared").collect()}
    languages = [c for c, n in found.items() if n >= min(least_records, sum(found.values()) / 100)]
    number = F.array_position(F.array(*map(F.lit, languages)).cast("array<string>"), F.col("declared")) - 1
    rows = rows.withColumn("language", F.coalesce(number, F.lit(-1)).cast("int"))
    everywhere = np.array([found[c] + 1.0 for c in languages])
    judge = _judge(records, languages, trigram_counts(rows, languages), everywhere / max(everywhere.sum(), 1))
    hosts = materialize(host_counts(rows), "host_counts").alias("h")
    joined = rows.alias("r").join(hosts, F.col("r.host").eqNullSafe(F.col("h.host"))
                                  & F.col("r.suffix").eqNullSafe(F.col("h.suffix")))
    return (joined.select("record", judge("text", "language", "own", "above").alias("found"))
            .select("record", "found.language", "found.probability")
            .withColumn("kept", (F.col("language") != UNKNOWN) & (F.col("probability") >= least_probability)))
