"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalog.llm.words import blocks, mix, text_bytes

#: Length of a language's profile and of a document's: its most frequent n-grams.
PROFILE_SIZE = 300

#: Labelled documents of one language that a profile is learned from, about.
ROWS_PER_LANGUAGE = 5000

#: Bytes of text ranked at once: the arrays of their n-grams stay in the processor's cache.
RANKED_BYTES = 128 << 10

UNKNOWN = "und"

_ROW_BITS, _GRAM_BITS = np.uint64(21), np.uint64(43)


@cache
def _letters() -> np.ndarray:
    """Lower-case code of every letter, and 1 for any other character."""
    codes = np.ones(0x110000, np.uint64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            codes[code] = ord(char.lower()[0])
    return codes


def letter_grams(column: pa.Array) -> np.ndarray:
    """Every 1-, 2- and 3-gram of every text, as ``row << 43 | gram``, sorted.

    Case doesn't count, and all between two words counts as one space. A gram is a
    43-bit hash of its characters. A text without letters has none.
    """
    data, offsets = text_bytes(column)
    codes = _letters()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    heads = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=heads[1:])
    row = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(heads[offsets]))
    # Each text gets its own spaces: one of several in a row stays.
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 1) | (codes[:-1] != 1) | (row[1:] != row[:-1])
    codes, row = codes[keep], row[keep]
    found = [(row[codes != 1], codes[codes != 1])]
    for n in (2, 3):
        if len(codes) >= n:
            inside = row[n - 1:] == row[:len(row) - n + 1]
            grams = codes[:len(codes) - n + 1].copy()
            letters = grams != 1
            for i in range(1, n):
                part = codes[i:len(codes) - n + 1 + i]
                grams |= part << np.uint64(21 * i)
                letters |= part != 1
            inside &= letters
            found.append((row[:len(row) - n + 1][inside], grams[inside]))
    return np.sort(np.concatenate([(row << _GRAM_BITS) | (mix(grams) >> _ROW_BITS) for row, grams in found]))


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values of a sorted array and how often each occurs."""
    if not len(values):
        return values, np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[first], np.diff(np.append(first, len(values)))


def top_grams(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's most frequent n-grams: row, gram and rank from 0, ties by the gram's hash."""
    keys, counts = counted(letter_grams(column))
    row, gram = (keys >> _GRAM_BITS).astype(np.int64), keys & np.uint64((1 << 43) - 1)
    most = np.uint64((1 << 24) - 1)
    order = np.argsort((keys >> _GRAM_BITS << _GRAM_BITS)
                       | ((most - np.minimum(counts.astype(np.uint64), most)) << np.uint64(19))
                       | (gram >> np.uint64(24)), kind="stable")
    first = np.searchsorted(row, np.arange(len(column)))
    rank = np.arange(len(row)) - first[row]
    kept = rank < size
    return row[kept], gram[order][kept], rank[kept]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE,
                   rows_per_language: int = ROWS_PER_LANGUAGE) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, first the most frequent one.

    ``labelled`` has ``text`` and ``lang``; rows without a label are left out. Of a
    language with more rows than ``rows_per_language``, a random share of about that many
    is read, chosen by a hash of the text.
    """
    labelled = labelled.where("lang is not null").select("lang", "text")
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not rows:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in rows.items() for x in (lang, min(1.0, rows_per_language / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", RANKED_BYTES):
                names = block.column("lang").dictionary_encode()
                row_lang = names.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
                grams = letter_grams(block.column("text"))
                own = np.sort((row_lang[(grams >> _GRAM_BITS).astype(np.int64)] << _GRAM_BITS)
                              | (grams & np.uint64((1 << 43) - 1)))
                keys, counts = counted(own)
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array((keys >> _GRAM_BITS).astype(np.int64))),
                     pa.array((keys & np.uint64((1 << 43) - 1)).astype(np.int64)), pa.array(counts.astype(np.int64))],
                    names=["lang", "gram", "n"])

    counts = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    profiles: dict[str, list[int]] = {}
    # At most ``size`` rows a language.
    for r in counts.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


def identify_languages(documents: DataFrame, profiles: dict[str, list[int]],
                       size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to ``documents``, judging each whole ``text``.

    A document's n-grams are ranked by frequency. Its distance to a language is the sum,
    over them, of how far each stands from its place in the language's profile, and
    ``size`` if it isn't there. The nearest language wins; ties go to the first name.
    The score is 1 at distance 0, and 0 where no n-gram is shared. A null text, or one
    without a letter, is ``und`` with score 0, and so is every text if ``profiles`` is
    empty. Columns of these two names are replaced.
    """
    languages = sorted(profiles)
    known = np.unique(np.array([g for lang in languages for g in profiles[lang]], np.int64)).astype(np.uint64)
    places = np.full((len(languages), len(known) + 1), -1, np.int64)
    for i, lang in enumerate(languages):
        places[i, np.searchsorted(known, np.array(profiles[lang], np.uint64))] = np.arange(len(profiles[lang]))
    kept = documents.drop("lang_pred", "lang_score")
    names = np.array([*languages, UNKNOWN], object)

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        row, gram, rank = top_grams(texts, size)
        grams = np.bincount(row, minlength=len(texts))
        if not len(known) or not len(row):
            return np.full(len(texts), len(languages)), np.zeros(len(texts))
        at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
        at = np.where(known[at] == gram, at, len(known))
        far = np.empty((len(languages), len(texts)))
        for i in range(len(languages)):
            place = places[i, at]
            far[i] = np.bincount(row, np.where(place < 0, size, np.abs(place - rank)), len(texts))
        nearest = far.argmin(0)
        score = np.where(grams > 0, 1 - far.min(0) / np.maximum(1, grams * size), 0.0)
        return np.where(grams > 0, nearest, len(languages)), score

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", RANKED_BYTES):
                best, score = predict(block.column(block.schema.get_field_index("text")))
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(names[best], pa.string()), pa.array(score)],
                                                 names=[*block.schema.names, "lang_pred", "lang_score"])

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema
    return kept.mapInArrow(identify, schema)


def keep_known_languages(documents: DataFrame, min_score: float = 0.2) -> DataFrame:
    """``documents`` whose text is in a language that the labelled ones among them teach.

    Texts without a letter and those with a score below ``min_score`` go: they resemble no
    language's profile. A wrong label keeps its document. All columns are kept.
    """
    # Numbered names keep columns that are called like the prediction's.
    names = {c: c if c == "text" else f"c{i}" for i, c in enumerate(documents.columns)}
    judged = identify_languages(documents.withColumnsRenamed(names), learn_profiles(documents))
    return (judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= min_score))
            .drop("lang_pred", "lang_score").withColumnsRenamed({new: old for old, new in names.items()}))
