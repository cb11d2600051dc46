"""Fingerprints of documents from their Lempel-Ziv phrases."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.llm.near_duplicates import dart_signatures
from stratalog.llm.words import mix, segment_hashes

#: Coordinates of a fingerprint; each is four hexadecimal digits.
SIZE = 64

#: Characters whose phrases are hashed together; it bounds memory, not a text's length.
CHUNK_CHARS = 1 << 20

_LAST = -(2**63)


def phrase_ends(text: str, known: set[str], start: int = 0) -> list[int]:
    """Parse ``text`` from ``start`` into dictionary phrases; add them to ``known``.

    A phrase is the shortest piece that isn't known yet. All its beginnings are known then,
    so the search can start at the last phrase's length and go either way. A known rest at
    the end adds no phrase.
    """
    ends, size, length = [], 1, len(text)
    while start < length:
        end = min(start + size, length)
        if text[start:end] in known:
            end += 1
            while end <= length and text[start:end] in known:
                end += 1
            if end > length:
                break
        else:
            while end - 1 > start and text[start:end - 1] not in known:
                end -= 1
        known.add(text[start:end])
        ends.append(end)
        size, start = end - start, end
    return ends


def half_replaced(text: str, other: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def phrases_of_both(text: str, edited: str) -> tuple[list[int], list[int]]:
    """Phrase ends of a text and of its edited form; their common first half is parsed once."""
    known: set[str] = set()
    ends = phrase_ends(text, known)
    shared = bisect_right(ends, len(text) - len(text) // 2)
    starts = [0, *ends]
    known.difference_update([text[a:b] for a, b in pairwise(starts[shared:])])
    return ends, ends[:shared] + phrase_ends(edited, known, starts[shared])


def fingerprint_lines(texts: list[str], ends: list[list[int]], size: int) -> np.ndarray:
    """Minimum-hash signatures of the texts' phrase sets, 16 bits a coordinate (no phrase: all 0)."""
    codes = mix(np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
    first = np.cumsum([0, *map(len, texts)])
    number = np.array([len(x) for x in ends])
    row = np.repeat(np.arange(len(texts)), number)
    stop = np.concatenate([np.array(x, np.int64) for x in ends]) + first[row]
    start = np.roll(stop, 1)
    heads = (np.cumsum(number) - number)[number > 0]
    start[heads] = first[:-1][number > 0]
    lines = mix(dart_signatures(row, segment_hashes(codes, start, stop), len(texts), size)) % np.uint64(65535) + np.uint64(1)
    lines[number == 0] = 0
    return lines.astype(np.uint16)


def _in_order(documents: DataFrame, buckets: int) -> DataFrame:
    """Documents by descending id in buckets, each followed by the next bucket's first one.

    Bucket borders are approximate quantiles of the ids, so no task holds more than a
    bounded share, whatever the ids are. The last bucket is followed by the first one.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                            F.coalesce("doc_id", F.lit(_LAST)).alias("_id"), F.xxhash64("text").alias("_tie"))
    ids = documents.select(F.coalesce("doc_id", F.lit(_LAST)).alias("_id"))
    steps = [i / buckets for i in range(1, buckets)]
    borders = sorted(set(ids.approxQuantile("_id", steps, 1 / (4 * buckets))) if steps else ())
    cut = Bucketizer(splits=[-float("inf"), *(borders or [0.0]), float("inf")], inputCol="_id", outputCol="_bucket")
    heads = sorted(((r["_bucket"], r["head"]) for r in
                    cut.transform(ids).groupBy("_bucket").agg(F.max("_id").alias("head")).collect()), reverse=True)
    # One row a bucket: its first document also goes to the bucket before it.
    before = [(bucket, head, heads[i - 1][0]) for i, (bucket, head) in enumerate(heads)]
    heads = F.broadcast(documents.sparkSession.createDataFrame(before, "_bucket double, _head long, _before double"))
    own = F.struct(F.col("_bucket").alias("bucket"), F.lit(False).alias("is_next"))
    ahead = F.struct(F.col("_before").alias("bucket"), F.lit(True).alias("is_next"))
    placed = cut.transform(rows).join(heads, "_bucket").withColumn(
        "_at", F.explode(F.when(F.col("_id") == F.col("_head"), F.array(own, ahead)).otherwise(F.array(own))))
    return (placed.select("_at.*", "doc_id", "text", "_id", "_tie").repartition("bucket")
            .sortWithinPartitions("bucket", "is_next", F.desc("_id"), "_tie")
            .select("bucket", "is_next", "doc_id", "text"))


def fingerprint_documents(documents: DataFrame, size: int = SIZE, buckets: int | None = None) -> DataFrame:
    """Fingerprint every document, an edited form of it, and compare them.

    ``documents`` has ``doc_id`` and ``text``. Each whole text is parsed into Lempel-Ziv
    phrases, and the fingerprint is a minimum-hash signature of their set: two fingerprints
    agree in about the share of phrases that the texts have in common, as two texts do that
    compress well together. The edited form has its last half replaced by the start of the
    next document, in descending order of ids; the last one is followed by the first.

    Returns ``doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited,
    near_next``, one row a document. The last two are the likeness (0 to 1) to the edited
    form and to the next document. Null and empty texts have no phrases: their fingerprint
    is all zeros, like each other's and unlike any other. Null ids come last; rows of one
    id are ordered by a hash of their text. ``buckets`` (by default four for each shuffle
    partition) only deals out the work.
    """
    if buckets is None:
        buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def lines(rows: list[tuple]) -> pa.RecordBatch:
        """Fingerprints of all rows but the last, which is only the next one."""
        texts = [row[3] for row in rows]
        edited = [half_replaced(a, b) for a, b in pairwise(texts)]
        both = [phrases_of_both(a, b) for a, b in zip(texts, edited, strict=False)]
        ends = [x[0] for x in both] + [phrase_ends(texts[-1], set())]
        plain = fingerprint_lines(texts, ends, size)
        other = fingerprint_lines(edited, [x[1] for x in both], size)
        text_of = lambda found: [line.astype(">u2").tobytes().hex() for line in found]
        keep = [i for i, (a, b) in enumerate(pairwise(rows)) if not a[1] and a[0] == b[0]]
        found = pa.RecordBatch.from_arrays(
            [pa.array([row[2] for row in rows[:-1]], pa.int64()), pa.array([len(x) for x in texts[:-1]], pa.int64()),
             pa.array(edited, pa.string()), pa.array(text_of(plain[:-1]), pa.string()), pa.array(text_of(other), pa.string()),
             pa.array((plain[:-1] == other).mean(axis=1)), pa.array((plain[:-1] == plain[1:]).mean(axis=1))],
            names=["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
        return found.take(pa.array(keep, pa.int64()))

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                held.append(row)
                chars += len(row[3])
                if chars > CHUNK_CHARS and len(held) > 1:
                    yield lines(held)
                    held, chars = held[-1:], len(row[3])
        if len(held) > 1:
            yield lines(held)

    return _in_order(documents, buckets).mapInArrow(
        fingerprint, "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
                     "near_edited double, near_next double")
