"""Remove passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.llm.tables import work_table
from stratalog.llm.words import blocks, hashed_words, window_hashes

#: Words of the short runs whose smallest hash names a window's bucket.
SEED_WORDS = 8

#: Runs of one minimiser that one task may sort; the windows of more frequent ones are dealt out singly.
BUCKET_RUNS = 10_000

_LAST = 2**63 - 1


def seeded_runs(texts: pa.Array, window: int, seed_words: int) -> tuple[np.ndarray, ...]:
    """Consecutive windows that share a minimiser: text, seed, first word and number of windows.

    A window's minimiser is the smallest hash of its runs of ``seed_words`` words, so equal
    windows have equal ones wherever they stand, and neighbours mostly share theirs.
    """
    words = hashed_words(texts)
    least = np.full(len(words.hashes), np.uint64(2**64 - 1))
    hashes, starts = window_hashes(words, seed_words)
    least[starts] = hashes
    # Minima over 1, 2, 4 ... runs, then over all runs of a window.
    span, wanted = 1, window - seed_words + 1
    while 2 * span <= wanted:
        least[:-span] = np.minimum(least[:-span], least[span:])
        span *= 2
    if wanted > span:
        shift = wanted - span
        least[:-shift] = np.minimum(least[:-shift], least[shift:])
    last = np.repeat(words.first[1:], np.diff(words.first)) - window
    at = np.flatnonzero(np.arange(len(least)) <= last)
    row, seed = words.row[at], least[at]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (seed[1:] != seed[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return row[first], seed[first].view(np.int64), at[first] - words.first[row[first]], np.diff(np.append(first, len(at)))


def _find_runs(documents: DataFrame, window: int, seed_words: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                row, seed, start, n = seeded_runs(block.column("text"), window, seed_words)
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc").take(row), block.column("text_id").take(row), pa.array(seed),
                     pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))],
                    names=["doc", "text_id", "seed", "start", "n"])

    return documents.mapInArrow(find, "doc long, text_id long, seed long, start int, n int")


def _pack(with_runs: DataFrame, window: int) -> DataFrame:
    """The words of every run as one string, words joined by one space."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words = batch.column("text")[i].as_py().encode().split()
                runs = batch.column("runs")[i].values
                start, n = runs.field("start").to_numpy(), runs.field("n").to_numpy()
                packed = [b" ".join(words[a:b]) for a, b in zip(start, start + n + window - 1, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(start), batch.column(c)[i].as_py())) for c in ("doc", "text_id")]
                    + [runs.field("seed"), runs.field("hot"), runs.field("start"), pa.array(packed, pa.string())],
                    names=["doc", "text_id", "seed", "hot", "start", "packed"])

    return with_runs.mapInArrow(pack, "doc long, text_id long, seed long, hot boolean, start int, packed string")


def _first_holders(strings: DataFrame, window: int) -> DataFrame:
    """For each packed string, the first document of its windows, as ranges of equal ones."""

    def search(table: pa.Table) -> pa.RecordBatch:
        # Equal windows are in one bucket, so sorting by bucket and hash puts them together.
        column = table.column("packed").combine_chunks()
        words = hashed_words(column)
        hashes, starts = window_hashes(words, window)
        row = words.row[starts]
        seed, doc = table.column("seed").to_numpy()[row], table.column("doc").to_numpy()[row]
        order = np.lexsort((doc, hashes, seed))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(seed[order]) != 0)
        first = np.empty(len(order), np.int64)
        first[order] = doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        edge = np.ones(len(row), bool)
        edge[1:] = (row[1:] != row[:-1]) | (first[1:] != first[:-1])
        begin = np.flatnonzero(edge)
        offset = (starts - words.first[row])[begin]
        return pa.RecordBatch.from_arrays(
            [pa.array(table.column("seed").to_numpy()[row[begin]]),
             table.column("string_id").combine_chunks().take(pa.array(row[begin])), pa.array(first[begin]),
             pa.array(offset.astype(np.int32)), pa.array(np.diff(np.append(begin, len(row))).astype(np.int32))],
            names=["seed", "string_id", "first", "offset", "n"])

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            seeds = batch.column("seed").to_numpy()
            # Whole buckets only: the last one of a batch may go on in the next.
            whole = int(np.searchsorted(seeds, seeds[-1]))
            if held and (whole or held[-1].column("seed")[-1].as_py() != seeds[-1]):
                yield search(pa.Table.from_batches([*held, batch.slice(0, whole)]))
                held = []
            elif whole:
                yield search(pa.Table.from_batches([batch.slice(0, whole)]))
            held.append(batch.slice(whole))
        if held:
            yield search(pa.Table.from_batches(held))

    return (strings.repartition("seed").sortWithinPartitions("seed")
            .mapInArrow(buckets, "seed long, string_id long, first long, offset int, n int"))


def _first_holders_by_window(strings: DataFrame, window: int) -> DataFrame:
    """As :func:`_first_holders`, for buckets too large for one task: every window is a row of its own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "packed"):
                words = hashed_words(block.column("packed"))
                hashes, starts = window_hashes(words, window)
                row = words.row[starts]
                yield pa.RecordBatch.from_arrays(
                    [*(block.column(c).take(pa.array(row)) for c in ("seed", "string_id", "doc")),
                     pa.array(hashes.view(np.int64)), pa.array((starts - words.first[row]).astype(np.int32))],
                    names=["seed", "string_id", "doc", "hash", "offset"])

    windows = (strings.select("seed", "string_id", "doc", "packed")
               .mapInArrow(cut, "seed long, string_id long, doc long, hash long, offset int"))
    firsts = windows.groupBy("seed", "hash").agg(F.min("doc").alias("first"))
    return windows.join(firsts, ["seed", "hash"]).select("seed", "string_id", "first", "offset", F.lit(1).alias("n"))


def _remove(covered: DataFrame, window: int) -> DataFrame:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept_texts, counts, removed = [], [], []
            for text, copy, spans in zip(*(batch.column(c) for c in ("text", "is_copy", "spans")), strict=True):
                words = (text.as_py() or "").encode().split()
                n = len(words)
                if copy.as_py():
                    words = [] if n >= window else words
                elif spans.is_valid:
                    change = np.zeros(n + 1, np.int64)
                    np.add.at(change, spans.values.field("start").to_numpy(), 1)
                    np.add.at(change, spans.values.field("end").to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                kept_texts.append(b" ".join(words))
                counts.append(n)
                removed.append(n - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept_texts, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    return covered.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string")


def remove_repeated_passages(documents: DataFrame, window: int = 50, seed_words: int = SEED_WORDS) -> DataFrame:
    """Remove every word that lies in a ``window`` of words which a smaller ``doc_id`` has too.

    ``documents`` has ``doc_id`` and ``text``. Windows are judged on the texts as given, and
    compared as words: white space doesn't count. Returns ``doc_id, n_words, n_removed,
    kept_text``, one row a document; the kept words are joined by one space.

    Neighbouring windows with one minimiser form a run. Only minimisers that occur in
    several texts can hold a repeat; their runs are cut out as one packed string each and
    sent to the minimiser's bucket, once for equal strings, where sorting brings equal
    windows together. A minimiser with more than ``BUCKET_RUNS`` runs has its strings cut
    into windows, which are grouped by their hash over all tasks. Later copies of a whole
    text need no search: all of it repeats.

    A null text has no words. A text shorter than ``window`` is kept. Rows that repeat an
    id don't repeat each other, and a null id counts as the last one.
    """
    rows = documents.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), F.xxhash64("text").alias("text_id"), "text")
    ids = work_table(rows.where("text is not null").select("doc", "text_id"), "passage-ids")
    firsts = ids.groupBy("text_id").agg(F.min("doc").alias("first"))
    copies = ids.join(firsts, "text_id").where("doc > first").select("doc", "text_id").distinct()

    runs = work_table(_find_runs(rows, window, seed_words), "passage-runs")
    shared = (runs.groupBy("seed").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b"),
                                       (F.count("*") > BUCKET_RUNS).alias("hot"))
              .where("a <> b").select("seed", "hot"))
    wanted = (runs.join(shared, "seed").groupBy("doc", "text_id")
              .agg(F.collect_list(F.struct("seed", "hot", "start", "n")).alias("runs"))
              .join(firsts.select("text_id", F.col("first").alias("doc")), ["doc", "text_id"], "left_semi"))
    wanted = work_table(wanted, "passage-wanted")
    packed = (_pack(rows.join(wanted, ["doc", "text_id"]).select("doc", "text_id", "text", "runs"), window)
              .withColumn("string_id", F.xxhash64("packed")))
    strings = packed.groupBy("seed", "hot", "string_id", "packed").agg(F.min("doc").alias("doc"))
    holders = (_first_holders(strings.where("not hot").drop("hot"), window)
               .unionByName(_first_holders_by_window(strings.where("hot"), window)))
    spans = (packed.select("doc", "text_id", "seed", "string_id", "start").join(holders, ["seed", "string_id"])
             .where("first < doc").withColumn("from", F.col("start") + F.col("offset"))
             .groupBy("doc", "text_id")
             .agg(F.collect_list(F.struct(F.col("from").alias("start"),
                                          (F.col("from") + F.col("n") + window - 1).alias("end"))).alias("spans")))
    found = work_table(spans.withColumn("is_copy", F.lit(False)).unionByName(
        copies.withColumn("is_copy", F.lit(True)), allowMissingColumns=True), "passage-spans")
    covered = rows.join(found, ["doc", "text_id"], "left").select(
        F.when(F.col("doc") != _LAST, F.col("doc")).alias("doc_id"), "text",
        F.coalesce("is_copy", F.lit(False)).alias("is_copy"), "spans")
    return _remove(covered, window)
