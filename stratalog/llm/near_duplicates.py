"""Near-duplicate documents by weighted MinHash over word shingles."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalog.llm.graph import connected_components
from stratalog.llm.tables import work_table
from stratalog.llm.wanted import may_be_wanted, wanted_filter
from stratalog.llm.words import Words, blocks, hashed_words, mix, window_hashes

#: Signature coordinates that make up one band, and the number of bands.
BAND_ROWS, BANDS = 5, 26

#: A band shared by no more texts than this gives all their pairs; texts of a larger one are compared in blocks.
FEW_TEXTS = 16

#: Texts and bytes of shingle hashes in one half of a block.
HALF_TEXTS, HALF_BYTES = 512, 8 << 20

_NONE = np.uint64(2**64 - 1)
_LEVEL_BITS = np.uint64(58)


@cache
def _dart_counts(level: int) -> np.ndarray:
    """Cumulative Poisson probabilities of the number of darts in a region, scaled to 2^53.

    Level 0 spans ranks 0 to 1/16; each later one is as wide as all before it.
    """
    mean = 2.0 ** (max(0, level - 1) - 4)
    chance = total = math.exp(-mean)
    sums = []
    for n in range(1, int(mean + 12 * math.sqrt(mean) + 24)):
        sums.append(total)
        chance *= mean / n
        total += chance
    return (np.array(sums) * 2.0**53).astype(np.uint64)


def weighted_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every element of the texts' shingle multisets.

    The n-th occurrence of a shingle in a text is an element of its own, so that plain
    set similarity of the elements is the weighted similarity of the shingle counts. A
    text with fewer words than ``size`` has one shingle, of all its words.
    """
    hashes, starts = window_hashes(words, size)
    row = words.row[starts]
    n_words = np.diff(words.first)
    for n in range(1, size):
        short = np.flatnonzero(n_words == n)
        if len(short):
            whole = Words(words.hashes[(words.first[short][:, None] + np.arange(n)).ravel()],
                          np.arange(len(short) + 1) * n)
            hashes = np.concatenate([hashes, window_hashes(whole, n)[0]])
            row = np.concatenate([row, short])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    place = np.arange(len(hashes))
    occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
    return row, mix(hashes + occurrence.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def dart_signatures(row: np.ndarray, elements: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """Weighted MinHash signatures, one line of ``size`` coordinates for each text.

    Every element throws darts on a board of coordinates and ranks: how many fall in a
    region, and where, depends on the element's hash only. A coordinate keeps its
    earliest dart. Regions are opened in order of rank until all coordinates of a text
    have a dart, so a long text needs no more darts than a short one. Two texts agree in a
    coordinate with the probability of their weighted Jaccard similarity. A text without
    elements keeps the greatest value everywhere.
    """
    signature = np.full(n_rows * size, _NONE)
    for level in range(60):
        if not len(row):
            break
        seed = mix(elements ^ np.uint64((level + 1) * 0x2545F4914F6CDD1D & (2**64 - 1)))
        darts = np.searchsorted(_dart_counts(level), seed >> np.uint64(11), side="right")
        thrown = np.repeat(np.arange(len(row)), darts)
        number = np.arange(len(thrown)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(seed[thrown] + (number.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        at = row[thrown] * size + (mix(dart) % np.uint64(size)).astype(np.int64)
        np.minimum.at(signature, at, (np.uint64(level) << _LEVEL_BITS) | (dart >> np.uint64(6)))
        empty = (signature.reshape(n_rows, size) == _NONE).any(axis=1)[row]
        row, elements = row[empty], elements[empty]
    return signature.reshape(n_rows, size)


def _signatures(texts: DataFrame, shingle: int, size: int) -> DataFrame:
    """``id`` and signature (16 bits a coordinate) of every text that has a word."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = hashed_words(block.column("text"))
                full = dart_signatures(*weighted_shingles(words, shingle), block.num_rows, size)
                lines = mix(full).astype(np.uint16)
                some = np.flatnonzero(np.diff(words.first) > 0)
                yield pa.RecordBatch.from_arrays(
                    [block.column("id").take(pa.array(some)), pa.array([lines[i].tobytes() for i in some], pa.binary())],
                    names=["id", "signature"])

    return texts.select("id", "text").mapInArrow(sign, "id long, signature binary")


def _shared_bands(signatures: DataFrame, rows: int, bands: int) -> DataFrame:
    """Every text's bands that other texts have too: ``band, tail, id, n``.

    ``n`` texts have the band, and ``tail`` has some of the coordinates that follow it.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lines = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(batch.num_rows, -1)
            lines = lines.astype(np.uint64)
            for band in range(bands):
                own = np.roll(lines, -band * rows, axis=1)
                key = np.full(len(own), band + 1, np.uint64)
                for i in range(rows):
                    key = mix(key ^ own[:, i]) + np.uint64(i)
                tail = np.zeros(len(own), np.uint64)
                for i in range(rows, rows + 7):
                    tail = (tail << np.uint64(8)) | (own[:, i % own.shape[1]] & np.uint64(255))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(tail.astype(np.int64)),
                                                  batch.column("id")], names=["band", "tail", "id"])

    spans = signatures.mapInArrow(spread, "band long, tail long, id long")
    sizes = spans.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    return work_table(spans.join(sizes, "band").select("band", "tail", "id", "n"), "near-bands")


def _neighbours(shared: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of texts that agree in a whole band: all of a small band, neighbours of a large one.

    The texts of a large band are sorted by the coordinates that follow it, so that those
    that agree in much more than the band stand together. Ranges of the order may cut it
    anywhere. What these pairs leave apart is for :func:`_links_in_blocks`.
    """

    def link(reach: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last_band, last_id = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for batch in batches:
                band = np.concatenate([last_band, batch.column("band").to_numpy()])
                ids = np.concatenate([last_id, batch.column("id").to_numpy()])
                last_band, last_id = band[-reach:], ids[-reach:]
                for step in range(1, min(reach, len(ids) - 1) + 1):
                    same = (band[step:] == band[:-step]) & (ids[step:] != ids[:-step])
                    a, b = ids[:-step][same], ids[step:][same]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))],
                                                     names=["a", "b"])
        return pairs

    few = shared.where(F.col("n") <= FEW_TEXTS).repartition("band").sortWithinPartitions("band", "id")
    many = (shared.where(F.col("n") > FEW_TEXTS).repartitionByRange("band", "tail", "id")
            .sortWithinPartitions("band", "tail", "id"))
    return (few.mapInArrow(link(FEW_TEXTS - 1), "a long, b long")
            .union(many.mapInArrow(link(1), "a long, b long")).distinct())


def _estimates(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add to pairs the share of coordinates in which their signatures agree."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16)
                               .reshape(batch.num_rows, -1) for c in ("left", "right"))
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"),
                                                  pa.array((left == right).mean(axis=1))], names=["a", "b", "estimate"])

    return (pairs.join(signatures.select(F.col("id").alias("a"), F.col("signature").alias("left")), "a")
            .join(signatures.select(F.col("id").alias("b"), F.col("signature").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long, estimate double"))


def _elements(ids: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """``id`` and the sorted hashes of the shingle multiset of those texts that ``ids`` names.

    A filter of the ids picks the texts where they are read, so no text is shuffled.
    """
    ids = work_table(ids, "near-wanted")
    wanted = wanted_filter(ids)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column("id").to_numpy()
            new = [i for i in np.flatnonzero(may_be_wanted(wanted, keys)).tolist()
                   if not (keys[i] in seen or seen.add(keys[i]))]
            for block in blocks(batch.take(pa.array(new, pa.int64())), "text"):
                row, elements = weighted_shingles(hashed_words(block.column("text")), shingle)
                borders = np.searchsorted(row, np.arange(block.num_rows + 1))
                # 32 bits an element: two different ones fall together once in billions.
                parts = [np.sort(elements[a:b].astype(np.uint32)).tobytes()
                         for a, b in zip(borders[:-1], borders[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(parts, pa.binary())],
                                                 names=["id", "elements"])

    return work_table(texts.select("id", "text").mapInArrow(shingles, "id long, elements binary").join(ids, "id", "left_semi")
                      .dropDuplicates(["id"]), "near-elements")


def _similar(pairs: DataFrame, elements: DataFrame, threshold: float) -> DataFrame:
    """Those pairs whose shingle counts have a weighted Jaccard similarity of ``threshold`` or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                left, right = (np.frombuffer(x.as_py(), np.uint32) for x in (left, right))
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(shared >= threshold * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(elements.select(F.col("id").alias("a"), F.col("elements").alias("left")), "a")
            .join(elements.select(F.col("id").alias("b"), F.col("elements").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"))


def spanning_links(elements: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all sets which pairs of similarity ``threshold`` or more connect, one fewer than sets at most.

    All pairs are compared exactly: the product of the table of sets and elements with
    itself has the number of elements that each pair shares.
    """
    n, sizes = len(elements), np.array([len(x) for x in elements])
    _, column, count = np.unique(np.concatenate(elements), return_inverse=True, return_counts=True)
    common = count[column] > 1
    row, column = np.repeat(np.arange(n), sizes)[common], (np.cumsum(count > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared, width = np.zeros((n, n), np.float32), 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        table = np.zeros((n, min(width, int(column[-1]) + 1 - first)), np.float32)
        table[row[a:b], column[a:b] - first] = 1
        shared += table @ table.T
    similar = shared >= threshold * (sizes[:, None] + sizes - shared.astype(np.float64))
    new, links = np.ones(n, bool), []
    for start in range(n):
        reached = [start] if new[start] else []
        new[start] = False
        while reached:
            one = reached.pop()
            found = np.flatnonzero(similar[one] & new)
            new[found] = False
            reached += found.tolist()
            links += [(one, other) for other in found.tolist()]
    return tuple(np.array(links, np.int64).reshape(-1, 2).T)


def _links_in_blocks(shared: DataFrame, component: DataFrame, elements: DataFrame, threshold: float) -> DataFrame | None:
    """Links between the classes that meet in a large band, or None if none do.

    Every text is compared with all texts of other classes in the band. The band's texts
    are dealt into parts, and each block holds two of them, so no task needs a whole band.
    Parts of the band's largest class needn't meet each other: a band that is nearly
    one class takes few blocks.
    """
    members = (shared.where(F.col("n") > FEW_TEXTS).select("band", "id").join(component, "id", "left")
               .select("band", "id", F.coalesce("component", "id").alias("class")))
    main = (members.groupBy("band", "class").agg(F.count("*").alias("n")).groupBy("band")
            .agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.count("*").alias("classes")).where("classes > 1"))
    members = work_table(members.join(main, "band").select("band", "id", "class", (F.col("class") == F.col("main")).alias("in_main")),
                         "near-mixed")
    if members.isEmpty():
        return None

    def parts(some: Column) -> Column:
        return F.greatest(F.ceil(F.count(F.when(some, 1)) / HALF_TEXTS),
                          F.ceil(F.sum(F.when(some, F.col("bytes"))) / HALF_BYTES))

    sizes = (members.join(elements.select("id", F.octet_length("elements").alias("bytes")), "id").groupBy("band")
             .agg(parts(~F.col("in_main")).alias("others"), parts(F.col("in_main")).alias("mains")))
    number = F.xxhash64("id", F.lit("part"))
    part = F.when(F.col("in_main"), F.col("others") + F.pmod(number, "mains")).otherwise(F.pmod(number, "others"))
    meets = F.when(F.col("in_main"), F.sequence(F.lit(0).cast("long"), F.col("others") - 1)).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("others") + F.col("mains") - 1), F.col("part")))
    dealt = (members.join(sizes, "band").withColumn("part", part).withColumn("other", F.explode(meets))
             .select("id", "class", F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("block")))

    def links(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, classes = (np.concatenate([x.column(c).to_numpy() for x in block]) for c in ("id", "class"))
        a, b = spanning_links([np.frombuffer(x.as_py(), np.uint32) for part in block for x in part.column("elements")],
                              threshold)
        apart = classes[a] != classes[b]
        return pa.RecordBatch.from_arrays([pa.array(ids[a[apart]]), pa.array(ids[b[apart]])], names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            block = batch.column("block").to_numpy()
            for a, b in pairwise([0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]):
                if a < b:
                    if held and block[a] != last:
                        yield links(held)
                        held = []
                    held.append(batch.slice(a, b - a))
                    last = block[a]
        if held:
            yield links(held)

    return (dealt.join(elements, "id").select("block", "id", "class", "elements").repartition("block")
            .sortWithinPartitions("block").mapInArrow(compare, "a long, b long").distinct())


def near_duplicate_classes(documents: DataFrame, shingle: int = 5, threshold: float = 0.8,
                           rows: int = BAND_ROWS, bands: int = BANDS) -> DataFrame:
    """The class of near duplicates of every document: ``doc_id, row_id, class_id, is_first``.

    ``documents`` has ``doc_id`` and ``text``. Two texts are linked if the counts of their
    ``shingle``-word shingles have a weighted Jaccard similarity of ``threshold`` or more.
    Linked documents, and those linked through others, form a class. It is named by its
    smallest ``doc_id``, whose row has ``is_first``; a document without a link has a class
    of its own. There is one row for each input row; ``row_id`` is a hash of id and text.

    Equal texts are one text from the start. Weighted MinHash signatures, cut into
    ``bands`` bands of ``rows`` coordinates, find the candidates: all texts that share a
    band. Signatures also settle the clear cases (four standard errors from the threshold);
    the others are compared exactly, first each text's most similar ones, then all that
    still link different classes. Of a band that many texts share, only neighbours are
    compared at first, and then all texts whose classes still differ, exactly and in
    blocks. At a similarity of 0.8, all bands miss a pair once in 30,000.

    Null texts, and those without a word, are each alone. Repeated rows of one id share
    its class, and only one of them is first. Null ids come last in their class. An empty
    table gives an empty result.
    """
    # Texts go by a 64-bit hash, so copies are one text without moving any text.
    texts = documents.select(F.xxhash64("text").alias("id"), "text").where("text is not null")
    signatures = work_table(_signatures(texts, shingle, rows * bands).distinct(), "near-signatures")
    shared = _shared_bands(signatures, rows, bands)
    pairs = work_table(_estimates(_neighbours(shared), signatures), "near-pairs")
    margin = 4 * math.sqrt(threshold * (1 - threshold) / (rows * bands))
    sure = pairs.where(F.col("estimate") >= threshold + margin).select("a", "b")
    open_pairs = pairs.where(F.col("estimate").between(threshold - margin, threshold + margin)
                             & (F.col("estimate") < threshold + margin))
    best = [F.row_number().over(Window.partitionBy(end).orderBy(F.desc("estimate"), "a", "b")) <= 2 for end in "ab"]
    ranked = work_table(open_pairs.withColumn("_best", best[0] | best[1]), "near-open")
    # All texts that may have to be compared exactly, fetched once.
    wanted = (ranked.select(F.explode(F.array("a", "b")).alias("id"))
              .union(shared.where(F.col("n") > FEW_TEXTS).select("id")).distinct())
    elements = _elements(wanted, texts, shingle)
    links = work_table(sure.union(_similar(ranked.where("_best").select("a", "b"), elements, threshold)),
                       "near-links")
    component = connected_components(links)
    named = [component.select(F.col("id").alias(end), F.col("component").alias(f"_{end}")) for end in "ab"]
    rest = work_table(ranked.where("not _best").join(named[0], "a", "left").join(named[1], "b", "left")
                      .where("not coalesce(_a, a) <=> coalesce(_b, b)").select("a", "b"), "near-rest")
    if not rest.isEmpty():
        links = work_table(links.union(_similar(rest, elements, threshold)), "near-links")
        component = connected_components(links)
    more = _links_in_blocks(shared, component, elements, threshold)
    if more is not None:
        component = connected_components(links.union(more))
    return _named_classes(documents, component)


def _named_classes(documents: DataFrame, component: DataFrame) -> DataFrame:
    """Name every class by its smallest document."""
    alone = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]")) == 0
    rows = work_table(
        documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_id"),
                         F.when(~alone, F.xxhash64("text")).alias("id")).join(component, "id", "left")
        .select("doc_id", "row_id", F.coalesce("component", "id").alias("_class"), F.monotonically_increasing_id().alias("_row")),
        "near-rows")
    # The first row of a class: its smallest id, null ids last.
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")
    first = rows.where("_class is not null").groupBy("_class").agg(F.min(place).alias("_first"))
    return (rows.join(first, "_class", "left")
            .select("doc_id", "row_id", F.when(F.col("_class").isNull(), F.col("doc_id")).otherwise(F.col("_first.doc_id"))
                    .alias("class_id"), F.coalesce(F.col("_first._row") == F.col("_row"), F.lit(True)).alias("is_first")))


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """``documents`` with the first one of each class of near duplicates, all columns kept.

    Of rows that repeat id and text, one stays. ``options`` are those of
    :func:`near_duplicate_classes`.
    """
    first = near_duplicate_classes(documents, **options).where("is_first").select("row_id")
    rows = documents.select(F.xxhash64("doc_id", "text").alias("row_id"), F.struct(*[f"`{c}`" for c in documents.columns]).alias("row"))
    return rows.join(first, "row_id", "left_semi").dropDuplicates(["row_id"]).select("row.*")
