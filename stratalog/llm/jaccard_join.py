"""Exact similarity join of documents by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.llm.graph import connected_components
from stratalog.llm.tables import work_table
from stratalog.llm.wanted import may_be_wanted, wanted_filter
from stratalog.llm.words import Words, blocks, hashed_words, mix, segment_hashes

#: Each size band's greatest set has so many times the shingles of its smallest.
BAND_RATIO = 1.5

#: Bits of a bitmap for each shingle of a set, at least: few where maps travel, more where the shingles are at hand.
SMALL_MAP, LARGE_MAP = 2, 16

#: Sets and bytes of shingles in one half of a tile.
HALF_SETS, HALF_BYTES = 512, 8 << 20

_EDGES = np.unique(np.ceil(BAND_RATIO ** np.arange(100)))


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every different ``size``-word shingle, sorted by both.

    A text with fewer words has one shingle, all of them together.
    """
    n_words = np.diff(words.first)
    starts = np.arange(len(words.hashes))
    starts = starts[starts + size <= np.repeat(words.first[1:], n_words)]
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    row = np.concatenate([np.searchsorted(words.first, starts, side="right") - 1, short])
    hashes = segment_hashes(words.hashes, np.concatenate([starts, words.first[short]]),
                            np.concatenate([starts + size, words.first[short + 1]]))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def most_apart(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles a set and one linked with it can have that the other lacks."""
    return sizes * (100 - percent) // percent


def _shingles_per_part(percent: int) -> float:
    """The greatest mean size of parts that leaves more of them filled than differences can spoil."""
    spoilt = (100 - percent) / percent
    return next(size for size in np.arange(8, 1, -0.25) if (1 - math.exp(-size)) / size > 1.1 * spoilt)


def tile_keys(row: np.ndarray, hashes: np.ndarray, n_rows: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that any two different sets that are linked have one in common, with the set each belongs to.

    Shingles are dealt into parts by their hash, and a part's key stands for all its shingles.
    Linked sets differ in at most :func:`most_apart` shingles, ``d``, which spoil as many parts.
    So if each set gives the keys of its first ``d + 1`` filled parts, both have the first
    unspoilt one among theirs. Sets with fewer filled parts share one more key.
    The number of parts depends on the size band; a set also takes part in the greater
    bands that sets linked with it may be in.
    """
    sizes = np.bincount(row, minlength=n_rows)
    band = np.searchsorted(_EDGES, sizes, side="right") - 1
    last = np.searchsorted(_EDGES, sizes * 100 // percent, side="right") - 1
    owners, keys = [], []
    for step in range(int((last - band).max(initial=0)) + 1):
        own = np.flatnonzero((sizes > 0) & (band + step <= last))
        here = band[own] + step
        parts = (np.ceil(_EDGES[here + 1] / _shingles_per_part(percent)) + 3).astype(np.int64)
        first = np.cumsum(parts) - parts
        place = np.full(n_rows, -1)
        place[own] = np.arange(len(own))
        some = place[row] >= 0
        at, element = place[row[some]], hashes[some]
        slot = first[at] + (mix(element + np.uint64(1)) % parts[at].astype(np.uint64)).astype(np.int64)
        total = int(parts.sum())
        sums = np.zeros(total, np.uint64)
        np.add.at(sums, slot, mix(element))
        filled = np.flatnonzero(np.bincount(slot, minlength=total))
        holder = np.searchsorted(first, filled, side="right") - 1
        rank = np.arange(len(filled)) - np.searchsorted(holder, np.arange(len(own)))[holder]
        least = most_apart(sizes[own], percent)
        chosen = rank <= least[holder]
        number = (here[holder] << 40) + filled - first[holder]
        few = np.flatnonzero(np.bincount(holder, minlength=len(own)) <= least)
        owners += [own[holder[chosen]], own[few]]
        keys += [mix(sums[filled[chosen]] ^ mix(number[chosen].astype(np.uint64))), mix(here[few].astype(np.uint64))]
    return (np.concatenate(owners), np.concatenate(keys)) if owners else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def bitmap(hashes: np.ndarray, bits_each: int) -> np.ndarray:
    """A set's shingles on a map of bits, whose width is a power of 2."""
    width = max(64, 1 << (len(hashes) * bits_each - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[(hashes & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    """The map that the same set has at a smaller width."""
    return np.bitwise_or.reduce(bits.reshape(-1, width), axis=0)


def may_be_linked(size: int, sizes: np.ndarray, bits: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether bitmaps allow a set's link with each of ``others``, one a line.

    Every bit that only one of two maps has is a shingle that only one of the sets has.
    """
    apart = np.bitwise_count(bits ^ others).sum(axis=1, dtype=np.int64)
    both = size + sizes
    return (100 + percent) * (both - apart) >= 2 * percent * both


def is_linked(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of ``percent`` or more, exactly."""
    at = np.searchsorted(right, left)
    common = int((right[np.minimum(at, len(right) - 1)] == left).sum())
    return 100 * common >= percent * (len(left) + len(right) - common)


def _sets(ids: DataFrame, texts: DataFrame, size: int, bits_each: int = 0) -> DataFrame:
    """``id, n, value`` of those texts that ``ids`` names: number of shingles, and their sorted hashes or bitmap."""
    ids = work_table(ids, "jaccard-ids")
    wanted = wanted_filter(ids)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column("id").to_numpy()
            new = [i for i in np.flatnonzero(may_be_wanted(wanted, keys)).tolist()
                   if not (keys[i] in seen or seen.add(keys[i]))]
            for block in blocks(batch.take(pa.array(new, pa.int64())), "text"):
                row, hashes = shingle_sets(hashed_words(pc.ascii_lower(block.column("text"))), size)
                borders = np.searchsorted(row, np.arange(block.num_rows + 1))
                found = [hashes[a:b] for a, b in pairwise(borders)]
                values = [(bitmap(x, bits_each) if bits_each else x).tobytes() for x in found]
                yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(np.diff(borders)), pa.array(values, pa.binary())],
                                                 names=["id", "n", "value"])

    return work_table(texts.mapInArrow(collect, "id long, n long, value binary").join(ids, "id", "left_semi")
                      .dropDuplicates(["id"]), "jaccard-sets")


def _numbers(values: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), np.uint64) for x in values]


def _linked_pairs(pairs: DataFrame, maps: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those pairs that are linked; only what sizes and bitmaps allow is compared in full."""

    def both(some: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
        for end in "ab":
            some = some.join(sets.select(F.col("id").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in columns]), end)
        return some

    def allowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, a, b in zip(batch.column("n_a").to_pylist(), batch.column("n_b").to_pylist(),
                                  _numbers(batch.column("value_a")), _numbers(batch.column("value_b")), strict=True):
                width = min(len(a), len(b))
                keep.append(may_be_linked(n, np.array([m]), _folded(a, width), _folded(b, width)[None], percent)[0])
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [is_linked(a, b, percent) for a, b in
                    zip(_numbers(batch.column("value_a")), _numbers(batch.column("value_b")), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    alike = both(pairs, maps, "n").where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent).select("a", "b")
    near = work_table(both(alike, maps, "n", "value").mapInArrow(allowed, "a long, b long"), "jaccard-near")
    sets = _sets(near.select(F.explode(F.array("a", "b")).alias("id")).distinct(), texts, shingle)
    return both(near, sets, "value").mapInArrow(linked, "a long, b long")


def _by_size(sizes: np.ndarray, labels: Sequence[np.ndarray], maps: list[np.ndarray],
             percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each set of a tile with those after it that sizes and bitmaps allow and that differ in all labels.

    The tile's sets must stand by size. Labels may change on the way.
    """
    width = min(map(len, maps))
    table = np.array([_folded(x, width) for x in maps])
    ends = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    for i, end in enumerate(ends.tolist()):
        others = i + 1 + np.flatnonzero(np.logical_and.reduce([label[i + 1:end] != label[i] for label in labels]))
        if len(others):
            others = others[may_be_linked(sizes[i], sizes[others], table[i], table[others], percent)]
        if len(others):
            yield i, others


def links_of_tile(classes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all classes of a tile's sets, given by size, which any links would join."""
    maps, links, classes = [bitmap(x, LARGE_MAP) for x in sets], [], classes.copy()
    for i, others in _by_size(np.array([len(x) for x in sets]), [classes], maps, percent):
        for j in others.tolist():
            if classes[i] != classes[j] and is_linked(sets[i], sets[j], percent):
                links.append((i, j))
                classes[classes == classes[j]] = classes[i]
    return links


def chances_of_tile(classes: np.ndarray, sizes: np.ndarray, maps: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all sets which could have a link with another class, judged by their bitmaps."""
    groups, pairs = np.arange(len(sizes)), []
    for i, others in _by_size(sizes, [classes, groups], maps, percent):
        for j in others.tolist():
            if groups[i] != groups[j]:
                pairs.append((i, j))
                groups[groups == groups[j]] = groups[i]
    return pairs


def _in_tiles(members: DataFrame, sizes: DataFrame, sets: DataFrame, solve: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Pairs that ``solve`` finds among all sets of each ``key``.

    A key's sets are dealt into parts, and each tile holds two of them, so no task needs all.
    """
    parts = (members.join(sizes.select("id", "n"), "id").groupBy("key")
             .agg(F.greatest(F.ceil(F.count("*") / HALF_SETS), F.ceil(F.sum("n") * 8 / HALF_BYTES)).alias("parts")))
    dealt = (members.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), "parts"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).where("parts = 1 or other <> part")
             .select("id", "class", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("tile")))

    def solved(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        tile = pa.Table.from_batches(held).combine_chunks()
        a, b = np.array(solve(tile), np.int64).reshape(-1, 2).T
        ids = tile.column("id").to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            tile = batch.column("tile").to_numpy()
            for a, b in pairwise([0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist(), len(tile)]):
                if a < b:
                    if held and tile[a] != last:
                        yield solved(held)
                        held = []
                    held.append(batch.slice(a, b - a))
                    last = tile[a]
        if held:
            yield solved(held)

    return work_table(dealt.join(sets, "id").select("tile", "id", "class", "n", "value").repartition("tile")
                      .sortWithinPartitions("tile", "n").mapInArrow(tiles, "a long, b long").distinct(), "jaccard-tiles")


def _more_links(shared: DataFrame, component: DataFrame, maps: DataFrame, texts: DataFrame, shingle: int,
                percent: int) -> DataFrame | None:
    """Links between classes that still meet under a key, or None if none can be linked.

    The keys' bitmaps tell which sets could be linked. What such chances connect is a
    group; every set is in one at most, and only there are shingles compared.
    """
    with_class = lambda some: some.join(component, "id", "left").withColumn("class", F.coalesce("component", "id")).drop("component")
    members = with_class(shared)
    several = (members.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor("id").alias("all"), F.min("class").alias("least"),
                                          F.max("class").alias("most")).where("n > 2 and least < most")
               # Keys that the same sets share are compared once.
               .groupBy("n", "all").agg(F.min("key").alias("key")))
    members = work_table(members.join(several.select("key"), "key"), "jaccard-members")
    chances = _in_tiles(members, maps, maps, lambda tile: chances_of_tile(
        tile.column("class").to_numpy(), tile.column("n").to_numpy(), _numbers(tile.column("value")), percent))
    if chances.isEmpty():
        return None
    groups = (chances.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(connected_components(chances), "id", "left")
              .select("id", F.coalesce("component", "id").alias("key")))
    groups = work_table(with_class(groups), "jaccard-groups")
    sets = _sets(groups.select("id"), texts, shingle)
    return _in_tiles(groups, maps, sets, lambda tile: links_of_tile(
        tile.column("class").to_numpy(), _numbers(tile.column("value")), percent))


def jaccard_components(documents: DataFrame, shingle: int = 4, percent: int = 85) -> DataFrame:
    """Join documents whose sets of ``shingle``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``documents`` has ``doc_id`` and ``text``. A-Z count as lower case. The join is exact:
    :func:`tile_keys` bring any two linked texts together under a key. Sizes and bitmaps rule
    out most pairs there, the others are compared shingle by shingle. At first every text
    is compared with one of each key; then, in tiles of bounded size, with all whose
    component still differs.

    Returns ``doc_id, n_shingles, component_id``, one row a document; the component is named
    by its smallest ``doc_id``. Equal texts are one text from the start. Texts that are null
    or have no word are alone with 0 shingles; repeated rows of one id are documents of their own.
    Null ids name a component only if it has no others. An empty table gives an empty result.
    ``percent`` is 70 at least: below, keys can't tell sets apart.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must be between 70 and 100")
    texts = documents.select(F.xxhash64("text").alias("id"), "text").where("text is not null")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in blocks(batch, "text"):
                row, hashes = shingle_sets(hashed_words(pc.ascii_lower(block.column("text"))), shingle)
                # A text that this task had before adds no keys.
                new = np.array([not (i in seen or seen.add(i)) for i in block.column("id").to_pylist()], bool)
                owner, found = tile_keys(row[new[row]], hashes[new[row]], block.num_rows, percent)
                order = np.argsort(owner, kind="stable")
                ends = np.searchsorted(owner[order], np.arange(block.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), block.column("id"), pa.array(np.bincount(row, minlength=block.num_rows)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(found[order].view(np.int64)))],
                    names=["doc_id", "id", "n_shingles", "keys"])

    rows = work_table(documents.select("doc_id", F.xxhash64("text").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
                      .mapInArrow(keys, "doc_id long, id long, n_shingles long, keys array<long>"), "jaccard-keys")
    firsts = (rows.select("id", F.explode("keys").alias("key")).groupBy("key")
              .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("key", "first"))
    firsts = work_table(firsts, "jaccard-firsts")
    wanted = wanted_filter(firsts.select("key"))

    def only_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("keys")
            found = lists.flatten()
            some = pa.array(may_be_wanted(wanted, found.to_numpy()))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pc.list_parent_indices(lists).filter(some)),
                                              found.filter(some)], names=["id", "key"])

    shared = work_table(rows.select("id", "keys").mapInArrow(only_shared, "id long, key long").join(firsts, "key")
                        .distinct(), "jaccard-shared")
    maps = _sets(shared.select("id").distinct(), texts, shingle, SMALL_MAP)
    pairs = shared.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = work_table(_linked_pairs(pairs, maps, texts, shingle, percent), "jaccard-links")
    component = connected_components(links)
    more = _more_links(shared.select("key", "id"), component, maps, texts, shingle, percent)
    if more is not None:
        component = connected_components(links.union(more))
    named = (rows.where("n_shingles > 0").join(component, "id", "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "id").alias("_class")))
    names = named.groupBy("_class").agg(F.min("doc_id").alias("component_id"))
    return (named.join(names, "_class").select("doc_id", "n_shingles", "component_id")
            .union(rows.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")))
