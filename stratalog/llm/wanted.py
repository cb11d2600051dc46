"""Pick wanted rows where they are read, so that the others aren't shuffled for a join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of one page of a filter, and of a whole filter at most, as powers of 2 (4 KB and 16 MB).
PAGE_BITS, MOST_BITS = 15, 27

#: Bits that each hash sets, and bits of a filter for each hash (about one in 200 others passes).
MARKS, BITS_PER_HASH = 4, 12


def _places(hashes: np.ndarray, page_count_bits: int) -> Iterator[np.ndarray]:
    """The bits that belong to each hash: one page, and ``MARKS`` places on it."""
    page = (hashes >> np.uint64(64 - page_count_bits)) << np.uint64(PAGE_BITS) if page_count_bits else np.uint64(0)
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    for i in range(MARKS):
        yield page | ((mixed >> np.uint64(4 + i * PAGE_BITS)) & np.uint64((1 << PAGE_BITS) - 1))


def wanted_filter(hashes: DataFrame) -> np.ndarray:
    """A Bloom filter of the 64-bit hashes in the only column of ``hashes``, as bytes to send to every task.

    It grows with the number of hashes up to 16 MB. With more than some ten million of them
    it lets more others pass, so what it picks still has to be joined with the wanted rows.
    """
    name = hashes.columns[0]
    number = hashes.count()
    pages = min(max(0, (number * BITS_PER_HASH).bit_length() - PAGE_BITS), MOST_BITS - PAGE_BITS)
    page = F.shiftrightunsigned(name, 64 - pages) if pages else F.lit(0).cast("long")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for place in _places(batch.column("hash").to_numpy().view(np.uint64), pages):
                place = np.unique(place).astype(np.int64)
                own = place >> PAGE_BITS
                for at in np.unique(own).tolist():
                    bits = found.setdefault(at, np.zeros(1 << PAGE_BITS, bool))
                    bits[place[own == at] & ((1 << PAGE_BITS) - 1)] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()),
                                          pa.array([np.packbits(x, bitorder="little").tobytes() for x in found.values()], pa.binary())],
                                         names=["page", "bits"])

    # All hashes of a page are in one task, so no two tasks have the same page.
    marked = (hashes.select(F.col(name).alias("hash"), page.alias("page")).repartition("page").select("hash")
              .mapInArrow(mark, "page long, bits binary"))
    whole = np.zeros((1 << pages, 1 << PAGE_BITS - 3), np.uint8)
    for r in marked.collect():
        whole[r["page"]] = np.frombuffer(r["bits"], np.uint8)
    return whole.ravel()


def may_be_wanted(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is in the filter: never False for one that is."""
    found = np.ones(len(hashes), bool)
    for place in _places(hashes.view(np.uint64), (len(bits) * 8).bit_length() - 1 - PAGE_BITS):
        found &= (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found
