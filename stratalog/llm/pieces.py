"""Encode texts as subword pieces with seeded merge dropout, and decode them without loss."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratalog.llm.words import blocks, mix, segment_hashes, text_bytes

#: The model's sign for a space; every text gets one in front.
SPACE = "▁"

#: Longer words are merged one by one with a heap, the others all at once.
SHORT_WORD = 40

#: Longer words are first cut between characters that no piece joins.
LONG_RUN = 40

#: Rows decoded at once.
DECODED_ROWS = 256

#: Size of the hash table of merges, as a power of 2; few of 200,000 pairs collide in it.
SLOT_BITS = 20

_NEVER = np.int64(2**62)
_ALL = 2**64 - 1
_ID_BITS = 20


class PieceModel(NamedTuple):
    """A merge-type vocabulary as plain arrays, small enough to send to every task."""

    #: Bytes that each piece stands for.
    pieces: list[bytes]
    #: Piece id of every character (code point), or -1 - code for those that have none.
    char_ids: np.ndarray
    #: Id of the piece of each byte value.
    byte_ids: np.ndarray
    #: Pairs ``left * len(pieces) + right`` that merge, each with ``order << 20 | merged``; the last is none.
    pairs: np.ndarray
    merges: np.ndarray
    #: Hash table of the places of pairs in ``pairs``, with the next free slot for those that collide.
    slots: np.ndarray
    #: Code points ``left << 21 | right`` that stand side by side in some piece, in order.
    joined: np.ndarray


def _slot(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def load_model(path: str) -> PieceModel:
    """Read a SentencePiece model of merge type with byte fallback.

    Raises ``ValueError`` if a piece has a space after another character: words couldn't
    be encoded apart then.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    plain = {names[i]: i for i in range(size)
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    if any(SPACE in name.lstrip(SPACE) for name in plain):
        raise ValueError(f"{path} has pieces that span words")
    bytes_of = [name.replace(SPACE, " ").encode() if name in plain else b"" for name in names]
    byte_ids = np.array([model.piece_to_id(f"<0x{value:02X}>") for value in range(256)])
    for value, i in enumerate(byte_ids):
        bytes_of[i] = bytes([value])
    scores = {name: model.get_score(i) for name, i in plain.items()}
    order = {score: at for at, score in enumerate(sorted(set(scores.values()), reverse=True))}
    merges = {plain[name[:cut]] * size + plain[name[cut:]]: order[scores[name]] << _ID_BITS | i
              for name, i in plain.items() for cut in range(1, len(name))
              if name[:cut] in plain and name[cut:] in plain}
    char_ids = -1 - np.arange(0x110000)
    for name, i in plain.items():
        if len(name) == 1 and name != SPACE:  # a literal space sign goes by its bytes, so that it isn't lost
            char_ids[ord(name)] = i
    char_ids[ord(" ")] = plain[SPACE]
    pairs = np.array([*merges, -1], np.int64)
    slots = np.full(1 << SLOT_BITS, len(merges), np.int32)
    for i, slot in enumerate(_slot(pairs[:-1]).tolist()):
        while slots[slot] != len(merges):
            slot = (slot + 1) % len(slots)
        slots[slot] = i
    names = [name.replace(SPACE, " ") for name in plain]
    joined = np.array(sorted({ord(a) << 21 | ord(b) for name in names for a, b in pairwise(name)}), np.int64)
    return PieceModel(bytes_of, char_ids.astype(np.int32), byte_ids, pairs, np.array([*merges.values(), _NEVER]), slots, joined)


def _merges(model: PieceModel, pairs: np.ndarray) -> np.ndarray:
    """What each pair merges to, or never."""
    slot = _slot(pairs)
    found = model.slots[slot]
    none = len(model.pairs) - 1
    other = np.flatnonzero((model.pairs[found] != pairs) & (found != none))
    while len(other):
        slot[other] = (slot[other] + 1) % len(model.slots)
        found[other] = model.slots[slot[other]]
        other = other[(model.pairs[found[other]] != pairs[other]) & (found[other] != none)]
    return model.merges[found]


def _offers(model: PieceModel, left: np.ndarray, right: np.ndarray, place: Sequence[np.ndarray],
            key: np.ndarray, dropout: float) -> np.ndarray:
    """For each pair of neighbours, its merge as in ``model.merges``, or never.

    ``place`` has where in the word the left piece starts, where the right one does, and
    where it ends. With the word's key, this decides if the merge is skipped.
    """
    offer = _merges(model, np.where((left >= 0) & (right >= 0), left * len(model.pieces) + right, -2))
    if dropout > 0:
        start, middle, end = (x.astype(np.uint64) for x in place)
        chance = mix(key ^ mix((start << np.uint64(42)) ^ (middle << np.uint64(21)) ^ end))
        offer[(chance >> np.uint64(11)).astype(np.float64) < dropout * 2.0**53] = _NEVER
    return offer


def merge_words(model: PieceModel, symbols: np.ndarray, keys: np.ndarray,
                dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Merge words of one length together: their pieces, one line a word, and their numbers.

    Each round takes every word's best merge that is left, the leftmost of equal ones. So
    all words that go on have the same number of symbols.
    """
    n, m = symbols.shape
    done, sizes, words = symbols.copy(), np.full(n, m), np.arange(n)
    starts = np.tile(np.arange(m + 1, dtype=np.int16), (n, 1))
    offers = _offers(model, symbols[:, :-1].ravel(), symbols[:, 1:].ravel(),
                     [starts[:, i:m - 1 + i].ravel() for i in range(3)], np.repeat(keys, m - 1), dropout).reshape(n, m - 1)
    while m > 1:
        best = (offers >> _ID_BITS).argmin(axis=1)
        offer = offers[np.arange(len(words)), best]
        go_on = offer != _NEVER
        words, symbols, starts, offers, keys, best, offer = (
            x[go_on] for x in (words, symbols, starts, offers, keys, best, offer))
        if not len(words):
            break
        own, at, m = np.arange(len(words)), best[:, None], m - 1
        symbols, starts, offers = (x[np.arange(x.shape[1]) != gone].reshape(len(x), -1)
                                   for x, gone in ((symbols, at + 1), (starts, at + 1), (offers, at)))
        symbols[own, best] = offer & ((1 << _ID_BITS) - 1)
        for left in (best - 1, best):
            row = np.flatnonzero((left >= 0) & (left < m - 1))
            i = left[row]
            offers[row, i] = _offers(model, symbols[row, i], symbols[row, i + 1],
                                     [starts[row, i + j] for j in range(3)], keys[row], dropout)
        done[words, :m], sizes[words] = symbols, m
    return done, sizes


def _mixed(x: int) -> int:
    """:func:`mix` for one number."""
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & _ALL
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB & _ALL
    return x ^ (x >> 31)


def merge_long_word(model: PieceModel, symbols: np.ndarray, key: int, dropout: float, known: dict[int, int]) -> list[int]:
    """Merge one word with an agenda of candidates, in time that grows with its length only.

    ``known`` has the merges of ``model`` by pair. Candidates are skipped as in :func:`_offers`.
    """
    n, size, least = len(symbols), len(model.pieces), int(dropout * 2.0**53)
    piece, left, right = symbols.tolist(), list(range(-1, n - 1)), list(range(1, n + 1))
    first = _merges(model, np.where((symbols[:-1] >= 0) & (symbols[1:] >= 0), symbols[:-1] * size + symbols[1:], -2))
    agenda: list[tuple[int, int, int, int, int]] = []

    def offer(value: int, i: int, j: int, end: int) -> tuple[int, int, int, int, int] | None:
        if least and _mixed(key ^ _mixed(i << 42 ^ j << 21 ^ end)) >> 11 < least:
            return None
        return value >> _ID_BITS, i, j, end, value & ((1 << _ID_BITS) - 1)

    for i in np.flatnonzero(first != _NEVER).tolist():
        one = offer(int(first[i]), i, i + 1, i + 2)
        if one:
            agenda.append(one)
    heapq.heapify(agenda)
    while agenda:
        _, i, j, end, merged = heapq.heappop(agenda)
        if right[i] != j or right[j] != end:
            continue  # one of the two has merged with another piece
        piece[i], right[i], right[j] = merged, end, -1
        if end < n:
            left[end] = i
        for a, b in ((left[i], i), (i, end)):
            if a >= 0 and b < n:
                value = known.get(piece[a] * size + piece[b]) if piece[a] >= 0 and piece[b] >= 0 else None
                one = value and offer(value, a, b, right[b])
                if one:
                    heapq.heappush(agenda, one)
    kept = [0]
    while right[kept[-1]] < n:
        kept.append(right[kept[-1]])
    return [piece[i] for i in kept]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def encode_texts(model: PieceModel, column: pa.Array, keys: np.ndarray, seed: int,
                 dropout: float) -> pa.ListArray:
    """Piece ids of every text; ``keys`` are numbers that tell the texts' dropout apart."""
    data, offsets = text_bytes(column)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    heads = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=heads[1:])
    first = heads[offsets]
    filled = np.flatnonzero(np.diff(first) > 0)
    codes = np.insert(codes, first[filled], 32)
    first = first + np.concatenate([[0], np.cumsum(np.diff(first) > 0)])
    symbols = model.char_ids[codes].astype(np.int64)  # nothing merges with characters below 0

    new = codes == 32
    new[1:] &= codes[:-1] != 32
    new[first[:-1][filled]] = True
    start = np.flatnonzero(new)
    length = np.diff(np.append(start, len(codes)))
    if (length > LONG_RUN).any():
        # No merge can reach across two characters that no piece joins.
        inside = np.flatnonzero(np.repeat(length > LONG_RUN, length) & ~new)
        pairs = codes[inside - 1] << 21 | codes[inside]
        near = model.joined[np.minimum(np.searchsorted(model.joined, pairs), len(model.joined) - 1)]
        new[inside[near != pairs]] = True
        start = np.flatnonzero(new)
        length = np.diff(np.append(start, len(codes)))
    text = np.searchsorted(first, start, side="right") - 1
    number = np.arange(len(start)) - np.searchsorted(start, first)[text]
    place = mix(keys[text] + mix(number.astype(np.uint64) + np.uint64(seed))) if dropout > 0 else np.zeros(1, np.uint64)
    word_keys = segment_hashes(codes.astype(np.uint64), start, start + length) ^ mix(place + mix(np.uint64([seed])))
    if dropout > 0:
        example = word = np.arange(len(start))
    else:
        _, example, word = np.unique(word_keys, return_index=True, return_inverse=True)

    known = dict(zip(model.pairs.tolist(), model.merges.tolist(), strict=True)) if (length > SHORT_WORD).any() else {}
    known.pop(-1, None)
    # Every word in its place; without dropout, every different word once.
    sizes, parts, owners = np.ones(len(example), np.int64), [], []
    for n in np.unique(length[example]):
        same = np.flatnonzero(length[example] == n)
        own = symbols[start[example[same]][:, None] + np.arange(n)]
        if n <= SHORT_WORD:
            lines, sizes[same] = merge_words(model, own, word_keys[example[same]], dropout)
            parts.append(lines[np.arange(n) < sizes[same][:, None]])
            owners.append(same)
        else:
            for i, line in zip(same, own, strict=True):
                parts.append(np.array(merge_long_word(model, line, int(word_keys[example[i]]), dropout, known), np.int64))
                sizes[i] = len(parts[-1])
                owners.append(np.array([i]))
    owners = np.concatenate(owners) if owners else np.zeros(0, np.int64)
    begin = np.zeros(len(sizes), np.int64)
    begin[owners] = np.cumsum(sizes[owners]) - sizes[owners]
    flat = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    ids = flat[_ranges(begin[word], sizes[word])]
    ends = np.concatenate([[0], np.cumsum(sizes[word])])[np.searchsorted(start, first)]
    lost = np.flatnonzero(ids < 0)
    if len(lost):
        encoded = [chr(-1 - int(i)).encode() for i in ids[lost]]
        width = np.ones(len(ids), np.int64)
        width[lost] = [len(x) for x in encoded]
        place = np.concatenate([[0], np.cumsum(width)])
        ids = np.repeat(ids, width)
        ids[_ranges(place[lost], width[lost])] = model.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        ends = place[ends]
    mask = column.is_null() if column.null_count else None
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)), mask=mask)


def encode_documents(documents: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """Add ``pieces``, the ids of the pieces of each whole ``text``, to ``documents``.

    Words are merged from characters by the model's scores, but a merge is skipped with
    probability ``dropout``, and so a word gets different pieces in different places. A
    hash of ``seed``, ``doc_id``, the word and its place decides for each merge: reruns
    agree, and another seed gives other pieces.
    Without dropout the pieces are those of the SentencePiece library, but for a literal
    space sign, which goes by its bytes.

    An empty text has no pieces and a null text has null. A column ``pieces`` is replaced.
    """
    kept = documents.drop("pieces")
    key = F.xxhash64(F.lit(seed), "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                keys = block.column(block.num_columns - 1).to_numpy().view(np.uint64)
                texts = block.column(block.schema.get_field_index("text"))
                found = encode_texts(model, texts, keys, seed, dropout)
                yield pa.RecordBatch.from_arrays([*block.columns[:-1], found], names=[*block.schema.names[:-1], "pieces"])

    schema = T.StructType([*kept.schema.fields, T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    return kept.select("*", key.alias("_piece_key")).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` stand for; null pieces give null."""
    kept = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = model.pieces.__getitem__
        for whole in batches:
            for first in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(first, DECODED_ROWS)
                texts = [None if ids is None else b"".join(map(look_up, ids))[1:]
                         for ids in map(_ids, batch.column(batch.schema.get_field_index("pieces")))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                                 names=[*batch.schema.names, "decoded"])

    schema = T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())])
    return kept.mapInArrow(decode, schema)


def _ids(pieces: pa.ListScalar) -> list[int] | None:
    return pieces.values.to_numpy(zero_copy_only=False).tolist() if pieces.is_valid else None


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """A model file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
