"""Corpus operators against brute-force versions on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratalog.llm import (fingerprints, knn, language, mixing, near_duplicates, personal_data, pieces,
                           repeated_passages, url_filter, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, band string, id long"


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def _texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, and null, empty, odd and long ones."""
    base, other = _words(1, 300), _words(2, 200)
    near = base[:100] + ["changed"] + base[101:]
    passage = _words(3, 60)
    return [" ".join(base), " ".join(base), "\n".join(near), None, "", " \t\n", "one", "one", "two words",
            " ".join(other[:80] + passage + other[80:]), " ".join(_words(4, 90) + passage), " ".join(passage[:49]),
            "é😀ﬁ ▁ \u0000 x", "ab " * 500, "ab " * 499, "x" * 5000, " ".join(_words(5, 20_000))]


@pytest.fixture(scope="module")
def documents(spark):
    """One row a text, with columns whose names the operators use inside; null ids, languages and sources too."""
    rows = [(i, text, ["en", None][i % 2], ["s1", "s2", None][i % 3], None, "clash", i) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCUMENTS)


def _empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_near_duplicates_match_all_pairs(spark, documents):
    def shingles(text):
        words = WORD.findall(text or "")
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else None

    parts = [shingles(text) for text in _texts()]
    expected = list(range(len(parts)))
    for a, b in itertools.combinations(range(len(parts)), 2):
        if parts[a] and parts[b] and (parts[a] & parts[b]).total() >= 0.8 * (parts[a] | parts[b]).total():
            expected = [expected[a] if x == expected[b] else x for x in expected]
    found = near_duplicates.near_duplicate_classes(documents).collect()
    assert [r.class_id for r in sorted(found, key=lambda r: r.doc_id)] == expected
    assert {r.doc_id for r in found if r.is_first} == set(expected)
    kept = near_duplicates.drop_near_duplicates(documents.union(documents))
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))
    assert near_duplicates.near_duplicate_classes(_empty(spark)).count() == 0


@pytest.mark.parametrize("half_texts", [40, 512])
def test_copies_edited_apart_join_their_original(spark, monkeypatch, half_texts):
    """Made-up copies are like the original (0.82), but not like each other (0.67)."""
    monkeypatch.setattr(near_duplicates, "HALF_TEXTS", half_texts, raising=False)
    base, rng = _words(6, 400), random.Random(7)
    rows = [(0, " ".join(base))]
    for i in range(1, 501):
        copy = list(base)
        for at in range(8):
            copy[at * 50 + rng.randrange(5, 45)] = f"edit{i}x{at}"
        rows.append((i, " ".join(copy)))
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert classes.where("class_id = 0").count() == len(rows)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    common, own = rng.integers(0, 2**63, 600).astype(np.uint64), rng.integers(0, 2**63, 400).astype(np.uint64)
    row = np.repeat([0, 1], [800, 800])
    signature = near_duplicates.dart_signatures(row, np.concatenate([common, own[:200], common, own[200:]]), 2, 4000)
    assert (signature[0] == signature[1]).mean() == pytest.approx(0.6, abs=0.03)


@pytest.mark.parametrize("bucket_runs", [0, 2, 10_000])
def test_repeated_passages_match_brute_force(spark, documents, monkeypatch, bucket_runs):
    monkeypatch.setattr(repeated_passages, "BUCKET_RUNS", bucket_runs)
    window, seen, expected = 50, {}, []
    for i, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        covered = [False] * len(words)
        for at in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[at:at + window]), i) < i:
                covered[at:at + window] = [True] * window
        expected.append((i, len(words), sum(covered), " ".join(w for w, c in zip(words, covered, strict=True) if not c)))
    got = repeated_passages.remove_repeated_passages(documents)
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert repeated_passages.remove_repeated_passages(_empty(spark)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    alphabets = {"aa": "abcde", "bb": "fghij", "cc": "äöüéè"}  # made-up languages
    rng = random.Random(3)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text(letters).upper() if i % 2 else text(letters), lang)
            for i in range(20) for lang, letters in alphabets.items()]
    learned = language.learn_profiles(spark.createDataFrame(rows[:30], "doc_id long, text string, lang string"))
    judged = language.identify_languages(spark.createDataFrame(rows[30:], "doc_id long, text string, lang string"), learned)
    assert all(r.lang == r.lang_pred and 0 < r.lang_score <= 1 for r in judged.collect())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "a")], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify_languages(odd, learned).orderBy("doc_id").collect()] == ["und"] * 3 + ["aa"]
    assert {r.lang_pred for r in language.identify_languages(odd, {}).collect()} == {"und"}
    assert language.learn_profiles(_empty(spark)) == {}


@pytest.mark.parametrize("block_rows", [5, 8192])
def test_top_k_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(size=(60, 8))] + [[0.5] * 8] * 25 + [None, [None] * 8, [float("nan")] * 8, [1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = knn.top_k_join(table, F.col("vec_id") % 7 == 0, k=6, pivots=4, block_rows=block_rows).collect()
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in enumerate(vectors[:85])}
    expected = []
    for q in range(0, 85, 7):
        best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:6]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == expected
    assert knn.top_k_join(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_urls(spark):
    cases = {"http://A.Example.NET/en/1?x": ("example.net/en/", "allow"), "https://b.net/fr": ("net/", "block"),
             "http://example.com/de/x": ("example.com/de/", "block"), "http://notexample.com/de/": (None, "allow"),
             "http://net": (None, "allow"), "http://porn.com/": (None, "block"), "http://popcorn.com/sexton": (None, "allow"),
             "http://x.com/casino": (None, "allow"), "http://x.com/casino-casino": (None, "allow"),
             "http://x.com/casino?bonus": (None, "block"), "no scheme": (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([*enumerate(cases), (99, None)], "page_id long, url string")
    got = url_filter.judge_urls(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [*cases.values(), (None, "allow")]
    assert (got[0].host, got[0].path, got[-1].host, got[-1].path) == ("a.example.net", "/en/1", "", "")
    assert url_filter.judge_urls(pages.limit(0), ["net/"], []).count() == 0


def test_results_follow_the_vocabulary_table(spark):
    table = spark.createDataFrame([("Ham", 40), ("ham", 30), ("eggs", 60), ("toast", 20), ("spam", 100), (None, 100), ("", 100), ("x", 0)],
                                  "term string, points int")
    terms = url_filter.terms_of(table)
    assert terms == {"ham": 40, "eggs": 60, "toast": 20, "spam": 100}
    cases = {"http://a/ham/ham": "allow", "http://a/HAM-eggs": "block", "http://a/ham-toast": "allow", "http://a/spam": "block",
             "http://a/spams": "allow", "http://porn.com/": "allow"}
    pages = spark.createDataFrame([*enumerate(cases)], "page_id long, url string")
    for chosen, expected in ((terms, [*cases.values()]), ({}, ["allow"] * len(cases))):
        got = url_filter.judge_urls(pages, [], [], chosen).orderBy("page_id").collect()
        assert [r.verdict for r in got] == expected


def test_pieces_are_the_librarys_and_decode_without_loss(spark, documents):
    sentencepiece = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer folder")
    model = pieces.load_model(pieces.model_path())
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    plain = pieces.encode_documents(documents, model, dropout=0).collect()
    assert all(r.pieces == (None if r.text is None else library.encode(r.text)) for r in plain if "▁" not in (r.text or ""))
    several = [pieces.encode_documents(documents, model, dropout=0.3, seed=seed) for seed in (1, 1, 2)]
    for encoded in several:
        assert all(r.decoded == r.text for r in pieces.decode_documents(encoded, model).collect())
    first, again, other = ([r.pieces for r in x.orderBy("doc_id").collect()] for x in several)
    assert first == again != other


def test_merging_together_or_by_agenda_is_the_same(monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer folder")
    model, column = pieces.load_model(pieces.model_path()), pa.array([" ".join(_words(7, 300)), "   the    end"])
    encode = lambda: pieces.encode_texts(model, column, np.arange(2, dtype=np.uint64), 1, 0.3).to_pylist()
    together = encode()
    monkeypatch.setattr(pieces, "SHORT_WORD", 1)
    assert encode() == together


def test_a_frequent_word_keeps_getting_new_pieces():
    """A small made-up model, in which any two neighbouring pieces of a run of one letter merge."""
    size, longest = 32, 12
    merges = {a * size + b: (a + b) << 20 | (a + b) for a in range(1, longest) for b in range(1, longest + 1 - a)}
    chars = (-1 - np.arange(0x110000)).astype(np.int32)
    chars[ord("a")], chars[ord(" ")] = 1, 0
    pairs, slots = np.array([*merges, -1], np.int64), np.full(1 << pieces.SLOT_BITS, len(merges), np.int32)
    for i, slot in enumerate(pieces._slot(pairs[:-1]).tolist()):
        while slots[slot] != len(merges):
            slot = (slot + 1) % len(slots)
        slots[slot] = i
    model = pieces.PieceModel([b"a" * i for i in range(size)], chars, np.zeros(256, np.int64), pairs,
                              np.array([*merges.values(), 2**62]), slots, np.array([ord("a") << 21 | ord("a")]))
    column = pa.array(["a" * longest] * 2000)
    found = pieces.encode_texts(model, column, np.arange(2000, dtype=np.uint64), seed=1, dropout=0.3).to_pylist()
    assert all(sum(ids) == longest for ids in found) and len(set(map(tuple, found))) > 16


def test_personal_data_by_format_and_by_phrase(spark):
    # Made-up addresses and numbers.
    seeds = [f"you can reach me at a{i}@mail.example or so" for i in range(8)]
    texts = [*seeds, "you can reach me at AB12345 today", "again AB12345", "order AB99999",
             "é 1.2.3.4 and 1.2.3.456 and 4111 1111 1111 1111, not 4111 1111 1111 1112; +1 (555) 010-9999", None, "", "1" * 20_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = personal_data.find_personal_data(table).select("doc_id", personal_data.spans_text(F.col("spans")).alias("s"))
    spans = {r.doc_id: r.s for r in got.collect()}
    assert [spans[i] for i in (0, 8, 9, 10)] == ["email:20:35", "id:20:27", "id:6:13", ""]
    assert [spans[i] for i in (11, 12, 13, 14)] == ["ip:2:9,card:28:47,phone:74:91", "", "", ""]
    clean = {r.doc_id: r.text for r in personal_data.redact_personal_data(table).collect()}
    assert clean[0] == "you can reach me at <email> or so" and clean[10] == texts[10] and clean[12] is None
    assert clean[11].startswith("é <ip> and 1.2.3.456 and <card>, not") and clean[11].endswith("; <phone>")


def test_archives_give_back_every_payload(spark, tmp_path):
    long = "<p>made up</p>" * 20
    rows = [(5, "http://a/", long), (2, "http://b/\r\nX: y", long), (9, None, long), (1, "u", "short"), (3, "u", "short"),
            (4, "u", None), (6, "u", ""), (7, "u", "é" * 300)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{tmp_path}")
    # Where the records are is all that reading takes from the index.
    places = index.select("page_id", "file", "offset", "length")
    got = {r.page_id: r for r in warc.read_records(places).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        expected = ("revisit", 2) if page in (5, 9) else ("response", None)
        assert (got[page].record_type, got[page].refers_to) == expected
        assert got[page].payload == (None if page in (5, 9) else data)
    assert [r.page_id for r in warc.read_records(index.where("page_id = 7")).collect()] == [7]
    heads = {}
    for r in index.where("page_id in (2, 5)").collect():
        with open(r.file.removeprefix("file://"), "rb") as archive:
            heads[r.page_id] = warc.parse_record(archive.read()[r.offset:r.offset + r.length])[0]
    assert heads[5]["WARC-Refers-To"] == heads[2]["WARC-Record-ID"]


def test_mix_meets_its_targets(spark, documents):
    rows = mixing.mix_sources(documents).collect()
    sizes = {i: len(WORD.findall(text or "")) for i, text in enumerate(_texts())}
    assert {r.doc_id: r["size"] for r in rows} == sizes and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].target <= 2 * sum(r["size"] for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sorted(mixing.mix_sources(documents).collect(), key=str) == sorted(rows, key=str)
    assert mixing.mixed_documents(documents).columns == documents.columns
    assert mixing.mix_sources(_empty(spark)).count() == 0


def test_fingerprints(spark, documents):
    texts = [text or "" for text in _texts()]
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(documents, buckets=3).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(texts):
        following = texts[i - 1]
        half = len(text) // 2
        assert got[i].edited_text == text[:len(text) - half] + following[:half] and got[i].n_chars == len(text)
    assert got[0].fingerprint == got[1].fingerprint and got[1].near_next == 1.0
    # Half of the edited text is the same, and nothing of the next one.
    assert got[16].near_edited > 0.3 > got[16].near_next
    assert fingerprints.fingerprint_documents(_empty(spark)).count() == 0


def test_phrases_are_the_shortest_new_pieces():
    for text in ("abababababa", "aaaaaa", "", "x", "mississippi " * 20):
        known, start, expected = set(), 0, []
        for end in range(1, len(text) + 1):
            if text[start:end] not in known:
                known.add(text[start:end])
                expected.append(end)
                start = end
        assert fingerprints.phrase_ends(text, set()) == expected


def test_stages_keep_columns_named_like_their_own(spark):
    """Made-up documents whose extra columns have names that the operators use."""
    rng = random.Random(8)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text("abcde") + (f" mail a{i}@b.example" if i < 5 else ""), "aa", f"s{i % 2}", "mine", i, -i, f"r{i}") for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, lang_pred string, _row_id long, "
                                        "n_chars long, `row` string")
    extra = sorted((r[0], *r[4:6], r[7]) for r in rows)
    for stage in (language.keep_known_languages, near_duplicates.drop_near_duplicates, personal_data.redact_personal_data):
        kept = stage(table)
        assert kept.columns == table.columns
        assert sorted(kept.select("doc_id", "lang_pred", "_row_id", "row").collect()) == extra
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns and set(mixed.select("doc_id", "lang_pred", "_row_id", "row").collect()) <= set(extra)
