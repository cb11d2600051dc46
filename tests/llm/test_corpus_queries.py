"""The corpus queries on whole tables, against brute-force versions of what they return, and the pipeline end to end."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest

import corpus_pipeline
from stratalog.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, _row_id long, lang_pred string"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def _texts() -> list[str | None]:
    """Made-up texts in two made-up languages, with copies, a shared passage, invented personal data and odd rows."""
    talk = lambda words, i, n=30: " ".join(words[(i * j + j // 7) % len(words)] for j in range(1, n))
    one = "the cat sat on a mat and saw the other cats there with them".split()
    two = "der hund lief über die wiese und sah zwölf andere hunde dort".split()
    passage = " ".join(f"shared{i}" for i in range(55))
    texts = [talk(words, i) for i in range(1, 25) for words in (one, two)]
    texts[5:5] = [None, "", "12 % 34", f"intro {passage} end", f"{passage} tail", texts[0], texts[0]]
    return [*texts, "mail a.b@c.example.org or 10.0.0.1, not 10.0.0.256 or 1.2.3.4.5.6.7.8", "card 4111-1111-1111-1111 or 4111111111111112",
            "é +1 (555) 010-9999 and +12 x@y.z@w.v", "x" * 3000]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with two more columns, whose names stages use inside."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, [None, "web", "books"][i % 3], [None, "aa", "bb", "aa", "bb"][i % 5], len(text or ""), text, i, "mine")
            for i, text in enumerate(_texts())]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_passages_are_removed_once(spark, tables):
    seen, expected = set(), {}
    for i, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        windows = [tuple(words[at:at + 50]) for at in range(len(words) - 49)]
        gone = {at + j for at, window in enumerate(windows) if window in seen for j in range(50)}
        seen.update(windows)
        expected[i] = (len(words), len(gone), sha(" ".join(w for at, w in enumerate(words) if at not in gone)))
    got = queries.documents_without_repeats(spark, tables).collect()
    assert {r.doc_id: tuple(r[1:4]) for r in got} == expected and len(got) == len(expected)


def test_one_document_in_four_is_held_out(spark, tables):
    got = {r.doc_id: r for r in queries.language_id(spark, tables).collect()}
    assert {i: r.held_out for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(len(_texts()))}
    assert {r.lang_pred for r in got.values()} <= {"aa", "bb", "und"} and all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (5, 6, 7)] == ["und"] * 3


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_formats_of_personal_data(spark, tables):
    digits = lambda found: re.sub(r"\D", "", found)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and _luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15)}
    got = {r.doc_id: r for r in queries.personal_data_spans(spark, tables).collect()}
    assert len(got) == len(_texts())
    for i, text in enumerate(_texts()):
        spans = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, (pattern, right)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "") if right(m[0])]
        assert got[i].base_sha256 == sha(",".join(x[2] for x in sorted(spans))), text
        assert [got[i][f"n_{kind}"] for kind in kinds] == [sum(x[1] == place for x in spans) for place in range(4)]


def test_edited_texts_of_fingerprints(spark, tables):
    texts = [text or "" for text in _texts()]
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, tables).collect()}
    for i, text in enumerate(texts):
        half = len(text) // 2
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), sha(text[:len(text) - half] + texts[i - 1][:half]))
        assert all(0 <= x <= 1 for x in (got[i].near_edited, got[i].near_next))


def test_pipeline_stages_keep_all_columns_and_act(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs, stage(spark, docs, tables)
        assert docs.columns == before.columns, name
        docs = spark.createDataFrame(docs.collect(), DOCUMENTS)
        rows = docs.collect()
        assert all(r._row_id == r.doc_id and r.lang_pred == "mine" for r in rows), name
        ids = {r.doc_id for r in rows}
        if name == "language":
            assert not ids & {5, 6, 7} and len(ids) > 40
        elif name == "near duplicates":
            assert len(ids & {0, 10, 11}) == 1 and len(rows) == len(ids)
        elif name == "personal data":
            assert not any("@c.example.org" in r.text for r in rows)
    if "TOKENIZER_DIR" in os.environ:
        assert {r.doc_id for r in corpus_pipeline.STAGES[4][1](spark, docs, tables).collect()} == ids
