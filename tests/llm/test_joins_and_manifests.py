"""Whitening, the exact similarity join, hash trees and id filters against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratalog.llm import jaccard_join, manifest, mixing, personal_data, wanted, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


def _components(rows: list[tuple[int, str | None]]) -> list[tuple[int, int, int]]:
    """Every pair of texts compared."""
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for i, own in enumerate(sets):
        for j in range(i):
            if own and group[i] != group[j] and 100 * len(own & sets[j]) >= 85 * len(own | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows, strict=True):
        names[g].append(doc_id)
    return sorted((doc_id, len(s), min(names[g])) for (doc_id, _), s, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize("half_sets", [20, 512])
def test_similarity_join_is_exact(spark, monkeypatch, half_sets):
    """Made-up texts of many sizes with edited, longer, shorter and upper-case copies."""
    monkeypatch.setattr(jaccard_join, "HALF_SETS", half_sets)
    rng, texts = random.Random(1), [None, "", " \n", "é", "x" * 5000, "ab " * 900]
    for n in (1, 2, 3, 5, 6, 8, 12, 20, 40, 90, 200):
        for _ in range(2):
            base = _words(rng, n)
            for _ in range(8):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, n // 25))):
                    copy[rng.randrange(n)] = _words(rng, 1)[0]
                copy += _words(rng, rng.choice([0, 0, n // 8]))
                texts.append("\n".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    base = _words(rng, 200)
    for i in range(60):  # like each other in part only
        copy = list(base)
        for k in range(rng.randint(2, 5)):
            copy[rng.randrange(200)] = f"edit{i}x{k}"
        texts.append(" ".join(copy))
    rows = list(enumerate(texts)) + [(3, "é"), (7, texts[-1])]
    table = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, id string, n long")
    assert sorted(map(tuple, jaccard_join.jaccard_components(table).collect())) == _components(rows)
    assert jaccard_join.jaccard_components(table.where("false")).count() == 0


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(1)
    for size in (1, 2, 6, 7, 13, 60, 250, 900):
        for _ in range(30):
            spare = size * 15 // 100
            base = rng.integers(0, 2**63, size + spare).astype(np.uint64)
            cut = int(rng.integers(0, spare + 1))
            parts = [np.sort(base[:size + cut]), np.sort(base[cut:size + cut] if rng.random() < 0.5 else base[:size])]
            common = len(np.intersect1d(*parts))
            if 100 * common < 85 * (sum(map(len, parts)) - common):
                continue
            owner, keys = jaccard_join.tile_keys(np.repeat([0, 1], list(map(len, parts))), np.concatenate(parts), 2, 85)
            assert set(keys[owner == 0]) & set(keys[owner == 1])


def test_wanted_rows_are_never_missed(spark):
    rng = np.random.default_rng(2)
    hashes = rng.integers(-2**63, 2**63, 40_000)
    bits = wanted.wanted_filter(spark.createDataFrame([(int(x),) for x in hashes[:20_000]], "id long"))
    found = wanted.may_be_wanted(bits, hashes)
    assert found[:20_000].all() and found[20_000:].mean() < 0.05
    nothing = wanted.wanted_filter(spark.createDataFrame([], "id long"))
    assert not wanted.may_be_wanted(nothing, hashes).any()


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _proved(nodes: list[str]) -> tuple[str, list[str]]:
    """Root of a tree, and the siblings of every leaf on its way up."""
    proofs, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for at in run:
                for leaf in below[at]:
                    proofs[leaf] += "".join(nodes[i] for i in run if i != at)
        nodes, below = ([_hash("".join(nodes[i] for i in run)) for run in runs],
                        [[leaf for i in run for leaf in below[i]] for run in runs])
    return nodes[0], proofs


@pytest.mark.parametrize("part_levels", [1, 3])
def test_hash_tree_is_that_of_one_machine(spark, part_levels):
    rng, rows = random.Random(4), []
    for source, n in [(None, 1), ("a", 16), ("é", 17), ("b", 600), *[(f"s{i}", 2) for i in range(20)]]:
        rows += [(len(rows) + i, source, f"text {rng.random()}", "clash") for i in range(n)]
    rows += [(None, "a", None, "clash"), rows[5], rows[5]]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, root string")
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    by_source = defaultdict(list)
    for doc_id, source, text, _ in rows:
        by_source[source].append((doc_id is not None, doc_id or 0, _hash(value(doc_id) + value(source) + value(text))))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _proved([leaf for *_, leaf in sorted(by_source[s])]) for s in sources}
    root, upper = _proved([trees[s][0] for s in sources])
    expected = sorted((leaf, trees[s][0], root, proof + above) for s, above in zip(sources, upper, strict=True)
                      for (*_, leaf), proof in zip(sorted(by_source[s]), trees[s][1], strict=True))

    leaves = table.withColumn("leaf", manifest.row_hash("doc_id", "source", "text"))
    proved = manifest.merkle_proofs(leaves, part_levels=part_levels)
    got = proved.select("leaf", "subroot", "root", manifest.proof_text(F.col("proof")).alias("p"),
                        manifest.folded_root(F.col("leaf"), F.col("proof")).alias("own"),
                        manifest.folded_root(F.sha2("leaf", 256), F.col("proof")).alias("other")).collect()
    assert sorted(tuple(r)[:4] for r in got) == expected
    assert all(r.own == r.root != r.other for r in got)
    assert manifest.merkle_proofs(leaves.where("false")).count() == 0


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 0.1
    rows = [*enumerate(x.tolist()), (300, None), (301, [None] * 6), (302, [float("nan")] * 6), (303, [1.0]), (304, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = whitening.whiten_vectors(table, components=8).orderBy("vec_id").collect()
    whole = np.floor(1024 * x).astype(int) + 100_000
    away = whole * 300 - whole.sum(axis=0)
    values, lines = np.linalg.eigh(np.cov(whole.T, bias=True))
    white = (away / 300 @ lines / np.sqrt(values))[:, ::-1]
    assert [int(r.deviation) for r in got] == (away**2).sum(axis=1).tolist()
    assert np.abs(np.abs([r.whitened for r in got]) - np.abs(white)).max() < 1e-9
    assert got[0].explained == pytest.approx((values / values.sum())[::-1]) and got[0].identity_error < 1e-9
    assert whitening.whiten_vectors(table.where("vec_id >= 300 and vec_id < 303")).count() == 0
    same = whitening.whiten_vectors(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], table.schema)).collect()
    assert [(r.whitened, int(r.deviation)) for r in same] == [([], 0)] * 2


def test_equal_eigenvalues_get_components_at_right_angles(spark):
    scatter = np.diag([5, 5, 5, 2, 0]).astype(object)
    polynomial = whitening.characteristic_polynomial(spark, scatter)
    assert polynomial == [0, 250, -275, 105, -17, 1]
    roots = whitening.largest_roots(polynomial, 8)
    assert [root / 2**whitening.ROOT_BITS for root in roots] == [5, 5, 5, 2]
    lines = whitening.unit_components(scatter, roots)
    assert np.abs(lines @ lines.T - np.eye(4)).max() < 1e-12
    assert np.abs(lines @ scatter.astype(float) - lines * [[5], [5], [5], [2]]).max() < 1e-12


def test_targets_match_resharing_step_by_step(spark):
    rng = random.Random(5)
    cases = [{"a": 300, "b": 100}, {"a": 300, "b": 100, "c": 50}, {"a": 0}, {"a": 100, "b": 100, None: 100, "c": 0}]
    cases += [{f"s{i}": rng.choice([0, 100, 100, 300, rng.randint(1, 999)]) for i in range(rng.randint(1, 7))} for _ in range(6)]
    for sizes in cases:
        names = sorted(sizes, key=lambda s: (s is None, s or ""))
        weight, expected, free = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, {}, set(names)
        while free:
            left, total = 1.5 * sum(sizes.values()) - sum(expected.values()), sum(weight[s] for s in free)
            over = {s for s in free if left * weight[s] / total >= 2 * sizes[s]}
            expected |= {s: 2 * sizes[s] if over else left * weight[s] / total for s in over or free}
            free -= over or free
        table = spark.createDataFrame([(s, s, n) for s, n in sizes.items()], "_source string, source string, source_size long")
        got = {r["_source"]: r.target for r in mixing.source_targets(table, (3, 1, 2), 1.5, 2.0).collect()}
        assert got == pytest.approx(expected)


def test_phrase_with_unseen_values_is_trusted(spark):
    """Made-up numbers: a third of the phrase's values are of no known format."""
    good = [f"please call me at +1 555 01{i:05d} now" for i in range(20)]
    unseen = [f"please call me at AB{i}1234 now" for i in range(10)]
    wrong = [f"our test card is 4111 1111 1111 1{i}12 here" for i in range(2, 9)] + ["our test card is 99887766 here"]
    table = spark.createDataFrame(list(enumerate(good + unseen + wrong)), "doc_id long, text string")
    kinds = {r.doc_id: [s["kind"] for s in r.spans] for r in personal_data.find_personal_data(table).collect()}
    assert all(kinds[i] == ["phone"] for i in range(20)) and all(kinds[i] == ["id"] for i in range(20, 30))
    assert kinds[max(kinds)] == []


def test_text_with_very_many_addresses(spark):
    """Made-up addresses; the time to find them grows with their number only."""
    text = " ".join(f"10.0.{i // 256}.{i % 256} x" for i in range(20_000))
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_data.find_personal_data(table).first().spans
    assert [text[s["start"]:s["end"]] for s in spans] == text.split(" x")[0:1] + [x.strip() for x in text.split(" x")[1:-1]]
    assert personal_data.redact_personal_data(table).first().text == " ".join(["<ip> x"] * 20_000)
