"""Collocations, shared lines and whitening on small invented rows, against plain versions of what they promise."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strata.llm.collocations import SLOTS, _occurrences, collocations, split_pieces
from strata.llm.line_copies import PerfectHash, remove_line_copies
from strata.llm.whitening import fit_whitening, usable_vectors, whiten

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, phrase string, n int, line long, last string"  # the last four clash with names used inside


@pytest.fixture(scope="module")
def rows():
    """Invented texts of few words with shared lines, odd white space, capitals, nulls and a repeated row."""
    draw = random.Random(3)
    words = ["on", "the", "Other", "hand", "édit", "É", "x y", "a_b"]
    shared = ["  The same line stands here again ", "the SAME line stands here again", "ééééé ééééé ééééé ééé", "twenty characters !!", "too short"]
    rows = []
    for i in range(60):
        lines = ["".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\r"]) for _ in range(draw.randint(0, 30))) for _ in range(3)]
        lines.insert(draw.randint(0, 3), draw.choice(shared))
        rows.append((i, "\n".join(lines), draw.choice(["en", "fr", None]), "clash", 1, 2, "clash"))
    rows += [(i, t, "en", None, None, None, None) for i, t in ((60, None), (61, ""), (62, "\n"), (None, shared[0]), (None, shared[0]), (63, "on the " * 9000))]
    return rows + [rows[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations_agree_with_counting_everything(docs, rows, shards):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            count.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    expected = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if a >= 6 and len(p) > 1}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        scored = []
        for p, a in found.items():
            if not any(inside(p, q) and 100 * b >= 80 * a for q, b in found.items()):
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        expected += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:40])]
    got = collocations(docs, min_count=6, top=40, shards=shards).collect()
    assert len(expected) > 60 and sorted(map(tuple, got)) == sorted(expected)


def test_phrases_count_only_from_when_all_their_words_do():
    words, keys = split_pieces(pa.array(["a b c"]), "en"), np.array([1, 2, 3], np.uint64)
    pairs = [key for _, _, key, _ in _occurrences(words, keys, np.ones(SLOTS, np.uint8), 2)][1]
    since = np.zeros(SLOTS, np.uint8)
    since[[1, 2, 3]] = 3, 1, 1
    since[pairs & np.uint64(SLOTS - 1)] = 2  # other phrases took these slots before "a" was active
    assert [began.tolist() for *_, began in _occurrences(words, keys, since, 3)] == [[1, 1, 1], [3, 1], [3]]


def test_shared_lines_stay_in_their_last_document_only(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = {}
    for i, text, *_ in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(k, []).append(-1 if i is None else i)
    last = {k: max(ids) for k, ids in holders.items() if len(k) >= 20 and len(ids) >= 3}
    expected = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if last.get(key(line), i) == i]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert sum(e[2] for e in expected) > 20
    assert sorted(map(str, map(tuple, remove_line_copies(docs).collect()))) == sorted(map(str, expected))


def test_perfect_hash_numbers_every_value_once():
    values = np.unique(np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64))
    places = PerfectHash.build(values)
    assert sorted(places.find(values).tolist()) == list(range(len(values)))
    assert len(places.bits) * 64 < 6 * len(values)
    assert places.find(~values).max() < len(values)
    assert PerfectHash.build(values[:0]).find(values).max() == -1


def _vectors(spark, rows, kind="double"):
    return spark.createDataFrame([(i, list(map(float, row)) if kind == "double" else row.tolist()) for i, row in enumerate(rows)],
                                 f"id int, embedding array<{kind}>").repartition(3)


def test_whitening_agrees_with_the_eigenvectors_of_the_covariance(spark):
    data = np.random.default_rng(1).normal(size=(300, 7)) * [9, 7, 5, 3, 2, 1, 0.1] + 1e6
    vectors = _vectors(spark, data)
    model = fit_whitening(vectors, components=5)
    got = np.array([r.whitened for r in whiten(vectors, model).orderBy("id").collect()])
    centred = data - data.mean(0)
    values, found = np.linalg.eigh(centred.T @ centred / len(data))
    expected = centred @ found[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-8)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum())
    assert model.identity_error < 1e-9


def test_whitening_finds_all_directions_of_equal_deviation(spark):
    vectors = _vectors(spark, np.repeat(np.eye(6, dtype=int), 4, axis=0), "long")  # six equal corners: five directions alike
    model = fit_whitening(vectors)
    assert model.n == 24 and model.sums == [4] * 6 and len(model.deviations) == 5
    assert np.allclose(model.deviations, model.deviations[0]) and model.identity_error < 1e-9


def test_whitening_of_odd_tables(spark):
    odd = spark.createDataFrame([(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0])], "id int, embedding array<double>")
    assert fit_whitening(usable_vectors(odd)) is None
    same = _vectors(spark, np.ones((5, 3)))
    model = fit_whitening(same)
    assert len(model.deviations) == 0 and [r.whitened for r in whiten(same, model).collect()] == [[]] * 5


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert collocations(nothing).count() == 0
    assert remove_line_copies(nothing).columns == ["doc_id", "n_lines", "n_dropped", "kept_text"]
    assert remove_line_copies(nothing).count() == 0
