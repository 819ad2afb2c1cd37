"""The block-matrix name scorers equal the per-pair functions on random strings."""

from __future__ import annotations

import random

import numpy as np

import pytest

from listwarden.functions import similarity
from listwarden.functions.similarity import (_edit_distance, edit_distance_matrix, jaro_winkler,
                                             jaro_winkler_similarity_matrix, levenshtein_similarity_matrix)


def _strings(rng, n, longest):
    alphabet = list("AB CDÉ")[: rng.integers(2, 7)]
    return ["".join(rng.choice(alphabet, rng.integers(0, longest))) for _ in range(n)]


def test_edit_distance_matrix_equals_dynamic_programme():
    rng = np.random.default_rng(11)
    for _ in range(30):
        texts, patterns = _strings(rng, 9, 150), _strings(rng, 7, 90)
        got = edit_distance_matrix(texts, patterns)
        for i, t in enumerate(texts):
            for k, p in enumerate(patterns):
                assert got[i, k] == _edit_distance(t, p), (t, p)


def test_levenshtein_similarity_matrix_is_zero_for_empty_and_one_for_equal():
    got = levenshtein_similarity_matrix(["", "MARIO VEGA", "MARIO VEAG"], ["MARIO VEGA", ""])
    assert got[0, 0] == 0.0 and got[1, 1] == 0.0 and got[1, 0] == 1.0 and got[2, 0] == 0.8


def test_jaro_winkler_matrix_equals_per_pair_function():
    rng = np.random.default_rng(12)
    for _ in range(30):
        texts, patterns = _strings(rng, 9, 150), _strings(rng, 7, 90)
        got = jaro_winkler_similarity_matrix(texts, patterns)
        for i, t in enumerate(texts):
            for k, p in enumerate(patterns):
                assert got[i, k] == jaro_winkler(t, p), (t, p)
    known = jaro_winkler_similarity_matrix(["MARTHA", "DIXON", "ABCDEFGH"], ["MARHTA", "DICKSONX", "ABWXYZQR"])
    assert np.allclose(np.diag(known), [0.961111, 0.813333, 0.5], atol=1e-6)


# Names made up for the tests, many of them close to each other.
_WORDS = ["MARIA", "MARTA", "GARCIA", "LOPEZ", "ROJAS", "RUIZ", "CORTES", "PEREZ", "VARGAS", "GOMEZ", "DIAZ", "TORRES"]


def _made_up_names(rng, n):
    return ["MAR" + " ".join(rng.choice(_WORDS) for _ in range(rng.randint(1, 4)))[rng.randint(0, 2):] for _ in range(n)]


@pytest.mark.parametrize("find, matrix", [(similarity.best_levenshtein, levenshtein_similarity_matrix),
                                          (similarity.best_jaro_winkler, jaro_winkler_similarity_matrix)])
@pytest.mark.parametrize("digits", [None, 12])
def test_best_names_are_those_of_scoring_every_pair(find, matrix, digits):
    rng = random.Random(3)
    names, others = _made_up_names(rng, 150) + ["", "X" * 90], _made_up_names(rng, 200) + ["", "MAR" + "XY" * 40]
    scores = matrix(names, others) if digits is None else np.round(matrix(names, others), digits)
    at, score = find(names, others, digits)
    assert at.tolist() == scores.argmax(axis=1).tolist()
    assert score.tolist() == scores.max(axis=1).tolist()


def test_finding_best_names_scores_few_pairs(monkeypatch):
    scored, kernel = [], similarity._distances

    def counted(*args):
        distance = kernel(*args)
        return lambda i, j: (scored.append(len(i)), distance(i, j))[1]

    monkeypatch.setattr(similarity, "_distances", counted)
    rng = random.Random(4)
    names, others = (list(dict.fromkeys(_made_up_names(rng, 2000))) for _ in range(2))
    similarity.best_levenshtein(names, others)
    assert 0 < sum(scored) < len(names) * len(others) / 10


def test_best_names_in_any_word_order_come_from_one_bound_over_both_orders(monkeypatch):
    bounds, letters = [], similarity._letters
    monkeypatch.setattr(similarity, "_letters", lambda *sides: bounds.append(1) or letters(*sides))
    rng = random.Random(5)
    names, others = _made_up_names(rng, 150) + ["", "X" * 90], _made_up_names(rng, 200) + ["", "MAR" + "XY" * 40]
    by_word = [[" ".join(sorted(n.split(" "))) for n in side] for side in (names, others)]
    scores = np.maximum(levenshtein_similarity_matrix(names, others), levenshtein_similarity_matrix(*by_word))
    at, score = similarity.best_levenshtein_in_any_order(names, others)
    assert at.tolist() == scores.argmax(axis=1).tolist()
    assert score.tolist() == scores.max(axis=1).tolist()
    assert len(bounds) == 1
