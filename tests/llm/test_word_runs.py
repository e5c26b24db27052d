"""Runs of repeated words against looking at every period."""

import hashlib
import random

import numpy as np
import pytest

from relaylens.llm.word_runs import collapse_repetitions, find_runs, repetition_report


def every_run(words, min_words, min_repeats):
    """start, length, period of each run, by comparing the words each period apart."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("min_words", "min_repeats"), [(1, 2), (4, 2), (6, 3), (10, 3)])
def test_runs_match_looking_at_every_period(min_words, min_repeats):
    rng = random.Random(min_words)
    for _ in range(400):
        n = rng.randrange(60)
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(n)]
        if n and rng.random() < 0.5:
            start, period = rng.randrange(n), rng.randrange(1, 8)
            words = [w if i < start + period else words[start + (i - start) % period] for i, w in enumerate(words)]
        got = [tuple(r) for r in find_runs(np.array(words, np.int64), min_words, min_repeats).tolist()]
        assert got == every_run(words, min_words, min_repeats)


def test_one_word_repeated_many_times_is_one_run():
    assert find_runs(np.zeros(200_000, np.int64)).tolist() == [[0, 200_000, 1]]


def test_no_run_reaches_over_texts_and_every_row_stays(spark):
    chant = "one two  three\n" * 10
    rows = [(1, chant, "mine"), (1, chant, "mine"), (2, "one two three " * 7, "x"), (3, "one two three " * 7, "x"), (4, None, None), (None, "", "y"), (5, "a " * 24, "z")]
    found = {}
    for r in collapse_repetitions(spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)).collect():
        found.setdefault(r.doc_id, []).append(([tuple(x) for x in r.runs], r.collapsed))
    assert found[1] == [([(0, 30, 3)], "one two three")] * 2
    assert found[2] == found[3] == [([], " ".join(["one two three"] * 7))]
    assert found[4] == found[None] == [([], "")]
    assert found[5] == [([(0, 24, 1)], "a")]


def test_report_names_the_run_with_most_repeats(spark):
    text = " ".join(["a b c d"] * 9 + ["x"] + ["p q"] * 20 + ["y"] + ["r s"] * 20)
    row = repetition_report(spark.createDataFrame([(7, text)], "doc_id long, text string")).first()
    assert row[:6] == (7, 3, 37, 40, 2, 20000)
    assert row.runs_sha256 == hashlib.sha256(b"0,36,4\n37,40,2\n78,40,2\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a b c d x p q y r s").hexdigest()


def test_no_rows(spark):
    assert repetition_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
