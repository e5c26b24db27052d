"""Exact and near duplicates and repeated passages against brute-force versions."""

import hashlib
import random
import string
from urllib.parse import unquote

import numpy as np
import pytest

from relaylens.llm import suffix_dedup
from relaylens.llm.block_naming import exact_duplicates, without_exact_duplicates
from relaylens.llm.components import connected_components
from relaylens.llm.simhash import fingerprint_links, near_duplicates, one_of_each_group
from relaylens.llm.suffix_dedup import repeated_passages, without_repeated_passages
from relaylens.llm.tables import forget, step
from relaylens.operators.upsert import table_exists

SCHEMA = "doc_id long, text string, kept string, key int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages, with empty, null, repeated and very long ones."""
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdÉé ") for _ in range(400)) for _ in range(8)]
    out = []
    for d in range(120):
        text = ""
        for _ in range(rng.randrange(0, 5)):
            part, at = rng.choice(base), rng.randrange(350)
            text += part[at : at + rng.randrange(30, 200)] + "".join(rng.choice("xyz") for _ in range(rng.randrange(0, 40)))
        out.append((d * 11 % 127, text))
    out += [(1000, None), (1001, ""), (1002, "a" * 500), (1003, "A" * 500), (1004, "a" * 60), (1005, "a" * 49), (1006, base[0] * 60), (1007, base[0] * 60)]
    return out


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)


def _lower(text):
    return (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


@pytest.mark.parametrize("block_bytes", [64, 4096])
def test_exact_duplicates_match_comparing_texts(spark, rows, block_bytes):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(_lower(text), []).append(doc_id)
    want = {(d, max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g}
    got = exact_duplicates(_frame(spark, rows), block_bytes).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_one_of_repeated_rows_stays(spark):
    rows = [(5, "Same"), (5, "same"), (5, "same"), (None, "same"), (None, None), (None, "")]
    got = exact_duplicates(_frame(spark, rows))
    assert got.count() == 6 and got.where("kept").count() == 2
    assert sorted(r.doc_id or 0 for r in without_exact_duplicates(_frame(spark, rows)).collect()) == [0, 5]


def _near(bits, ids, radius):
    close, label = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= radius, ids.copy()
    while True:
        new = np.array([label[c].min() for c in close])
        if (new == label).all():
            return label
        label = new


def test_near_duplicates_match_comparing_all_pairs(spark, sf001):
    got = near_duplicates(spark.read.parquet(f"{sf001}/documents.parquet")).toPandas()
    bits = np.array([int(x, 16) for x in got.fingerprint], np.uint64)
    assert (_near(bits, got.doc_id.to_numpy(), 3) == got.component_id.to_numpy()).all()


@pytest.mark.parametrize("tile", [16, 4096])
def test_links_join_chains_of_fingerprints_in_any_tiling(spark, tile):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(30)]
    bits = np.array(sorted({b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(0, 4))) for b in base for _ in range(30)}), np.uint64).view(np.int64)
    frame = spark.createDataFrame([(int(b),) for b in bits], "bits long")
    root = {r.node: r.root for r in connected_components(fingerprint_links(frame, 3, tile)).collect()}
    got = np.array([root.get(int(b), int(b)) for b in bits])
    assert (_near(bits.view(np.uint64), bits, 3) == got).all()


def test_blank_texts_form_one_group(spark):
    rows = [(4, None), (2, " \t\n"), (9, ""), (7, "only these words"), (None, "")]
    got = {(r.doc_id, r.component_id) for r in near_duplicates(_frame(spark, rows)).collect()}
    assert got == {(4, 2), (2, 2), (9, 2), (7, 7), (None, 2)}
    assert {r.doc_id for r in one_of_each_group(_frame(spark, rows)).collect()} == {2, 7}


def test_every_group_keeps_one_row_whatever_its_ids(spark):
    texts = ["red apples fall from old trees", "seven ships sail north at dawn", "nobody reads long letters any more"]
    rows = [(None, t) for t in texts] + [(5, "quiet rivers run below the bridge"), (5, "a clock strikes nine in the hall"), (None, texts[0]), (8, texts[1]), (8, texts[1]), (3, texts[1])]
    got = [(r.doc_id, r.text) for r in one_of_each_group(_frame(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted([(None, texts[0]), (3, texts[1]), (None, texts[2]), *rows[3:5]], key=str)


def _edited_copies():
    """Made-up near copies: each differs from its original in one letter, at every place in turn."""
    rng = random.Random(5)
    out = []
    for at in range(300):
        text = "".join(rng.choice(string.ascii_lowercase) for _ in range(300))
        out += [(2 * at, text), (2 * at + 1, text[:at] + "#" + text[at + 1 :])]
    return out


def _same_ids():
    """Made-up rows: two texts with one id share more with each other than with the earlier document."""
    rng = random.Random(6)
    out = []
    for i in range(100):
        text = "".join(rng.choice(string.ascii_lowercase) for _ in range(120))
        out += [(2 * i, text[:60] + "#" + text[61:]), (2 * i + 1, text), (2 * i + 1, text + "!")]
    return out


def _one_phrase():
    """Made-up texts that all hold one phrase, longer or shorter than a match, in surroundings of their own."""
    rng = random.Random(7)
    letters = lambda n: "".join(rng.choice(string.ascii_lowercase) for _ in range(n))
    phrases = [letters(n) for n in (30, 49, 50, 70)]
    return [(i, letters(90) + phrases[i % 4] + letters(90) + (phrases[2][:48] if i % 3 else "")) for i in range(600)]


@pytest.mark.parametrize(("kind", "ranges"), [("shared", 1 << 14), ("edited", 1 << 14), ("same ids", 1 << 14), ("one phrase", 1 << 14), ("shared", 2), ("one phrase", 1)])
def test_repeated_passages_match_comparing_all_strings(spark, rows, kind, ranges, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "RANGES", ranges)
    rows = {"shared": lambda: rows, "edited": _edited_copies, "same ids": _same_ids, "one phrase": _one_phrase}[kind]()
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(doc_id, first.get(data[i : i + 50], doc_id))
    want = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        want.add((doc_id, len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in repeated_passages(_frame(spark, rows)).collect()} == want


def test_empty_tables_and_kept_columns(spark, rows):
    empty = _frame(spark, rows).limit(0)
    for operator in (exact_duplicates, near_duplicates, repeated_passages):
        assert operator(empty).count() == 0
    cut = without_repeated_passages(_frame(spark, rows))
    assert cut.columns == ["doc_id", "text", "kept", "key"] and cut.count() == len(rows)


def test_a_finished_step_is_removed_and_a_given_table_stays(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    given = spark.read.parquet(str(tmp_path / "given"))
    finished = step(given, "finished step")
    folder = finished.inputFiles()[0].rsplit("/", 1)[0]
    forget(given)
    forget(finished)
    assert given.count() == 3 and not table_exists(spark, unquote(folder))


def test_passes_share_the_intermediate_rows_and_give_the_same_spans(spark, monkeypatch):
    sizes = {}

    def counted(df, name):
        finished = step(df, name)
        if name == "repeated-anchors":
            sizes[passes].append(finished.selectExpr("sum(octet_length(spans))").first()[0] or 0)
        return finished

    monkeypatch.setattr(suffix_dedup, "step", counted)
    monkeypatch.setattr(suffix_dedup, "ONE_PASS_BYTES", 0)
    results = []
    for passes in (1, 3):
        sizes[passes] = []
        monkeypatch.setattr(suffix_dedup, "PASSES", passes)
        results.append({tuple(r) for r in repeated_passages(_frame(spark, _edited_copies())).collect()})
    assert results[0] == results[1] and sum(sizes[3]) == sum(sizes[1])
    assert len(sizes[3]) == 3 and max(sizes[3]) < 0.6 * sizes[1][0]


def test_more_passes_move_no_more_rows(spark, monkeypatch):
    rows = {}

    def counted(df, name):
        finished = step(df, name)
        rows[passes] = rows.get(passes, 0) + finished.count()
        return finished

    monkeypatch.setattr(suffix_dedup, "step", counted)
    monkeypatch.setattr(suffix_dedup, "ONE_PASS_BYTES", 0)
    for passes in (1, 4):
        monkeypatch.setattr(suffix_dedup, "PASSES", passes)
        suffix_dedup.repeated_spans(_frame(spark, _edited_copies()).select("doc_id", "text"))
    assert rows[4] < 1.1 * rows[1]


def test_a_phrase_in_very_many_documents_is_compared_window_by_window(spark, monkeypatch):
    want = {tuple(r) for r in repeated_passages(_frame(spark, _one_phrase())).collect()}
    monkeypatch.setattr(suffix_dedup, "HOT", 5)
    assert {tuple(r) for r in repeated_passages(_frame(spark, _one_phrase())).collect()} == want


def test_copies_without_differing_surroundings(spark):
    """Made-up texts: one copied whole, one that shares nothing."""
    copied, other = string.ascii_letters * 2, string.digits * 9
    got = {r.doc_id: r.n_removed for r in repeated_passages(_frame(spark, [(1, copied), (2, copied), (3, other)])).collect()}
    assert got == {1: 0, 2: len(copied), 3: 0}
