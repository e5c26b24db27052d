"""Token encoders against the libraries, token files and packed sequences against direct encoding."""

import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from relaylens.llm.linear_bpe import SPLIT_PATTERN, default_file, load_ranks, round_trip
from relaylens.llm.mixture_packing import pack_mixture
from relaylens.llm.token_files import EliasFano, read_token_files, write_token_files
from relaylens.llm.tokens import library_encoder
from relaylens.session import run_folder

PARTS = [" ", "  ", "\n", "\t", "\xa0", "\u3000", "\x1c", "\x85", "a", "the", "ing", "'s", "'ll", "É", "ß", "日本", "12", "!", "...", "🙂", "<|endoftext|>", "\r\n", "_", ",", "e\u0301"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ["", " ", "\n", " \n ", "a ", "a  b", "x" * 3000] + ["".join(rng.choices(PARTS, k=rng.randrange(1, 14))) for _ in range(4000)]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(default_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_by_word_ids_are_the_librarys(texts, library):
    encode = library_encoder(default_file("byte_bpe_50k.json"))
    assert [t for t in texts if np.frombuffer(encode(t), "<u4").tolist() != library(t)] == []


def test_linear_bpe_merges_like_rank_order(texts):
    bpe = load_ranks(default_file("byte_bpe_50k.tiktoken"))
    want = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    assert [t for t in texts if bpe.encode(t).tolist() != want.encode_ordinary(t)] == []
    assert all(bpe.decode(bpe.encode(t)) == t.encode() for t in texts)


def test_elias_fano_gives_every_value():
    for values in (np.array([], int), np.array([0, 0, 7]), np.sort(np.random.default_rng(1).integers(0, 10**7, 3000))):
        stored = EliasFano.of(values)
        assert stored.values().tolist() == values.tolist() == [stored[i] for i in range(len(values))]
    assert len(stored.low) + len(stored.high) < len(values) * 16 / 8 + 8


def _docs(spark):
    rows = [(i * 7 % 101, " ".join(["word"] * (i * i % 900)), f"s{i % 3}" if i % 10 else "hot") for i in range(90)]
    rows += [(500, None, None), (501, "", "hot"), (None, "no id", "hot"), (None, "no id", "hot"), (502, "long text " * 9000, "hot")]
    return rows, spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, start int").repartition(3)


def test_token_files_round_trip(spark, library):
    rows, docs = _docs(spark)
    files = write_token_files(docs, default_file("byte_bpe_50k.json"), 2, run_folder(spark, "files"))
    got = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    at = 0
    for row, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = np.array([*library(text), 2], "<u4")
        assert tuple(row) == (doc_id, at, len(ids), zlib.crc32(ids))
        at += len(ids)


def test_packing_holds_every_token_once_and_keeps_the_mixture(spark, library):
    rows, docs = _docs(spark)
    got = pack_mixture(docs, default_file("byte_bpe_50k.json"), length=256, slice_tokens=32).toPandas()
    got = got.sort_values(["sequence_id", "offset"])
    place = got.sequence_id * 256 + got.offset
    assert (place.to_numpy() == np.r_[0, got.length.cumsum()[:-1]]).all() and (got.offset + got.length <= 256).all()
    ids = {d: np.array([*library(t), 0], "<u4") for d, t, _ in rows}
    assert got.length.sum() == sum(len(ids[d]) for d, *_ in rows)
    for r in got[got.doc_id.notna()].itertuples():
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length]) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
    share = got.assign(source=got.source.fillna("-")).pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    whole = share.sum() / share.sum().sum() * 256
    assert (abs(share.iloc[:-1].cumsum().sub(np.outer(np.arange(1, len(share)), whole))).to_numpy() <= 32 * share.shape[1]).all()


def test_no_rows(spark):
    empty = _docs(spark)[1].limit(0)
    file = default_file("byte_bpe_50k.json")
    assert pack_mixture(empty, file).count() == 0
    assert round_trip(empty, default_file("byte_bpe_50k.tiktoken")).count() == 0
    assert read_token_files(write_token_files(empty, file, 2, run_folder(spark, "files"))).count() == 0


def test_small_sources_are_mixed(spark):
    """Two sources with less than a token in each sequence keep their proportions within the queue they share."""
    rows = [(i, "word " * 2000, "large") for i in range(60)] + [(100 + i, "a", f"small{i % 2}") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = pack_mixture(docs, default_file("byte_bpe_50k.json"), length=64, slice_tokens=8).toPandas().sort_values(["sequence_id", "offset"])
    small = got[got.source != "large"].drop_duplicates("doc_id").source.tolist()
    assert len(small) == 120 and all(20 <= small[at : at + 60].count("small0") <= 40 for at in (0, 30, 60))
