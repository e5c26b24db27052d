"""Token ids in binary files, with document boundaries in Elias-Fano form.

A file holds the ids of consecutive documents one after the other, 16 bits each where
the vocabulary allows it.  Where each document ends is a rising sequence: its low bits
are stored as they are, the high bits as distances in unary, about two bits more than
the logarithm of the mean length for each document.  Sampled places of the set bits
answer "where does document i start" without a table of 64-bit offsets.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.llm.tables import bounded_batches, step
from relaylens.llm.tokens import library_encoder
from relaylens.operators.sequence import running_total

_MAGIC = b"TOKENS01"
_SAMPLE = 64
#: Ids after which a task starts another file.
FILE_IDS = 8 << 20


class EliasFano:
    """A rising sequence of non-negative integers in near-minimal space."""

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray, size: int):
        self.low_bits, self.low, self.high, self.size = low_bits, low, high, size
        ones = np.flatnonzero(np.unpackbits(high, bitorder="little"))
        self._places = ones[::_SAMPLE].astype(np.uint32)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(bits) & 1).astype(np.uint8)
        places = (values >> bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        return cls(bits, np.packbits(low, bitorder="little"), np.packbits(high, bitorder="little"), n)

    def __getitem__(self, i: int) -> int:
        """Value i: the place of set bit i less i, beside the low bits of i."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        at = int(self._places[i // _SAMPLE])
        left, byte = i % _SAMPLE, at // 8
        bits = int(self.high[byte]) >> at % 8 << at % 8
        while (n := bits.bit_count()) <= left:
            left, byte = left - n, byte + 1
            bits = int(self.high[byte])
        for _ in range(left):
            bits &= bits - 1
        place = 8 * byte + (bits & -bits).bit_length() - 1
        first = i * self.low_bits
        some = int.from_bytes(self.low[first // 8 : (first + self.low_bits) // 8 + 1].tobytes(), "little")
        return (place - i) << self.low_bits | some >> first % 8 & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """The whole sequence."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.size]
        low = np.unpackbits(self.low, bitorder="little")[: self.size * self.low_bits].reshape(self.size, self.low_bits)
        return places - np.arange(self.size) << self.low_bits | low.astype(np.int64) @ (1 << np.arange(self.low_bits))


class TokenFile:
    """One file's contents; ``file[i]`` is document i's ids."""

    def __init__(self, data: bytes):
        if data[:8] != _MAGIC:
            raise ValueError("not a token file")
        n, width, low_bits, low, high = np.frombuffer(data, "<i8", 5, 8).tolist()
        cuts = np.cumsum([48, 8 * n, n, low, high])
        ids, null, low, high = (np.frombuffer(data[a:b], k) for a, b, k in zip(cuts, cuts[1:], ("<i8", "u1", "u1", "u1")))
        self.doc_ids = pa.array(ids, mask=null.astype(bool))
        self.ends = EliasFano(low_bits, low, high, n)
        self.ids = np.frombuffer(data, f"<u{width}", offset=int(cuts[-1]))

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]

    @staticmethod
    def pack(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
        ends = EliasFano.of(np.cumsum(lengths))
        head = np.array([len(doc_ids), ids.itemsize, ends.low_bits, len(ends.low), len(ends.high)], "<i8")
        known = np.array([d or 0 for d in doc_ids], "<i8")
        null = np.array([d is None for d in doc_ids], "u1")
        return b"".join(x.tobytes() for x in (np.frombuffer(_MAGIC, "u1"), head, known, null, ends.low, ends.high, ids))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str, id_bytes: int = 2) -> DataFrame:
    """Writes each row's ids of ``docs`` (``doc_id, text``), then ``end_id``, in ascending doc_id order.

    ``folder`` must be reachable from every executor.  Returns one row per file:
    ``part, file, path, n_docs, n_tokens``; files that a lost task left are not among them.
    A null text has no ids but ``end_id``; rows without id come first.
    """
    spark = docs.sparkSession
    bounded_batches(spark)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = library_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        files, doc_ids, lengths, parts = 0, [], [], []

        def flush() -> pa.RecordBatch:
            nonlocal files, doc_ids, lengths, parts
            files_system, root = _open(folder)
            files_system.create_dir(root)
            name = f"{uuid.uuid4().hex}.tokens"
            with files_system.open_output_stream(f"{root}/{name}") as out:
                out.write(TokenFile.pack(doc_ids, lengths, np.concatenate(parts)))
            row = {"file": [files], "path": [f"{folder}/{name}"], "n_docs": [len(lengths)], "n_tokens": [sum(lengths)]}
            files, doc_ids, lengths, parts = files + 1, [], [], []
            return pa.RecordBatch.from_pydict(row)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.frombuffer(encode(text.as_py()) + end, "<u4")
                if id_bytes == 2 and ids.max() > 0xFFFF:
                    raise ValueError("the vocabulary needs id_bytes=4")
                doc_ids.append(doc_id)
                lengths.append(len(ids))
                parts.append(ids.astype(f"<u{id_bytes}"))
                held += len(ids)
                if held >= FILE_IDS:
                    yield flush()
                    held = 0
        if lengths:
            yield flush()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    files = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    written = files.mapInArrow(of, "file bigint, path string, n_docs bigint, n_tokens bigint")
    return step(written.select(F.spark_partition_id().alias("part"), "*"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files that ``write_token_files`` lists:
    ``doc_id, start`` (ids of all documents before it), ``n_tokens, ids_crc32`` (ids as little-endian 32-bit integers)."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                system, name = _open(path)
                with system.open_input_stream(name) as stream:
                    file = TokenFile(stream.read())
                ends = file.ends.values()
                starts = np.r_[0, ends[:-1]]
                crc = [zlib.crc32(file.ids[a:b].astype("<u4")) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": file.doc_ids, "start": starts + start, "n_tokens": ends - starts, "ids_crc32": pa.array(crc, pa.int64())})

    placed = running_total(files, [], [F.col("part"), F.col("file")], F.col("n_tokens"), "start").select("path", "start")
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "path").mapInArrow(of, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
