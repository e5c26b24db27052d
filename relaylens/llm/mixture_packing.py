"""Packing documents into training sequences that keep the mixture of their sources.

Every source is a queue of tokens.  In each round, as long as a sequence, a queue earns
its share of the sequence and sends what it has earned in whole slices; what is left is
its deficit and counts in the next round.  All queues run dry in the last round, so the
sequences hold every token once and only the last one is padded.

What a queue has sent after any round follows from its share alone.  A task can thus
start in any round with the right deficits and place its documents by itself: nothing
passes through one task, and a source with a third of all tokens is spread like others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens.llm.tables import bounded_batches, step
from relaylens.llm.tokens import library_encoder
from relaylens.operators.sequence import running_total

#: Tokens of one slice: a queue's share of a sequence is met within one slice.
SLICE = 128


class Rounds:
    """What each queue has sent after each round, for queues with ``totals`` tokens."""

    def __init__(self, totals: np.ndarray, length: int, slice_tokens: int = SLICE):
        self.totals, self.slice = np.asarray(totals, np.int64), slice_tokens
        self.last = -(-int(self.totals.sum()) // length)
        #: Slices that a queue earns in a round.
        self.earned = self.totals / max(1, int(self.totals.sum())) * (length / slice_tokens)

    def sent(self, rounds: np.ndarray, queue=slice(None)) -> np.ndarray:
        """Tokens sent by ``queue`` until the end of ``rounds`` (which broadcasts against the queues)."""
        most = np.floor(rounds * self.earned[queue]).astype(np.int64) * self.slice
        return np.where(rounds >= self.last, self.totals[queue], np.minimum(most, self.totals[queue]))

    def of(self, token: np.ndarray, queue: int) -> np.ndarray:
        """The round in which a queue sends its given tokens."""
        rounds = np.ceil((token // self.slice + 1) / self.earned[queue]).astype(np.int64)
        rounds = np.clip(rounds, 1, self.last)
        for _ in range(2):  # rounding may be off by one
            rounds -= (rounds > 1) & (self.sent(rounds - 1, queue) > token)
            rounds += self.sent(rounds, queue) <= token
        return rounds

    def places(self, token: np.ndarray, queue: int) -> np.ndarray:
        """Places of a queue's tokens among all tokens in sending order."""
        rounds = self.of(token, queue)
        once, back = np.unique(rounds, return_inverse=True)
        before = np.zeros(len(once), np.int64)
        for at in range(0, len(once), 4096):
            some = once[at : at + 4096, None]
            start = self.sent(some - 1)
            before[at : at + 4096] = start.sum(axis=1) + (self.sent(some) - start)[:, :queue].sum(axis=1)
        return before[back] + token - self.sent(rounds - 1, queue)


def pieces(rounds: Rounds, queue: int, starts: np.ndarray, end: int, length: int) -> tuple[np.ndarray, ...]:
    """Where a stretch of a queue goes: its documents start at ``starts`` and the last ends at ``end``.

    Returns for each piece its first token in the queue, its length and its place among all tokens.
    """
    slices = np.arange(starts[0] // rounds.slice + 1, -(-end // rounds.slice)) * rounds.slice
    at = np.union1d(starts, slices)
    place = rounds.places(at, queue)
    # slices sent one after the other are one piece, unless another document begins
    joined = np.r_[False, np.diff(place) == np.diff(at)] & ~np.isin(at, starts)
    at, place = at[~joined], place[~joined]
    size = np.diff(np.r_[at, end])
    # cut again where a sequence ends
    count = (place + size - 1) // length - place // length + 1
    row = np.repeat(np.arange(len(at)), count)
    sequence = place[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    first = np.maximum(place[row], sequence * length)
    last = np.minimum((place + size)[row], (sequence + 1) * length)
    return at[row] + first - place[row], last - first, first


def pack_mixture(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = 1024, slice_tokens: int = SLICE) -> DataFrame:
    """Packs every row of ``docs`` (``doc_id, text, source``) into sequences of at most ``length`` tokens.

    A document's tokens are its text's ids (a null text has none), then ``end_id``.  A
    source with less than one token in a sequence shares a queue with others like it, in which
    their documents are mixed; a null source is a source of its own.  Returns one row per piece: ``doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id, offset`` and ``source``.
    """
    bounded_batches(docs.sparkSession)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, pack = library_encoder(tokenizer), np.array([end_id], "<u4").tobytes(), zstandard.ZstdCompressor(1).compress
        source, before = object(), 0
        for batch in batches:
            ids = [encode(t.as_py()) + end for t in batch["text"]]
            starts = []
            for name, x in zip(batch["source"].to_pylist(), ids, strict=True):
                source, before = name, before if name == source else 0
                starts.append(before)
                before += len(x) // 4
            wide = [np.frombuffer(x, "<u4") for x in ids]
            small = [pack(x.astype("<u2") if x.max() < 1 << 16 else x) for x in wide]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "source": batch["source"], "before": pa.array(starts, pa.int64()),
                "n": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids": pa.array(small, pa.binary())})

    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first()]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "source", "text")
    tokens = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        encoded, "doc_id bigint, source string, before bigint, n bigint, ids binary")
    tokens = step(tokens.withColumn("part", F.spark_partition_id()), "token-queues")

    total = tokens.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # at most `length` sources can hold a token or more of every sequence
    large = tokens.groupBy("source").agg(F.sum("n").alias("n")).where(F.col("n") * length >= total).orderBy("source").collect()
    shared = total - sum(r.n for r in large)
    rounds = Rounds(np.array([r.n for r in large] + [shared] * (shared > 0)), length, slice_tokens)
    queues = docs.sparkSession.createDataFrame([(r.source, i) for i, r in enumerate(large)], "name string, queue int")
    tokens = tokens.join(F.broadcast(queues), tokens["source"].eqNullSafe(queues["name"]), "left").drop("name")
    # a large source goes part by part, documents of small ones each by itself in the order of a hash
    tokens = tokens.withColumn("own", F.when(F.col("queue").isNull(), F.col("before")).otherwise(0))
    stretches = tokens.groupBy("part", "source", "queue", "own").agg(F.sum("n").alias("n"))
    turn = F.when(F.col("queue").isNull(), F.xxhash64("part", "source", "own")).otherwise(F.col("part"))
    placed = running_total(stretches, ["queue"], [turn, F.col("source").asc_nulls_first(), F.col("own")], F.col("n"), "first")
    placed = step(placed.select(F.col("part").alias("_part"), F.col("source").alias("_source"), F.col("own").alias("_own"), "first"), "queue-places")
    rows = tokens.join(placed, (tokens["part"] == placed["_part"]) & tokens["source"].eqNullSafe(placed["_source"]) & (tokens["own"] == placed["_own"]))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            queue, first, n = (batch[c].to_numpy() for c in ("queue", "first", "n"))
            # documents that follow each other in one queue are placed together
            cuts = np.flatnonzero(np.r_[True, (queue[1:] != queue[:-1]) | (first[1:] != first[:-1] + n[:-1])]) if len(n) else n
            for a, b in zip(cuts, np.r_[cuts[1:], len(n)], strict=True):
                at, size, place = pieces(rounds, int(queue[a]), first[a:b], int(first[b - 1] + n[b - 1]), length)
                doc = np.searchsorted(first[a:b], at, "right") - 1
                start = at - first[a:b][doc]
                crc, now = [], -1
                for d, x, y in zip(doc.tolist(), start.tolist(), (start + size).tolist(), strict=True):
                    if d != now:
                        data, now = unpack(batch["ids"][int(a) + d].as_py()), d
                        ids = np.frombuffer(data, f"<u{len(data) // int(n[a + d])}").astype("<u4")
                    crc.append(zlib.crc32(ids[x:y]))
                rows = pa.array(doc + a)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(rows), "start": start, "length": size, "ids_crc32": pa.array(crc, pa.int64()),
                    "doc_tokens": batch["n"].take(rows), "sequence_id": place // length, "offset": place % length,
                    "source": batch["source"].take(rows)})

    first = F.col("first") + F.col("before") - F.col("own")
    return rows.select("doc_id", "source", F.coalesce("queue", F.lit(len(large))).alias("queue"), first.alias("first"), "n", "ids").mapInArrow(
        sent, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, source string")
