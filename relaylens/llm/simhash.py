"""Near duplicates by SimHash, compared in bit-sliced form.

A document's 64-bit fingerprint has a bit set when more than half of its shingle
hashes have it.  Fingerprints that differ in at most ``radius`` bits are linked, and
documents are grouped by the links.

Of ``radius + 2`` bands of bits two at least are equal in every linked pair, so pairs
are sought only among fingerprints that agree in two bands; no link is lost.  There
the fingerprints are stored as bit planes: one machine word holds one bit of 64
fingerprints, a few bitwise operations on carry-save counters add up 64 distances at
once, and a block of words is abandoned once all of its distances exceed the radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens.llm.components import connected_components
from relaylens.llm.tables import bounded_batches, step

#: Fingerprints of one comparison group; larger ones are compared tile by tile.
TILE = 4096
_ONE_BY_ONE = 64


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """SimHash of a text: A-Z lower-cased, words parted by ASCII white space, repeats counted."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    counts, n = np.zeros(64, np.int64), len(words) - k + 1
    for at in range(0, n, 1 << 16):
        to = min(n, at + (1 << 16))
        hashes = [digest(joined[a:b], 42) for a, b in zip(starts[at:to].tolist(), ends[at + k - 1 : to + k - 1].tolist(), strict=True)]
        rows = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id, bits`` for each row of ``docs`` (``doc_id, text``); bits is the fingerprint as a signed long."""
    bounded_batches(docs.sparkSession)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), words_per_shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(of, "doc_id bigint, bits bigint")


def _shifted(planes: np.ndarray, words: np.ndarray, lag: int) -> np.ndarray:
    """The planes' given words, each lane holding the bit of the row ``lag`` places later."""
    at, bit = words + (lag >> 6), np.uint64(lag & 63)
    low = planes[:, at] >> bit
    return low | planes[:, at + 1] << (np.uint64(64) - bit) if bit else low


def _within(planes: np.ndarray, lanes: np.ndarray, lag: int, radius: int) -> np.ndarray:
    """Rows i (of the lanes set) whose fingerprint differs from row i + lag in at most ``radius`` bits."""
    words = np.flatnonzero(lanes)
    live = lanes[words]
    digits = max(1, radius.bit_length())
    # the counters start so that they overflow at radius + 1
    start = (1 << digits) - 1 - radius
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    sums = [np.full(len(words), full if start >> d & 1 else 0, np.uint64) for d in range(digits)]
    for at in range(0, 64, 8):
        some = planes[at : at + 8]
        for carry in some[:, words] ^ _shifted(some, words, lag):
            for d in range(digits):
                sums[d], carry = sums[d] ^ carry, sums[d] & carry
            live = live & ~carry
        keep = live != 0
        if not keep.all():
            words, live, sums = words[keep], live[keep], [s[keep] for s in sums]
        if not len(words):
            return words
    bits = np.unpackbits(live.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, lane = np.nonzero(bits)
    return words[word] * 64 + lane


def linked_rows(bits: np.ndarray, group: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row that links of at most ``radius`` bits within its group lead to.

    Rows of a group stand together.
    """
    n = len(bits)
    label = np.arange(n)
    size = -(-n // 64)
    padded = np.zeros((size * 64, 8), np.uint8)
    padded[:n] = bits.astype("<u8").view(np.uint8).reshape(-1, 8)
    columns = np.unpackbits(padded, axis=1, bitorder="little").T
    most = int(np.diff(np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])).max()) if n else 0
    planes = np.zeros((64, size + (most >> 6) + 2), np.uint64)
    planes[:, :size] = np.packbits(np.ascontiguousarray(columns), axis=1, bitorder="little").view("<u8")
    for lag in range(1, most):
        lanes = np.zeros(size * 64, bool)
        lanes[: n - lag] = group[lag:] == group[:-lag]
        first = _within(planes, np.packbits(lanes, bitorder="little").view("<u8"), lag, radius)
        while len(first):
            a, b = label[first], label[first + lag]
            first = first[a != b]
            if len(first):
                a, b = label[first], label[first + lag]
                to = np.arange(n)
                np.minimum.at(to, np.maximum(a, b), np.minimum(a, b))
                while (to != to[to]).any():
                    to = to[to]
                label = to[label]
    return label


def _links(radius: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 4), np.int64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rows = np.stack([batch[c].to_numpy() for c in ("key", "a", "b", "bits")], axis=1)
                rest = np.concatenate([rest, rows])
            if not len(rest):
                continue
            new = np.r_[True, (rest[1:, :3] != rest[:-1, :3]).any(axis=1)]
            # a group may go on in the next batch
            cut = len(rest) if batch is None else int(np.flatnonzero(new)[-1])
            rows, rest, group = rest[:cut], rest[cut:], np.cumsum(new)[:cut]
            if not cut:
                continue
            sizes = np.bincount(group)[group]
            large = np.unique(group[sizes > _ONE_BY_ONE])
            for some in [(sizes > 1) & (sizes <= _ONE_BY_ONE), *(group == g for g in large)]:
                bits = rows[some, 3]
                root = linked_rows(bits.view(np.uint64), group[some], radius)
                moved = root != np.arange(len(root))
                yield pa.RecordBatch.from_arrays([pa.array(bits[moved]), pa.array(bits[root[moved]])], ["x", "y"])

    return of


def fingerprint_links(distinct: DataFrame, radius: int = 3, tile: int = TILE) -> DataFrame:
    """Links ``x, y`` that join exactly the fingerprints (``bits``, distinct) within reach of each other.

    A group of near copies gives one link for each fingerprint, not all of its pairs.
    """
    bands = radius + 2
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in itertools.pairwise(edges)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = [F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(signed(masks[a] | masks[b]))))
            for i, (a, b) in enumerate(itertools.combinations(range(bands), 2))]
    rows = distinct.select("bits", F.explode(F.array(*keys)).alias("key"))
    # singletons have nobody to be compared with; large groups are cut into tiles, each pair of tiles once
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    cuts = F.ceil(F.col("n") / tile).cast("int")
    own = F.pmod(F.xxhash64("bits"), cuts).cast("int")
    tiles = (
        rows.join(sizes, "key").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), cuts - 1)))
        .select("key", F.least("own", "other").cast("bigint").alias("a"), F.greatest("own", "other").cast("bigint").alias("b"), "bits")
    )
    grouped = tiles.repartition("key", "a", "b").sortWithinPartitions("key", "a", "b")
    return grouped.mapInArrow(_links(radius), "x bigint, y bigint").distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, radius: int = 3) -> DataFrame:
    """Groups of near-duplicate documents, one row per row of ``docs`` (``doc_id, text``).

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest
    doc_id reachable over links.  Null and blank texts have fingerprint zero and are
    linked like any other; null ids never name a group that has another id.
    """
    bounded_batches(docs.sparkSession)
    marked = step(fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = step(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, radius))
    placed = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    firsts = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = step(placed.join(firsts, "root").select("bits", "component_id"), "fingerprint-groups")
    return marked.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, words_per_shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of ``docs`` for every group: of the rows with its smallest doc_id, or of those without id if it has no other.

    Rows are told apart by numbers of their own, so repeated and null ids never join groups.
    """
    numbered = step(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"), words_per_shingle, radius)
    rows = numbered.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    named = rows.groupBy("component_id").agg(first["_row"].alias("_row")).select("_row")
    return numbered.join(named, "_row", "left_semi").select(*docs.columns)
