"""Removing passages that an earlier document already holds, by sorting suffixes.

A byte goes when it lies in a string of ``match`` bytes that also starts in a document
with a smaller id.  Sorting the suffixes of every position would multiply the corpus,
so one suffix stands for a run of neighbouring positions:

* Every window of ``match`` bytes has an anchor, the place in it whose following
  ``GRAM`` bytes hash lowest.  Equal windows have the same anchor.  Neighbouring windows
  with one anchor form a segment.
* Only segments whose anchor's bytes stand in several documents can repeat.  To find them,
  half of each hash is shuffled with the number of the document's home, a group of documents;
  the home gets back which hashes are shared.  This decides nothing but what is sorted next.
* Shared segments are dealt to buckets by their anchor's bytes.  Each bucket is sorted by
  multikey quicksort (eight bytes at a time); in a run of equal suffixes all but the first
  document's are repeats.  Where an anchor also occurs in differing segments, the windows
  of the first document's segment are sorted in the same way, each by itself.

An anchor in ``HOT`` documents or more sends its windows one by one, dealt by all their bytes,
so a phrase that all documents hold in surroundings of their own fills no bucket.  Equal
segments of one batch are merged before they are dealt, so a passage in a third of all
documents puts one segment per batch in its bucket.

Larger corpora send their texts home, and sort their segments, in ``PASSES`` passes, and the
disk holds the shuffled rows of one pass only.  No text is shuffled twice for this.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaylens.llm.tables import bounded_batches, forget, step

MATCH_BYTES = 50
GRAM = 24
#: Text bytes whose anchors or segments meet in one bucket, on average.
BUCKET_BYTES = 16 << 20
#: Partitions of a shuffle are limited in number; beyond it each holds several buckets, one after the other.
RANGES = 1 << 14
#: Documents that make an anchor too frequent for one bucket.
HOT = 1 << 10
#: Passes over a corpus, each with a part of the texts and segments; texts of less than ``ONE_PASS_BYTES`` need one.
PASSES = 4
ONE_PASS_BYTES = 32 << 20
_CHUNK = 1 << 20
#: Segments or windows sorted at a time.
_SORTED = 1 << 18
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
_FIRST = np.iinfo(np.int64).min


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one integer."""
    out = np.empty(max(0, len(data) - 7), np.uint64)
    for k in range(min(8, len(out))):
        part = data[k : k + (len(data) - k) // 8 * 8].view("<u8")
        out[k::8] = part[: len(out[k::8])]
    return out


def _scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(29)) * _MIX[1]
    return h ^ h >> np.uint64(32)


def segments(data: np.ndarray, ends: np.ndarray, match: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor, as ``first window, last window, anchor, hash of the anchor's bytes``.

    ``data`` holds texts one after the other, ``ends`` where each ends.
    """
    span = match - GRAM + 1
    ends = ends[ends > 0]
    for at in range(0, len(data) - match + 1, _CHUNK):
        part = data[at : at + _CHUNK + match - 1]
        n = len(part) - match + 1
        w = _words(part)
        grams = _scramble(w[: len(part) - GRAM + 1] * _MIX[0] + _scramble(w[8 : len(part) - GRAM + 9]) + w[16 : len(part) - GRAM + 17] * _MIX[2])
        # the lowest hash of each window; the place in the low half breaks ties towards the left
        low = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < span:
            low = np.minimum(low[: width - span], low[span - width :])
        anchor = (low[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = np.zeros(n + match, np.int32)  # windows that run over a text's end drop out
        here = ends[(ends > at) & (ends < at + n + match - 1)] - at
        np.add.at(inside, np.maximum(here - match + 1, 0), 1)
        np.add.at(inside, np.minimum(here, n), -1)
        anchor[np.cumsum(inside[:n]) > 0] = -1
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        last = np.r_[first[1:], n] - 1
        real = anchor[first] >= 0
        first, last = first[real], last[real]
        yield first + at, last + at, anchor[first] + at, grams[anchor[first]]


def sorted_runs(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows (big-endian words) and, in that order, the number of the run of equal rows.

    Multikey quicksort: rows are sorted by one word, then only those still tied by the next.
    """
    order = np.argsort(rows[:, 0])
    run = np.cumsum(np.r_[False, rows[order[1:], 0] != rows[order[:-1], 0]]) if len(rows) else order
    for d in range(1, rows.shape[1]):
        tied = np.flatnonzero(np.bincount(run)[run] > 1) if len(run) else run
        if not len(tied):
            break
        some = order[tied]
        again = np.lexsort((rows[some, d], run[tied]))
        order[tied] = some[again]
        differs = np.zeros(len(rows), bool)
        differs[1:] = run[1:] != run[:-1]
        word = rows[order[tied], d]
        differs[tied[1:]] |= word[1:] != word[:-1]
        run = np.cumsum(differs)
    return order, run


def _repeats(run: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For rows in run order: whether a smaller document has the same row."""
    starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
    return docs > np.minimum.reduceat(docs, starts)[run]


def _by_key(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """One row for each key with its values (64-bit) in one binary."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    offsets = pa.py_buffer(np.r_[cuts * 8, len(keys) * 8].astype(np.int32).tobytes())
    binary = pa.Array.from_buffers(pa.binary(), len(cuts), [None, offsets, pa.py_buffer(values.tobytes())])
    return pa.RecordBatch.from_pydict({"key": pa.array(keys[cuts].view(np.int64)), "spans": binary})


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of an Arrow text column one after the other, and the places where each text starts and the last ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _groups(batches: Iterator[pa.RecordBatch], by: str = "bucket") -> Iterator[list[pa.RecordBatch]]:
    """Rows that share a bucket (or another number ``by``); they stand together and may reach over batches."""
    held, bucket = [], None
    for batch in batches:
        ids = batch[by].to_numpy()
        cuts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else ids
        for a, b in zip(cuts, np.r_[cuts[1:], len(ids)], strict=True):
            if ids[a] != bucket and held:
                yield held
                held = []
            bucket = ids[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield held


def _joined(rows: list[pa.RecordBatch], name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_py() for r in rows for v in r[name]), kind)


def _dealt(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, each column's values in one binary."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][: len(bucket)])
    pieces = {k: [x.tobytes() for x in np.split(v[order], cuts[1:])[: len(cuts)]] for k, v in columns.items()}
    return pa.RecordBatch.from_pydict(
        {"bucket": pa.array(bucket[cuts].astype(np.int32))} | {k: pa.array(v, pa.binary()) for k, v in pieces.items()})


def _homed(key: np.ndarray, span: np.ndarray, homes: int) -> pa.RecordBatch:
    """Spans on the way back to their documents: one row for all that go to the same home."""
    key, span = key.view(np.uint64), span.astype(np.uint64)
    rows = _dealt(key % np.uint64(homes), keys=key, spans=span)
    return rows.rename_columns(["home", "keys", "spans"])


def _at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document with all its spans."""
    for rows in _groups(batches, "home"):
        yield _by_key(_joined(rows, "keys", np.uint64), _joined(rows, "spans", np.uint64))


def _together(rows: DataFrame, number: str, of: int, *order: Column) -> DataFrame:
    """Rows with one ``number`` (below ``of``) in one partition, one after the other."""
    partitions = min(of, RANGES)
    return rows.repartitionById(partitions, F.col(number) % partitions).sortWithinPartitions(number, *order)


def _by_document(rows: DataFrame, homes: int) -> DataFrame:
    return _together(rows.select("home", "keys", "spans"), "home", homes).mapInArrow(_at_home, "key bigint, spans binary")


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where rows begin that differ from the row before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _tags(gram: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of an anchor's hash, and 32 bits that tell it from others there."""
    h = _scramble(gram * _MIX[2])
    return (h % np.uint64(buckets)).astype(np.int64), (h >> np.uint64(32)).astype(np.uint32)


def _held(gram: np.ndarray, doc: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, ...]:
    """``anchor's hash, home, number of documents``, each pair of the first two once."""
    order = np.argsort(gram)
    gram = gram[order]
    starts = _starts(gram)
    number = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(gram)]))
    by_home = np.argsort(home, kind="stable")
    place = np.empty_like(by_home)
    place[by_home] = np.arange(len(home))
    held = np.sort(number << 32 | place[doc[order]])
    held = held[_starts(held)]
    number, home = held >> 32, home[by_home[held & 0xFFFFFFFF]]
    pairs = _starts(number, home)
    return gram[starts[number[pairs]]], home[pairs], np.diff(np.r_[pairs, len(held)])


def _segments_of(texts: pa.Array, match: int) -> tuple[np.ndarray, ...]:
    """Bytes and offsets of the texts, and their segments with the text that each lies in."""
    data, offsets = _buffers(texts)
    none = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    first, last, anchor, gram = (np.concatenate(x) for x in zip(none, *segments(data, offsets[1:], match), strict=True))
    return data, offsets, first, last, anchor, gram, np.searchsorted(offsets, first, "right") - 1


def _anchors(buckets: int, match: int):
    """Which anchors each home holds, dealt to buckets by the anchor's bytes."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *_, gram, doc = _segments_of(batch["text"], match)
            gram, home, docs = _held(gram, doc, batch["home"].to_numpy().astype(np.int64))
            bucket, tag = _tags(gram, buckets)
            # home by home, so that their numbers compress well
            order = np.argsort(bucket << 32 | home)
            yield _dealt(bucket[order], tags=tag[order], homes=home[order].astype(np.uint32), docs=np.minimum(docs[order], 0xFFFF).astype(np.uint16))

    return of


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tells each home which of its anchors stand in several documents, and which in very many."""
    for rows in _groups(batches):
        tag, home, docs = _joined(rows, "tags", np.uint32), _joined(rows, "homes", np.uint32), _joined(rows, "docs", np.uint16)
        order = np.argsort(tag)
        tag, home = tag[order], home[order]
        starts = _starts(tag)
        total = np.repeat(np.add.reduceat(docs[order].astype(np.int64), starts), np.diff(np.r_[starts, len(tag)]))
        some = total > 1
        pairs, at = np.unique(home[some].astype(np.int64) << 32 | tag[some], return_index=True)
        found = _dealt(pairs >> 32, tags=pairs.astype(np.uint32), hot=(total[some][at] >= HOT).astype(np.uint8))
        yield found.rename_columns(["home", "tags", "hot"]).append_column("bucket", pa.array([rows[0]["bucket"][0].as_py()] * len(found), pa.int32()))


_ROW = {"home": pa.int32(), "keys": pa.binary(), "spans": pa.binary(), "bucket": pa.int32(), "rows": pa.binary(), "docs": pa.binary()}
_ROW_DDL = "home int, keys binary, spans binary, bucket int, rows binary, docs binary"


def _covered(found: list[tuple[np.ndarray, ...]], homes: int) -> pa.RecordBatch:
    """Repeats (``key, start, size``) on the way back to their documents; those that touch become one."""
    key, start, size = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((start, key))
    key, start, end = key[order], start[order], (start + size)[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (start[1:] > end[:-1])
    new = np.flatnonzero(new)
    end = np.maximum.reduceat(end, new) if len(new) else end
    return _homed(key[new], start[new] << 32 | end - start[new], homes)


def _all_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
    have = dict(zip(batch.schema.names, batch.columns, strict=True))
    return pa.RecordBatch.from_pydict({k: have.get(k, pa.nulls(len(batch), t)) for k, t in _ROW.items()})


def _clip(rows: np.ndarray, lead: np.ndarray, more: np.ndarray, match: int) -> np.ndarray:
    """Blanks the bytes outside a segment with ``lead`` bytes before its anchor and ``more`` windows after its first.

    A row holds the bytes from the anchor on, then those before it, then ``lead`` and ``more``.
    """
    around = match - GRAM
    rows[:, :match] *= np.arange(match) < (match - lead + more)[:, None]
    rows[:, match : match + around] *= np.arange(around) >= (around - lead)[:, None]
    rows[:, -2], rows[:, -1] = lead, more
    return rows


def _big_endian(rows: np.ndarray) -> np.ndarray:
    return rows.view(">u8").astype(np.uint64)


def _windows(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For segments with so many windows: each window's segment and its number there."""
    return np.repeat(np.arange(len(count)), count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


def _parts_of(count: np.ndarray, starts: np.ndarray) -> Iterator[slice]:
    """Cuts rows that make ``count`` others into parts of about ``_SORTED``, at some of the ``starts``."""
    before = (np.cumsum(count) - count)[starts] // _SORTED
    cuts = starts[_starts(before)].tolist()
    return (slice(a, b) for a, b in itertools.pairwise([*cuts, len(count)]))


def _shared_segments(buckets: int, match: int):
    """Segments with a shared anchor, dealt to buckets; repeats found on the way go along.

    Each home's shared anchors come before its texts.
    """
    around = match - GRAM
    width = -(-(match + around + 2) // 8) * 8

    def dealt(texts: pa.RecordBatch, known: np.ndarray, hot: np.ndarray) -> Iterator[pa.RecordBatch]:
        data, offsets, first, last, anchor, gram, doc = _segments_of(texts["text"], match)
        bucket, tag = _tags(gram, buckets)
        tag = bucket << 32 | tag
        at = np.minimum(np.searchsorted(known, tag), len(known) - 1)
        some = known[at] == tag
        first, last, anchor, doc, bucket, single = first[some], last[some], anchor[some], doc[some], bucket[some], hot[at[some]] > 0
        doc_id, key = texts["doc_id"].to_numpy(), texts["key"].to_numpy()
        places = np.lib.stride_tricks.sliding_window_view(np.r_[np.zeros(around, np.uint8), data, np.zeros(match, np.uint8)], match + around)
        count, gone = np.where(single, last - first + 1, 1), []
        for part in _parts_of(count, np.arange(len(count))):
            segment, step_in = _windows(count[part])
            segment += part.start
            start = first[segment] + step_in
            more = np.where(single[segment], 0, last[segment] - first[segment])
            rows = np.zeros((len(segment), width), np.uint8)
            rows[:, :match], rows[:, match : match + around] = places[anchor[segment], around:], places[anchor[segment], :around]
            words = _big_endian(_clip(rows, anchor[segment] - start, more, match))
            content = functools.reduce(lambda h, w: _scramble(h * _MIX[0] + w), words.T)
            to = np.where(single[segment], (content % np.uint64(buckets)).astype(np.int64), bucket[segment])
            d = doc[segment]
            order, run = sorted_runs(words)
            repeats = _repeats(run, doc_id[d][order])
            start, size = start - offsets[d], more + match
            again, own = order[repeats], np.sort(order[~repeats])
            gone.append((key[d[again]], start[again], size[again]))
            yield _all_columns(_dealt(to[own], rows=rows[own], docs=doc_id[d[own]], keys=key[d[own]], spans=(start << 32 | size)[own]))
        if gone:
            yield _all_columns(_covered(gone, buckets))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, known, hot = None, [], []
        for rows in (r for batch in batches for r in _by_home(batch)):
            if rows["home"][0].as_py() != home:
                home, known, hot = rows["home"][0].as_py(), [], []
            shared, texts = rows.filter(pc.is_null(rows["text"])), rows.filter(pc.is_valid(rows["text"]))
            for b, t, h in zip(shared["bucket"].to_pylist(), shared["tags"].to_pylist(), shared["hot"].to_pylist(), strict=True):
                known.append(b << 32 | np.frombuffer(t, np.uint32).astype(np.int64))
                hot.append(np.frombuffer(h, np.uint8))
            if len(texts) and known:
                tags = np.concatenate(known)
                order = np.argsort(tags)
                known, hot = [tags[order]], [np.concatenate(hot)[order]]
                yield from dealt(texts, known[0], hot[0])

    return of


def _by_home(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    cuts = _starts(batch["home"].to_numpy()).tolist()
    return (batch.slice(a, b - a) for a, b in itertools.pairwise([*cuts, len(batch)]))


def _sorted_buckets(homes: int, match: int):
    """Repeats among each bucket's segments, and among the windows of differing segments with one anchor."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _groups(batches):
            doc, key, span = (_joined(batch, c, np.int64) for c in ("docs", "keys", "spans"))
            rows, start = _joined(batch, "rows", np.uint8).reshape(len(doc), -1), span >> 32
            words = _big_endian(rows)
            order, run = sorted_runs(words)
            repeats = _repeats(run, doc[order])
            again, own, run = order[repeats], order[~repeats], run[~repeats]
            gone = [(key[again], start[again], (span & 0xFFFFFFFF)[again])]
            # of one anchor's segments only several contents in several documents have more to compare
            starts = _starts(*words[own, : GRAM // 8].T)
            sizes = np.diff(np.r_[starts, len(own)])
            most = lambda x: np.maximum.reduceat(x, starts)
            mixed = (most(run) != run[starts]) & (most(doc[own]) != np.minimum.reduceat(doc[own], starts)) & (most(rows[own, -1]) > 0)
            own = own[np.repeat(mixed, sizes)]
            count = rows[own, -1].astype(np.int64) + 1
            for part in _parts_of(count, np.cumsum(sizes[mixed]) - sizes[mixed]):
                segment, step_in = _windows(count[part])
                segment = own[part][segment]
                windows = _clip(rows[segment], rows[segment, -2] - step_in, np.zeros_like(step_in), match)
                # what surrounds the anchor first, as the anchors are known to be equal
                order, run = sorted_runs(_big_endian(windows)[:, ::-1])
                again = order[_repeats(run, doc[segment[order]])]
                gone.append((key[segment[again]], start[segment[again]] + step_in[again], np.full(len(again), match)))
            yield _covered(gone, homes)

    return of


def _union(spans: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs that the spans (start, size) cover."""
    span = np.sort(np.frombuffer(spans or b"", np.uint64)).astype(np.int64)
    if not len(span):
        return span, span
    start, end = span >> 32, np.maximum.accumulate((span >> 32) + (span & 0xFFFFFFFF))
    new = np.r_[True, start[1:] > end[:-1]]
    return start[new], end[np.r_[new[1:], True]]


def _cut(text: str | None, spans: bytes | None) -> tuple[bytes, int, int]:
    data = (text or "").encode()
    starts, ends = _union(spans)
    kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)], strict=True))
    return kept, len(data), len(starts)


def _key() -> Column:
    # rows with one id and one text share their fate, so they may share a key
    return F.xxhash64("doc_id", "text")


def repeated_spans(docs: DataFrame, match: int = MATCH_BYTES) -> DataFrame:
    """``key, spans``: for documents of ``docs`` (``doc_id, text``) with bytes to remove, by ``_key()``,
    a binary of 64-bit ``start << 32 | size``; spans may overlap."""
    if not 2 * GRAM <= match <= 200:
        raise ValueError(f"match must lie between {2 * GRAM} and 200 bytes")
    spark = docs.sparkSession
    bounded_batches(spark)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_FIRST)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), _key().alias("key"))
    n_bytes = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // BUCKET_BYTES))
    parts = PASSES if n_bytes >= ONE_PASS_BYTES else 1
    docs = docs.withColumn("home", F.pmod("key", F.lit(buckets)).cast("int"))

    anchors = docs.select("home", "text").mapInArrow(_anchors(buckets, match), "bucket int, tags binary, homes binary, docs binary")
    shared = step(_together(anchors, "bucket", buckets).mapInArrow(_shared, "home int, tags binary, hot binary, bucket int"), "shared-anchors")
    both = shared.unionByName(docs, allowMissingColumns=True)
    at_home = lambda part: _together(both.where(F.col("home") % parts == part), "home", buckets, F.col("text").isNotNull())
    found = [step(at_home(part).mapInArrow(_shared_segments(buckets, match), _ROW_DDL), "repeated-anchors") for part in range(parts)]
    forget(shared)
    segments_ = functools.reduce(DataFrame.union, found)
    in_buckets = lambda part: _together(segments_.where(F.col("bucket") % parts == part), "bucket", buckets)
    passes = [step(in_buckets(part).mapInArrow(_sorted_buckets(buckets, match), "home int, keys binary, spans binary"), "spans-of-part") for part in range(parts)]
    repeats = segments_.where("home is not null").select("home", "keys", "spans")
    spans = step(_by_document(functools.reduce(DataFrame.union, passes, repeats), buckets), "repeated-spans")
    for finished in found + passes:
        forget(finished)
    return spans


def _with_spans(docs: DataFrame, match: int) -> DataFrame:
    found = repeated_spans(docs, match)
    keyed = docs.withColumn("_key", _key())
    return keyed.join(found.select(F.col("key").alias("_key"), F.col("spans").alias("_spans")), "_key", "left")


def repeated_passages(docs: DataFrame, match: int = MATCH_BYTES) -> DataFrame:
    """What removing repeated passages leaves, one row per row of ``docs`` (``doc_id, text``).

    Texts are UTF-8 bytes, null counting as empty.  A row without id comes before all
    others; rows with equal ids take nothing from each other.  Returns ``doc_id,
    n_bytes, n_removed, n_spans`` (maximal removed runs) and ``kept_sha256``.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [_cut(t.as_py(), s.as_py()) for t, s in zip(batch["text"], batch["_spans"], strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_bytes": [n for _, n, _ in cut], "n_removed": [n - len(k) for k, n, _ in cut],
                "n_spans": [s for *_, s in cut], "kept_sha256": [hashlib.sha256(k).hexdigest() for k, *_ in cut]})

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return _with_spans(docs, match).select("doc_id", "text", "_spans").mapInArrow(
        of, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def without_repeated_passages(docs: DataFrame, match: int = MATCH_BYTES) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; every row and column stays.

    A cut through a character drops the rest of that character.  A null text stays null.
    """
    @F.udf("string", useArrow=True)
    def kept(text, spans):
        return text if not spans else _cut(text, spans)[0].decode("utf-8", "ignore")

    return _with_spans(docs, match).withColumn("text", kept("text", "_spans")).select(*docs.columns)
