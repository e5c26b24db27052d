"""Finding and collapsing stretches of text that repeat themselves word by word.

A run is a stretch of words with a smallest period (words that far apart are equal) that
no neighbouring word extends.  Every run ends in exactly one square, a doubled piece
whose next word differs.  The squares come from the enhanced suffix array: where the
suffixes at i and i + d share exactly d words, both lie in one interval of lcp d, in
different children.  So for each interval only the suffixes of its smaller side are looked
at, and the inverse suffix array tells whether the suffix d words on or back lies on the
other side.  Rotating a square to the left gives its run.

Texts of one Arrow batch are worked on together by numpy.  Words of different texts get
different numbers, so nothing reaches over the end of a text.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaylens.llm.tables import bounded_batches

MIN_WORDS = 24
MIN_REPEATS = 3


def _suffix_ranks(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for h = 1, 2, 4, ... the rank of each place by its next h words.

    Prefix doubling; only suffixes still tied are sorted again.  In the last ranks all differ.
    """
    n = len(codes)
    array = np.argsort(codes, kind="stable")
    new = np.r_[True, codes[array[1:]] != codes[array[:-1]]]
    rank = np.empty(n, np.int32)
    rank[array] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks = [rank]
    tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
    h = 1
    while len(tied):
        some = array[tied]
        after = np.where(some + h < n, rank[np.minimum(some + h, n - 1)].astype(np.int64) + 1, 0)
        key = rank[some].astype(np.int64) * (n + 1) + after
        order = np.argsort(key, kind="stable")
        some, key = some[order], key[order]
        array[tied] = some
        new = np.r_[True, key[1:] != key[:-1]]
        rank = rank.copy()
        rank[some] = np.maximum.accumulate(np.where(new, tied, 0))
        ranks.append(rank)
        tied = tied[~(new & np.r_[new[1:], True])]
        h *= 2
    return array, ranks


def _shared(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` share."""
    n, length = len(ranks[0]), np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + length, b + length
        inside = np.maximum(x, y) < n
        same = inside & (ranks[level][np.where(inside, x, 0)] == ranks[level][np.where(inside, y, 0)])
        length += same.astype(np.int64) << level
    return length


def _nearest(lcp: np.ndarray, step: int, stop) -> np.ndarray:
    """For each place the nearest one in direction ``step`` with ``stop(lcp there, lcp here)``; the ends always stop.

    Everything passed over is known not to stop, so a search goes on from where that of the place it met stands.
    """
    at = np.arange(len(lcp)) + step
    at[0], at[-1] = 0, len(lcp) - 1
    going = np.arange(1, len(lcp) - 1)
    while len(going):
        going = going[~stop(lcp[at[going]], lcp[going])]
        at[going] = at[at[going]]
    return at


def _squares(array: np.ndarray, ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of the squares that the next word doesn't continue."""
    n = len(array)
    lcp = np.full(n + 1, -1, np.int64)
    tied = 1 + np.flatnonzero(ranks[0][array[1:]] == ranks[0][array[:-1]])
    lcp[1:n] = 0
    lcp[tied] = _shared(ranks, array[tied - 1], array[tied])
    # of boundaries with one lcp the later takes in the earlier, so each pair of children meets once
    left, right = _nearest(lcp, -1, np.less), _nearest(lcp, 1, np.less_equal)
    inner = np.flatnonzero(lcp > 0)
    low, high, depth = left[inner], right[inner], lcp[inner]
    smaller_left = inner - low <= high - inner
    first = np.where(smaller_left, low, inner)
    size = np.where(smaller_left, inner - low, high - inner)
    other_low, other_high = np.where(smaller_left, inner, low), np.where(smaller_left, high, inner)
    place, starts, periods = ranks[-1], [], []
    total = np.cumsum(size)
    cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, 1 << 20), "left")
    for a, b in itertools.pairwise([*np.unique(cuts).tolist(), len(size)]):
        node = np.repeat(np.arange(a, b), size[a:b])
        suffix = array[np.arange(len(node)) - np.repeat(np.cumsum(size[a:b]) - size[a:b], size[a:b]) + first[node]]
        for sign in (1, -1):
            partner = suffix + sign * depth[node]
            inside = np.flatnonzero((partner >= 0) & (partner < n))
            slot, at = place[partner[inside]], node[inside]
            found = inside[(slot >= other_low[at]) & (slot < other_high[at])]
            starts.append(np.minimum(suffix[found], partner[found]))
            periods.append(depth[node[found]])
    return np.concatenate(starts or [inner]), np.concatenate(periods or [inner])


def find_runs(codes: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows of ``start, length, period`` by start, then period: the runs of at least ``min_words`` words
    and ``min_repeats`` (2 or more) periods in a sequence of word numbers."""
    # every word of a run stands in it min_repeats times, so rarer words cut the sequence
    frequent = np.bincount(codes)[codes] >= min_repeats if len(codes) else np.zeros(0, bool)
    edges = np.flatnonzero(np.diff(np.r_[False, frequent, False].astype(np.int8)))
    begin, end = edges[::2], edges[1::2]
    long = end - begin >= min_words
    begin, size = begin[long], (end - begin)[long] + 1
    if not len(begin):
        return np.zeros((0, 3), np.int64)
    place = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
    ends = np.cumsum(size) - 1
    own = np.append(codes, 0)[place]
    own[ends] = codes.max() + 1 + np.arange(len(ends))  # a word of its own between two stretches
    array, ranks = _suffix_ranks(own)
    start, period = _squares(array, ranks)
    end = start + 2 * period
    for level in range(len(ranks) - 1, -1, -1):  # rotate to the left as far as it goes
        back = start - (1 << level)
        inside = np.flatnonzero(back >= 0)
        same = inside[ranks[level][back[inside]] == ranks[level][back[inside] + period[inside]]]
        start[same] = back[same]
    kept = end - start >= np.maximum(min_words, min_repeats * period)
    start, end, period = start[kept], end[kept], period[kept]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # squares of a doubled root give the same stretch again
    smallest = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])] if len(start) else np.zeros(0, bool)
    runs = np.stack([place[start], end - start, period], axis=1)[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, one text's words never equal to another's, and where each text starts."""
    count, parts = itertools.count(), []
    for text in texts:
        words = text.split()
        parts.append(np.fromiter(map(defaultdict(count.__next__).__getitem__, words), np.int64, len(words)))
    return np.concatenate([*parts, np.zeros(0, np.int64)]), np.cumsum([0, *map(len, parts)])


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    words = text.split()
    if len(runs):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
        words = itertools.compress(words, (np.cumsum(edge)[:-1] == 0).tolist())
    return b" ".join(words)


def collapse_repetitions(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` (with a column ``text``) plus ``runs`` and ``collapsed``; every row stays.

    ``runs`` lists ``start, length, period`` in words, by start, then period.  ``collapsed``
    is the text with only the first period of each run, its words joined by one space.
    Words are separated by ASCII white space.  A null or empty text has no runs and an empty
    ``collapsed``.  Columns of ``docs`` with these two names are replaced.  A text takes about
    100 bytes of memory for each word in stretches without rare words.
    """
    bounded_batches(docs.sparkSession)
    docs = docs.drop("runs", "collapsed")
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            codes, offsets = _numbered(texts)
            runs = find_runs(codes, min_words, min_repeats)
            cuts = np.searchsorted(runs[:, 0], offsets)
            runs[:, 0] -= np.repeat(offsets[:-1], np.diff(cuts))
            collapsed = [_collapsed(t, runs[a:b]) for t, a, b in zip(texts, cuts[:-1], cuts[1:], strict=True)]
            fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(kind.value_type))
            lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), fields, type=kind)
            columns = [*batch.columns, lists, pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "runs", "collapsed"])

    one = T.StructType([T.StructField(f.name, T.LongType()) for f in kind.value_type])
    schema = T.StructType([*docs.schema.fields, T.StructField("runs", T.ArrayType(one)), T.StructField("collapsed", T.StringType())])
    return docs.mapInArrow(of, schema)


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): its number of runs, the run with most repeats and checksums.

    Of runs with equally many repeats the first counts, then the shorter period.  Without runs
    ``start, length, period`` and ``exponent_milli`` (thousandths of a repeat) are null.
    ``runs_sha256`` covers a line ``start,length,period`` for each run.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    most = F.reduce("runs", F.get("runs", 0), lambda best, r: F.when(more(r, best), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_repetitions(docs.select("doc_id", "text")).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
