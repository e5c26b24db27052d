"""Judging addresses by rules and, where no rule fits, by two character language models.

One variable-order Markov model learns from the addresses that the rules allow, another
from those they block.  An address is judged by the difference of its log-likelihoods
under the two, divided by its length, against the threshold that parts the addresses
the rules decide with the fewest errors.  The models are tables of every sequence in the
addresses with its exact counts, so they grow with the input and are joined, never collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relaylens.llm.block_naming import ascii_lower
from relaylens.llm.tables import bounded_batches, step

#: Characters that a prediction looks back on, at most.
ORDER = 5
_BINS = 2000
_UNIT = float(1 << 32)


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty where it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return ascii_lower(host), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def _sequences(rows: DataFrame) -> DataFrame:
    """``row, allowed, seq`` for each byte of the texts of ``rows`` (``row, allowed, text``) and for their ends.

    ``seq`` holds the byte in its lowest eight bits and the ``ORDER`` bytes before it above, the nearest lowest.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() + b"\n" for t in batch["text"].to_pylist()]
            data = np.frombuffer(b"".join(b"\0" * ORDER + t for t in texts), np.uint8)
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            text = np.repeat(np.arange(len(texts)), sizes)
            real = np.arange(len(text)) + ORDER * (text + 1)
            seq = np.zeros(len(text), np.int64)
            for n in range(ORDER + 1):
                seq |= data[real - n].astype(np.int64) << 8 * n
            yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(text)), batch["allowed"].take(pa.array(text)), pa.array(seq)], ["row", "allowed", "seq"])

    return rows.select("row", "allowed", "text").mapInArrow(of, "row bigint, allowed boolean, seq bigint")


def _gains(counts: DataFrame) -> DataFrame:
    """``seq, gain``: log-likelihood of the last byte after the others under the accepting model less that
    under the rejecting one, in units of 1 / ``_UNIT``.

    ``counts`` (``seq, allowed, blocked``) tells how often each model met a sequence.  Going from short
    to long contexts, at most 256 rows share a key of the joins and windows.
    """
    last = lambda n: F.col("seq").bitwiseAND(F.lit((1 << 8 * n) - 1))
    context = Window.partitionBy(F.shiftright("seq", 8))
    # longer contexts count the more, the more often they were met
    chance = lambda model, before: ((F.col(model) + 2 * before) / (F.col(f"{model}_seen") + 2)).alias(f"{model}_chance")
    found = None
    for n in range(ORDER + 1):
        grams = counts.groupBy(last(n + 1).alias("seq")).agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        grams = grams.select("*", last(n).alias("shorter"), *[F.sum(m).over(context).alias(f"{m}_seen") for m in ("allowed", "blocked")])
        if found is None:
            found = grams.select("seq", *[chance(m, F.lit(1 / 256)) for m in ("allowed", "blocked")])
        else:
            before = found.select(F.col("seq").alias("shorter"), F.col("allowed_chance").alias("allowed_before"), F.col("blocked_chance").alias("blocked_before"))
            found = grams.join(before.hint("merge"), "shorter").select("seq", *[chance(m, F.col(f"{m}_before")) for m in ("allowed", "blocked")])
    return found.select("seq", F.round((F.log("allowed_chance") - F.log("blocked_chance")) * _UNIT).cast("bigint").alias("gain"))


def _with_scores(rows: DataFrame, gains: DataFrame) -> DataFrame:
    """``rows`` (``row, text`` and more) with ``score``, the gain per character.

    Stored addresses compress so well that Spark takes their sequences for a small table; it must
    not send these to every executor by way of the driver, as there is one for each character.
    """
    # whole numbers add up to the same score in any order
    scores = _sequences(rows).hint("merge").join(gains, "seq").groupBy("row").agg((F.sum("gain") / F.count(F.lit(1)) / _UNIT).alias("score"))
    return rows.hint("merge").join(scores, "row")


def _scored(rows: DataFrame) -> DataFrame:
    """``rows`` (``row, allowed, text``) with ``score``, the gain per character; those with ``allowed`` not null teach the models."""
    times = lambda which: F.count_if(F.coalesce(which, F.lit(False)))
    counts = step(_sequences(rows).groupBy("seq").agg(times(F.col("allowed")).alias("allowed"), times(~F.col("allowed")).alias("blocked")), "url-sequences")
    gains = step(_gains(counts), "url-gains")
    return step(_with_scores(rows, gains), "url-scores")


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Host, path and verdict for every row of ``pages`` (``page_id, url``).

    The longest rule that fits decides and is returned as ``rule``; elsewhere ``rule`` is
    null and the models decide.  Addresses that score the threshold are allowed, and all
    are where the rules leave one of the models nothing to learn from.
    Returns ``page_id, host, path, rule, verdict, score`` (null where a rule decides).
    """
    bounded_batches(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    first = lambda value: F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in ordered], F.lit(None).cast("string"))
    rows = rows.select("*", first(lambda r: r.host + r.path).alias("rule"), first(lambda r: r.verdict).alias("verdict"), F.concat("host", "path").alias("text"))
    rows = step(rows.select("*", (F.col("verdict") == "allow").alias("allowed"), F.monotonically_increasing_id().alias("row")), "urls")

    rows = _scored(rows)
    at = F.floor(F.least(F.greatest("score", F.lit(-5.0)), F.lit(5.0)) * (_BINS / 10)).cast("int")
    bins = rows.where("rule is not null").groupBy(at.alias("bin")).agg(F.sum(F.col("allowed").cast("int")).alias("allowed"), F.count(F.lit(1)).alias("n")).orderBy("bin").collect()
    allowed, n = np.array([b.allowed for b in bins]), np.array([b.n for b in bins])
    threshold = -np.inf
    if 0 < allowed.sum() < n.sum():
        # errors when the threshold is each bin's lower edge: allowed ones below, blocked ones from there on
        errors = (np.cumsum(allowed) - allowed) / allowed.sum() + ((n - allowed)[::-1].cumsum()[::-1]) / (n - allowed).sum()
        threshold = bins[int(errors.argmin())].bin / (_BINS / 10)
    judged = F.when(F.col("score") >= F.lit(float(threshold)), "allow").otherwise("block")
    return rows.select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), F.when(F.col("rule").isNull(), F.col("score")).alias("score"))
