"""Which relays an account has to read."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.functions.tags import tags_named
from relaylens.operators.dedup import first_copy_per_id, latest_per_key
from relaylens.operators.flatten import flatten_events
from relaylens.plans.quality import normalise_relay
from relaylens.plans.social import current_follows
from relaylens.schemas import KIND_RELAY_LIST
from relaylens.session import use_utc
from relaylens.sources.raw import read_raw


def written_relays(flat: DataFrame) -> DataFrame:
    """The relays each account writes to, by its newest relay list: ``pubkey, relays`` (sorted, distinct, never empty)."""
    lists = flat.where(
        (F.col("kind") == KIND_RELAY_LIST) & F.col("id").isNotNull() & F.col("pubkey").isNotNull() & F.col("created_at").isNotNull())
    newest = latest_per_key(first_copy_per_id(lists, "id", "pubkey", "created_at", "tags"), ["pubkey"], [F.col("created_at"), F.col("id")])
    written = F.filter(tags_named(F.col("tags"), "r"), lambda t: ~F.get(t, 2).eqNullSafe("read"))
    relays = F.filter(F.transform(written, lambda t: normalise_relay(F.get(t, 1))), lambda relay: relay != "")
    return newest.select("pubkey", F.array_sort(F.array_distinct(relays)).alias("relays")).where(F.size("relays") > 0)


def reading_steps(groups: Iterable[tuple[list[str], int]]) -> Iterator[tuple[str, int]]:
    """Covers ``(relays, accounts that write to exactly these)`` step by step, most accounts first.

    Gives each chosen relay and how many accounts it covers first; ties go to the smaller relay.
    """
    groups = list(groups)
    left: Counter[str] = Counter()
    users: defaultdict[str, list[int]] = defaultdict(list)
    for i, (relays, accounts) in enumerate(groups):
        for relay in relays:
            left[relay] += accounts
            users[relay].append(i)
    # counts only fall, so an entry that is still right when it comes first is the best one
    best = [(-accounts, relay) for relay, accounts in left.items()]
    heapq.heapify(best)
    covered = [False] * len(groups)
    while best:
        accounts, relay = heapq.heappop(best)
        if not left[relay]:
            continue
        if -accounts != left[relay]:
            heapq.heappush(best, (-left[relay], relay))
            continue
        yield relay, -accounts
        for i in users[relay]:
            if not covered[i]:
                covered[i] = True
                for other in groups[i][0]:
                    left[other] -= groups[i][1]


def relay_reading_plan(follows: DataFrame, written: DataFrame) -> DataFrame:
    """For every account the relays to read, most useful first, until everyone it follows who writes anywhere is covered.

    Whom an account follows is one event, so a plan is worked out from a bounded number of rows,
    and followed accounts with the same relays count as one row.
    """
    relays_of = written.withColumnRenamed("pubkey", "dst")
    groups = follows.distinct().join(relays_of, "dst").groupBy("src", "relays").agg(F.count(F.lit(1)).alias("accounts"))
    gathered = groups.groupBy("src").agg(F.collect_list("relays").alias("relays"), F.collect_list("accounts").alias("accounts"))

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (account.as_py(), step, relay, new)
                for account, relays, accounts in zip(*batch.columns)
                for step, (relay, new) in enumerate(reading_steps(zip(relays.as_py(), accounts.as_py())), 1)]
            names = ["pubkey_hex", "step", "relay", "new_accounts"]
            types = [pa.string(), pa.int32(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return gathered.mapInArrow(plans, "pubkey_hex string, step int, relay string, new_accounts bigint")


def run_relay_reading_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    flat = flatten_events(read_raw(spark, tables_dir))
    return relay_reading_plan(current_follows(flat), written_relays(flat))
