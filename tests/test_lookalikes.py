"""Lookalike names against comparing all pairs."""

import random

from relaylens.plans.lookalikes import lookalike_accounts


def _alike(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(b) - len(a) == 1


def test_lookalikes_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    names = ["".join(rng.choice("aábB😀") for _ in range(rng.randrange(3, 7))) for _ in range(250)]
    names += ["Alice"] * 80 + ["alice ", " ALICE", "alic", "alicea", "al­ice", "alcie", "", "abc ", "user "]
    profiles = [(f"k{i:03}", n) for i, n in enumerate(names)] + [(None, "alice")]
    counts = {f"k{i:03}": rng.choice([1, 2, 10, 15, 40, 100]) for i in range(len(names)) if rng.random() < 0.4}
    rows = [(k, n, counts.get(k, 0), n.lower().strip()) for k, n in profiles if k and len(n.strip()) >= 4]
    want = set()
    for key, name, followers, plain in rows:
        others = [r for r in rows if r[0] != key and _alike(plain, r[3])]
        if others:
            best = min(others, key=lambda r: (-r[2], r[0]))
            if best[2] > 0 and followers <= 0.10 * best[2]:
                want.add((key, name, followers, best[0], best[1], best[2]))
    frame = spark.createDataFrame(profiles, "pubkey_hex string, username string")
    got = lookalike_accounts(frame, spark.createDataFrame(list(counts.items()), "pubkey_hex string, follower_count long")).collect()
    assert len(want) > 100 and len(got) == len(want) and {tuple(r) for r in got} == want
