"""Refreshed itemset counts and monthly heading activity against full counts, on baskets and pages made up here."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from sectio.operators import refresh as rf
from sectio.streaming import activity
from sectio.streaming.jobs import PAGES_SCHEMA

BASKETS = "entity_id string, items array<string>"


def subsets(baskets: dict) -> Counter:
    return Counter(s for b in baskets.values() for k in range(1, len(set(b)) + 1) for s in itertools.combinations(sorted(set(b)), k))


def test_refreshed_itemsets_equal_a_full_run_after_every_batch(spark):
    rng = random.Random(1)
    basket = lambda: [f"i{int(rng.triangular(0, 9, 1))}" for _ in range(rng.randint(1, 5))]
    now = {f"Q{i}": basket() for i in range(60)}
    store = rf.store_itemsets(spark.createDataFrame(list(now.items()), BASKETS), 3)
    for min_count in (5, 8):
        before = subsets(now)
        changes = {f"Q{rng.randint(0, 75)}": rng.choice([basket(), basket(), None]) for _ in range(25)} | {"Q1": now.get("Q1")}
        now = {k: b for k, b in (now | changes).items() if b is not None}
        want = {s: (n, before[s]) for s, n in subsets(now).items() if n >= min_count}
        incoming = spark.createDataFrame(list(changes.items()), BASKETS)
        store, counts = rf.refresh_itemsets(store, incoming, min_count)
        got = counts.collect()
        assert {tuple(r["items"]): (r.freq, r.freq_before) for r in got} == want and len(got) == len(want)
        again, _ = rf.refresh_itemsets(store, incoming, min_count)
        assert {tuple(r["items"]): r.freq for r in again.counts.collect()} == {s: n for s, (n, _) in want.items()}
    with pytest.raises(ValueError):
        rf.refresh_itemsets(store, incoming, 2)


@pytest.mark.parametrize("max_delay", ["1 day", "2000 days"])
def test_heading_activity_in_waves(spark, tmp_path, max_delay):
    rng = random.Random(3)
    texts = ["==A==\n\n==B==", "==A==\n\n==a==", "none", None, "==C=="]
    stamp = lambda: f"20{rng.randint(18, 20)}-{rng.randint(1, 12):02}-{rng.choice(['01 00:00:00', '28 10:00:00', '28 23:59:59'])}"
    rows = [(rng.choice(["enwiki", "dewiki"]), rng.randint(1, 9), rng.choice([0, 0, 0, 1]), "T", rng.choice([None, None, "R"]), i, stamp(), rng.choice(texts))
            for i in range(120)]
    rows += rows[:30]
    table = spark.createDataFrame(rows, PAGES_SCHEMA.replace("revision_timestamp timestamp", "revision_timestamp string"))
    table = table.withColumn("revision_timestamp", table.revision_timestamp.cast("timestamp")).select(*[c.split()[0] for c in PAGES_SCHEMA.split(", ")])
    for wave in table.randomSplit([1.0, 1.0, 1.0], seed=5):
        wave.coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
        got = activity.stream_heading_activity(spark, f"{tmp_path}/source", f"{tmp_path}/out", f"{tmp_path}/checkpoint", max_delay)
    found = {(w, t[:7], h, i, r) for w, i, ns, _, to, r, t, x in rows if ns == 0 and to is None
             for h in {"==A==\n\n==B==": "AB", "==A==\n\n==a==": "A", "==C==": "C"}.get(x, "")}
    revisions, pages = Counter(f[:3] for f in found), Counter(f[:3] for f in {f[:4] for f in found})
    assert {(r.lang, str(r.month)[:7], r.section): (r.n_revisions, r.n_pages) for r in got.collect()} == {k: (n, pages[k]) for k, n in revisions.items()}
    late = spark.read.schema(activity._ROW).parquet(f"{tmp_path}/out/late").count() if list(tmp_path.glob("out/late/version=*")) else 0
    assert (late > 0) == (max_delay == "1 day")
    without = {tuple(r) for r in activity.heading_activity(spark, f"{tmp_path}/out", late=False).collect()}
    assert (without != {tuple(r) for r in got.collect()}) == (late > 0)
