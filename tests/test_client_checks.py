"""Medians, typos, samples, activity, open items, receipts and sender gaps against plain-Python models of small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import rows
from pyspark.sql import functions as F

from ledgerflow.plans import activity, mart, receipts, receivables, sampling, suspicions
from ledgerflow.plans.landing_jobs import landing_store, run_ingest_to_refined
from ledgerflow.schema import LANDING_FILE_SCHEMA, REFINED_SCHEMA
from ledgerflow.streaming import deliveries

LOADED = dt.datetime(2025, 12, 2)


def made_up_latest(spark, seed: int, count: int = 900):
    """Invented transactions, two thirds of them of one client, some with equal amounts."""
    chance = random.Random(seed)
    made = [(f"N{i:04}", dt.date(2025, 10, 1) + dt.timedelta(chance.randrange(60)), "BIG" if i % 3 else f"S{i % 70}",
             chance.choice([chance.randint(-9, 9), chance.randint(-2**31, 2**31 - 1), 5]), chance.choice("CCCVc"), "f", LOADED) for i in range(count)]
    return made, spark.createDataFrame(made, REFINED_SCHEMA)


def test_unusual_amounts_equal_numpy_on_every_client(spark):
    made, table = made_up_latest(spark, 1)
    amounts = defaultdict(list)
    for v in made:
        amounts[v[2]].append(v[3])
    want = set()
    for v in made:
        median = float(np.median(amounts[v[2]]))
        deviation = float(np.median(np.abs(np.array(amounts[v[2]], float) - median)))
        if len(amounts[v[2]]) > 2 and abs(v[3] - median) > 1.5 * deviation:
            want.add((v[0], v[2], v[1], v[3], median, deviation))
    assert {tuple(r) for r in suspicions.unusual_amounts(table, 1.5, ranges=12).collect()} == want and len(want) > 50
    assert suspicions.unusual_amounts(table.limit(0)).count() == 0


def test_unusual_amounts_work_out_the_latest_rows_once(spark):
    made, table = made_up_latest(spark, 3, 300)
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(code):
        seen.add(1)
        return code

    assert suspicions.unusual_amounts(table.withColumn("client_code", counted("client_code")), 1.5).count() > 10
    assert seen.value == len(made)


def test_unusual_amounts_keep_odd_rows_apart(spark):
    # Made up: clients without a code, amounts that are missing, and the same number twice.
    codes_and_amounts = [("A", None), ("A", 1), ("A", 2), ("A", 3), ("A", 100), (None, 1), (None, 1), (None, 1), (None, 99), ("B", 1), ("B", 50), ("C", 4), ("C", 4), ("C", 5)]
    table = spark.createDataFrame([("N", dt.date(2025, 10, 1), code, amount, "C", "f", LOADED) for code, amount in codes_and_amounts], REFINED_SCHEMA)
    found = suspicions.unusual_amounts(table).select("client_code", "amount", "median", "deviation")
    assert rows(found) == [("A", 100, 2.0, 1.0), ("C", 5, 4.0, 0.0)]


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_client_code_typos_equal_brute_force(spark):
    chance = random.Random(2)
    counts = {"".join(chance.choice("aA \U0001f600") for _ in range(chance.randint(0, 4))): chance.choice([1, 2, 3, 10, 25, 30]) for _ in range(90)}
    versions = [(f"{i}-{j}", dt.date(2025, 10, 1), code, 1, "C", "f", LOADED) for i, (code, n) in enumerate(counts.items()) for j in range(n)]
    for ratio in (1, 10):
        want = {(a, b, counts[a], counts[b]) for a in counts for b in counts if a != b and counts[b] >= ratio * counts[a] and one_edit_apart(a, b)}
        found = suspicions.client_code_typos(spark.createDataFrame(versions, REFINED_SCHEMA), ratio).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want) > 20


def test_samples_repeat_and_estimate_totals_without_bias(spark):
    made, table = made_up_latest(spark, 3, 300)
    weights = {v[0]: abs(v[3]) for v in made if v[4] in "CV" and v[3]}
    table = table.checkpoint()
    first = rows(sampling.audit_sample(table, 40, seed=5))
    assert len(first) == 40 and first == rows(sampling.audit_sample(table.repartition(7).orderBy(F.rand(1)), 40, seed=5))
    least = min(r[5] for r in first)
    assert {n for n, w in weights.items() if w > least} <= {r[0] for r in first} and all(r[5] == max(weights[r[0]], least) for r in first)
    everything = rows(sampling.audit_sample(table, len(weights)))
    assert {r[0]: r[5] for r in everything} == weights
    # A sample of merged parts is the sample of the whole.
    parts = [sampling.audit_sample(table.where(F.col("client_code") == "BIG"), 41, seed=5), sampling.audit_sample(table.where("client_code <> 'BIG'"), 41, seed=5)]
    assert {r[0] for r in first} <= {r[0] for part in parts for r in part.collect()}
    is_small = lambda client: client != "BIG"
    true = sum(abs(v[3]) for v in made if v[4] in "CV" and is_small(v[2]))
    estimates = [sum(r.represents for r in sampling.audit_sample(table, 40, seed=s).collect() if is_small(r.client_code)) for s in range(30)]
    assert abs(np.mean(estimates) - true) < 4 * np.std(estimates) / len(estimates) ** 0.5


def test_summaries_answer_any_range_and_change_by_date(spark):
    chance = random.Random(4)
    day = lambda i: dt.date(2025, 10, 1) + dt.timedelta(i)
    make = lambda days, count: [(f"N{chance.randrange(9000)}", day(chance.choice(days)), chance.choice(["BIG", "BIG", "B"]), 1, "C", "f", LOADED) for _ in range(count)]
    early, late = make(range(12), 30000), make([3, 12], 4000)
    table = f"trial.activity_{random.randrange(10**9)}"
    activity.create_summaries(spark.createDataFrame(early, REFINED_SCHEMA), table)
    stored = lambda: {(r.date, r.client_code): bytes(r.sketch) for r in spark.table(table).collect()}
    before = stored()
    assert activity.add_to_summaries(spark.createDataFrame(late, REFINED_SCHEMA), table) == [day(3), day(12)]
    after = stored()
    assert {k[0] for k in after if after[k] != before.get(k)} == {day(3), day(12)} and before.keys() <= after.keys()
    activity.add_to_summaries(spark.createDataFrame(late[:500], REFINED_SCHEMA), table)
    for first, last in [(0, 12), (3, 3), (12, 12), (2, 8), (5, 11)]:
        true = defaultdict(set)
        for v in early + late:
            if day(first) <= v[1] <= day(last):
                true[v[2]].add(v[0])
        found = {r.client_code: r.transactions for r in activity.distinct_transactions(spark.table(table), day(first), day(last)).collect()}
        assert found.keys() == true.keys() and all(abs(found[c] / len(true[c]) - 1) < 0.05 for c in true)
    recent = {(r.client_code, r.days): r.transactions for r in activity.recent_activity(spark.table(table), (1, 5)).collect()}
    last_five = {v[0] for v in early + late if v[2] == "BIG" and v[1] > day(7)}
    assert len(recent) == 4 and abs(recent["BIG", 5] / len(last_five) - 1) < 0.05


def test_open_items_add_up_to_balances(spark):
    made, table = made_up_latest(spark, 5)
    balances: Counter = Counter()
    for v in made:
        balances[v[2]] += v[3] * {"C": 1, "V": -1}.get(v[4], 0)
    left: Counter = Counter()
    found = receivables.open_items(table, ranges=12).collect()
    for r in found:
        assert 0 < r.open <= r.amount
        left[r.client_code] += r.open
    assert left == Counter({c: b for c, b in balances.items() if b > 0})
    newest = max(v[1] for v in made)
    for client in left:
        items = sorted((r for r in found if r.client_code == client), key=lambda r: (r.date, r.number))
        assert all(r.open == r.amount for r in items[1:]) and all(r.age_days == (newest - r.date).days for r in items)


def test_receipts_account_for_every_row(spark, small_dir):
    found = receipts.run_file_receipts(spark, small_dir).collect()
    assert all(r.rows == r.incomplete + r.superseded + r.billed + r.unbilled for r in found)
    refined = run_ingest_to_refined(spark, small_dir)
    assert sum(r.rows - r.incomplete for r in found) == refined.count()
    assert sum(r.billed + r.unbilled for r in found) == refined.select("number").distinct().count()
    totals = mart.billing_mart(refined).agg(F.sum("debit"), F.sum("credit")).first()
    assert (sum(r.debit for r in found), sum(r.credit for r in found)) == tuple(totals)
    empty = landing_store(spark, small_dir).limit(0)
    assert receipts.file_receipts(empty).count() == 0


def gaps_of(delivered: dict[str, set[dt.date]], factor: float) -> set[tuple]:
    out, latest = set(), max(max(days) for days in delivered.values())
    for sender, days in delivered.items():
        days = sorted(days)
        gaps = sorted((b - a).days for a, b in zip(days, days[1:]))
        if gaps:
            usual = gaps[(len(gaps) - 1) // 2]
            for a, b in [*zip(days, days[1:]), (days[-1], None)]:
                length = ((b or latest) - a).days
                if length > factor * usual:
                    out.add((sender, a, b, length, usual))
    return out


@pytest.mark.parametrize("factor", [1, 2])
def test_sender_gaps_of_a_restarted_stream_equal_brute_force(spark, scratch, factor):
    chance = random.Random(6)
    root = os.path.join(scratch, f"deliveries-{factor}")
    files, delivered = [], defaultdict(set)
    for i in range(80):
        name = chance.choice(["stt_", "STT_", "b-", "", "once"]) if i else "once"
        if i and name == "once":
            name = "x"
        when = dt.datetime(2025, 10, 1, 23, 59) + dt.timedelta(chance.choice([chance.randrange(20), chance.randrange(90)]))
        files.append((f"landing/{name}{i}.csv", f"{name}{i}.csv", 1, when, bytearray(b"a")))
        delivered[name.lower()].add(when.date())
    skipped = [("landing/sub/q1.csv", "q1.csv", 1, dt.datetime(2027, 1, 1), bytearray()), ("landing/q1.txt", "q1.txt", 1, dt.datetime(2027, 1, 1), bytearray())]
    arrive = lambda part: spark.createDataFrame(part, LANDING_FILE_SCHEMA).write.mode("append").parquet(f"{root}/arrivals")
    stream = lambda: spark.readStream.schema(LANDING_FILE_SCHEMA).option("maxFilesPerTrigger", 2).parquet(f"{root}/arrivals")
    arrive(files[:40] + skipped)
    deliveries.start_delivery_log(stream(), root).awaitTermination()
    arrive(files[30:])  # ten of them a second time
    deliveries.start_delivery_log(stream(), root).awaitTermination()
    logged = deliveries.logged_days(spark, root)
    assert logged.count() == sum(map(len, delivered.values()))
    found = {tuple(r) for r in deliveries.sender_gaps(logged, factor).collect()}
    assert found == gaps_of(delivered, factor) and found
