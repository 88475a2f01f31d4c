"""Withdrawals, histories, postings, resends and statements against plain-Python models of small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from conftest import rows
from pyspark.sql import functions as F

from ledgerflow.operators.versions import latest_per_key
from ledgerflow.plans import history, resends, statements, withdrawals
from ledgerflow.schema import REFINED_SCHEMA
from ledgerflow.sources.partitions import PartitionChange

LOADED = dt.datetime(2025, 12, 2)


def made_up_versions(seed: int, numbers: int = 40, files: int = 12, count: int = 260) -> list[tuple]:
    """Invented refined rows: many versions per number, equal rows, codes that differ in a trailing blank."""
    chance = random.Random(seed)
    row = lambda: (f"N{chance.randrange(numbers):03}", dt.date(2025, chance.choice([10, 11, 12]), chance.randint(1, 3)),
                   chance.choice(["A", "A ", "B"]), chance.randint(-3, 9), chance.choice("CVXc"), f"f{chance.randrange(files):02}.csv", LOADED)
    made = [row() for _ in range(count)]
    return made + made[:20]


def latest(versions: list[tuple]) -> dict:
    out: dict = {}
    for v in versions:
        order = (v[5], v[1], v[2], v[4], v[3])
        if v[0] not in out or order > out[v[0]][0]:
            out[v[0]] = (order, v)
    return {number: v for number, (_, v) in out.items()}


def groups(versions: list[tuple]) -> dict:
    out: dict = defaultdict(lambda: (0, 0))
    for v in latest(versions).values():
        n, total = out[v[1], v[2], v[4]]
        out[v[1], v[2], v[4]] = (n + 1, total + v[3])
    return out


def arrivals(versions: list[tuple], seed: int) -> dict:
    """Invented arrival times of files, out of name order and some of them equal."""
    chance = random.Random(seed)
    return {name: dt.datetime(2025, chance.choice([10, 11, 12]), chance.randint(1, 9)) for name in sorted({v[5] for v in versions})}


@pytest.fixture
def tables(spark, request):
    name = "".join(c if c.isalnum() else "_" for c in request.node.name)
    return withdrawals.BillingTables(*(f"trial.{layer}_{name}" for layer in ("staged", "refined", "mart")))


def layers(spark, tables) -> list[list]:
    return [rows(spark.table(name)) for name in (tables.staged, tables.refined, tables.mart)]


def test_withdrawn_files_leave_every_layer(spark, tables):
    versions = made_up_versions(1)
    refined = spark.createDataFrame(versions, REFINED_SCHEMA)
    staged = refined.withColumn("note", F.lit("kept"))
    withdrawals.create_billing_tables(spark, staged, refined, tables, LOADED, parts=5)
    gone = ["f11.csv", "f10.csv", "f03.csv", "unknown.csv"]
    kept = [v for v in versions if v[5] not in gone]
    before, after = groups(versions), groups(kept)
    want = {(*k, before[k][0], after[k][0], before[k][1], after[k][1]) for k in {*before, *after} if before[k] != after[k]}
    assert {tuple(r) for r in withdrawals.withdraw_files(spark, tables, gone, LOADED).collect()} == want
    for name in (tables.staged, tables.refined):
        assert Counter(tuple(r) for r in spark.table(name).select(*refined.columns).collect()) == Counter(kept)
    fresh = withdrawals.mart_from_latest(latest_per_key(spark.createDataFrame(kept, REFINED_SCHEMA)), LOADED)
    assert rows(spark.table(tables.mart).select(*fresh.columns)) == rows(fresh)
    state = layers(spark, tables)
    assert withdrawals.withdraw_files(spark, tables, gone, LOADED).count() == 0 and layers(spark, tables) == state


@pytest.mark.parametrize("step", [1, 2, 3])
def test_a_failed_withdrawal_leaves_layers_readable_and_can_be_repeated(spark, tables, monkeypatch, step):
    versions = made_up_versions(2)
    refined = spark.createDataFrame(versions, REFINED_SCHEMA)
    withdrawals.create_billing_tables(spark, refined, refined, tables, LOADED, parts=3)
    old, apply, calls = layers(spark, tables), PartitionChange.apply, []

    def failing(change):
        calls.append(change)
        if len(calls) == step:
            raise OSError("lost the metastore")
        apply(change)

    monkeypatch.setattr(PartitionChange, "apply", failing)
    with pytest.raises(OSError):
        withdrawals.withdraw_files(spark, tables, ["f11.csv"], LOADED)
    now = layers(spark, tables)
    # The mart changes first, then the refined table, then the snapshot.
    assert [a == b for a, b in zip(old, now)] == [True, step < 3, step < 2]
    monkeypatch.setattr(PartitionChange, "apply", apply)
    withdrawals.withdraw_files(spark, tables, ["f11.csv"], LOADED)
    kept = [v for v in versions if v[5] != "f11.csv"]
    fresh = withdrawals.mart_from_latest(latest_per_key(spark.createDataFrame(kept, REFINED_SCHEMA)), LOADED)
    assert [len(x) for x in layers(spark, tables)[:2]] == [len(kept)] * 2
    assert rows(spark.table(tables.mart).select(*fresh.columns)) == rows(fresh)


def arrived_rows(spark, versions, when):
    stamped = REFINED_SCHEMA.fieldNames()
    return spark.createDataFrame([(*v, when[v[5]]) for v in versions], stamped + ["arrived_at"]).withColumn("amount", F.col("amount").cast("int"))


def test_history_gives_the_latest_versions_of_any_time(spark):
    versions = made_up_versions(3)
    when = arrivals(versions, 3)
    found = [r.asDict() for r in history.transaction_history(arrived_rows(spark, versions, when)).collect()]
    for t in {*when.values(), dt.datetime(2025, 9, 1), dt.datetime(2026, 1, 1)}:
        known = latest([v for v in versions if when[v[5]] <= t])
        held = {r["number"]: (r["date"], r["client_code"], r["amount"], r["client_type"]) for r in found
                if r["valid_from"] <= t and (r["valid_to"] is None or r["valid_to"] > t)}
        assert held == {number: v[1:5] for number, v in known.items()}
    by_number = defaultdict(list)
    for r in found:
        by_number[r["number"]].append(r)
    for periods in by_number.values():
        periods.sort(key=lambda r: r["valid_from"])
        for a, b in zip(periods, periods[1:]):
            assert a["valid_to"] == b["valid_from"] and any(a[c] != b[c] for c in history.BILLED_VALUES)
        assert periods[-1]["valid_to"] is None
        for r in periods:
            assert r["source_file"] == latest([v for v in versions if when[v[5]] <= r["valid_from"]])[r["number"]][5]


def month_totals(versions: list[tuple]) -> Counter:
    """Per billing month and client: count, debit and credit of the latest versions."""
    out: Counter = Counter()
    for v in latest(versions).values():
        key = (v[1].replace(day=1), v[2])
        out[*key, "n"] += 1
        out[*key, "C"] += v[3] * (v[4] == "C")
        out[*key, "V"] += v[3] * (v[4] == "V")
    return out


def test_month_ends_post_differences_and_are_never_rewritten(spark, scratch):
    versions = made_up_versions(4)
    when = arrivals(versions, 4)
    arrived, path = arrived_rows(spark, versions, when), os.path.join(scratch, "postings")
    first = rows(history.post_month_ends(arrived.where("arrived_at < '2025-11-01'"), path))
    assert first and all(r[0] == dt.date(2025, 10, 1) for r in first)
    files = {f: os.stat(os.path.join(root, f)).st_mtime_ns for root, _, names in os.walk(path) for f in names if f.startswith("part")}
    second = rows(history.post_month_ends(arrived, path, until=dt.date(2025, 12, 1)))
    assert {r[0].month for r in second} == {10, 11} and set(first) <= set(second)
    posted = rows(history.post_month_ends(arrived, path))
    assert rows(history.post_month_ends(arrived, path)) == posted and set(second) <= set(posted)
    left = {f: os.stat(os.path.join(root, f)).st_mtime_ns for root, _, names in os.walk(path) for f in names if f in files}
    assert left == files
    summed: Counter = Counter()
    for close in (10, 11, 12):
        for r in posted:
            if r[0].month == close:
                assert any(r[3:])
                for kind, value in zip("nCV", r[3:]):
                    summed[r[1], r[2], kind] += value
        known = month_totals([v for v in versions if when[v[5]].month <= close])
        assert {k: x for k, x in summed.items() if x} == {k: x for k, x in known.items() if x}


def test_resent_files_equal_brute_force(spark):
    chance = random.Random(5)
    entry = lambda i: (f"N{i}", dt.date(2025, 10, 1), "A", i, "C")
    held = {f"f{n}.csv": {entry(chance.randrange(400)) for _ in range(chance.randint(1, 30))} for n in range(25)}
    held |= {f"g{n}.csv": set(chance.sample(sorted(held[f"f{n}.csv"]), (len(held[f"f{n}.csv"]) + 1) // 2)) | {entry(900 + n)} for n in range(12)}
    held |= {"copy.csv": set(held["f1.csv"]), "only.csv": {entry(-1)}, "more.csv": {entry(i) for i in range(300)}}
    for name in list(held)[::2] + ["only.csv"]:
        held[name].add(entry(-1))  # one entry that occurs in most files
    versions = [(*e, name, LOADED) for name, entries in held.items() for e in entries]
    found = {tuple(r) for r in resends.resent_files(spark.createDataFrame(versions + versions[:50], REFINED_SCHEMA)).collect()}
    want = set()
    for a in held:
        for b in held:
            shared, least = len(held[a] & held[b]), min(len(held[a]), len(held[b]))
            if a < b and shared >= 0.5 * least:
                want.add((a, b, len(held[a]), len(held[b]), shared, shared / least))
    assert found == want and len(want) > 15
    assert resends.resent_files(spark.createDataFrame([], REFINED_SCHEMA)).count() == 0


def test_statements_of_a_client_with_most_rows_span_many_ranges(spark):
    chance = random.Random(6)
    versions = [(f"N{i}", dt.date(2025, chance.choice([10, 11]), chance.randint(1, 4)), "BIG" if i % 3 else f"S{i % 7}", chance.randint(-50, 90), chance.choice("CV"), "f", LOADED) for i in range(900)]
    table = spark.createDataFrame(versions, REFINED_SCHEMA)
    lines = statements.client_statements(table, ranges=16).collect()
    balance, number, want = Counter(), Counter(), set()
    for v in sorted(versions, key=lambda v: (v[2], v[1], v[0])):
        month = v[1].replace(day=1)
        number[v[2], month] += 1
        balance[v[2]] += v[3] if v[4] == "C" else -v[3]
        want.add((v[2], month, number[v[2], month], v[0], v[1], v[3] if v[4] == "C" else None, v[3] if v[4] == "V" else None, balance[v[2]]))
    assert {tuple(r) for r in lines} == want and len(lines) == len(versions)


def test_history_and_postings_of_landing_files(spark, small_dir):
    periods = history.run_transaction_history(spark, small_dir)
    assert periods.count() > periods.where("valid_to is null").count() == periods.select("number").distinct().count()
    posted = history.run_month_end_postings(spark, small_dir).groupBy("client_code").agg(F.sum("stt_count").alias("n")).where("n <> 0")
    current = periods.where("valid_to is null").groupBy("client_code").agg(F.count("*").alias("n"))
    assert rows(posted) == rows(current)
