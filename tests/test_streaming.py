"""Streaming staging and billing over a landing folder that receives files between runs."""

from __future__ import annotations

import datetime as dt
import os

from ledgerflow.streaming import landing_stream as ls

# Landing files below are made up for the tests.
HEADER = "number,date,client_code,amount,client_type\n"
ARRIVED = dt.datetime(2025, 12, 1, 8, 0)


def _drop(root: str, name: str, body: str) -> None:
    with open(os.path.join(root, "landing", name), "w") as fh:
        fh.write(HEADER + body)


def test_folder_stream_survives_restarts_and_applies_corrections(spark, scratch):
    root = os.path.join(scratch, "stream_drop")
    os.makedirs(os.path.join(root, "landing"))
    layout = ls.StreamLayout(os.path.join(scratch, "stream_out"))

    def run_both():
        ls.start_staging_stream(ls.landing_file_stream(spark, root), layout).awaitTermination()
        ls.start_versions_stream(ls.landing_file_stream(spark, root), layout, "2025-12-01T18:00:00Z") \
            .awaitTermination()

    _drop(root, "stt_1.csv", "A1,2025-12-01,K1,10,C\nA2,2025-12-01,K1,5,C\n")
    run_both()
    first = {(r.client_type, r.stt_count, r.debit, r.credit) for r in ls.billing_groups(spark, layout).collect()}
    assert first == {("C", 2, 15, None)}

    # A later file corrects A1 to type V; an earlier-named late file must not win; A3 is incomplete.
    _drop(root, "stt_2.csv", "A1,2025-12-01,K1,99,V\nA3,2025-12-01,K1,,C\n")
    _drop(root, "stt_0.csv", "A2,2025-12-01,K1,1000,C\n")
    run_both()
    groups = {(r.date, r.client_code, r.client_type): (r.stt_count, r.debit, r.credit)
              for r in ls.billing_groups(spark, layout).collect()}
    d = dt.date(2025, 12, 1)
    assert groups == {(d, "K1", "C"): (1, 5, None), (d, "K1", "V"): (1, None, 99)}
    latest = {r.number: (r.amount, r.source_file) for r in ls.latest_versions(spark, layout).collect()}
    assert latest == {"A1": (99, "stt_2.csv"), "A2": (5, "stt_1.csv")}
    staged = sorted((r.number, r.source_file) for r in ls.staged_rows(spark, layout).collect())
    assert staged == [("A1", "stt_1.csv"), ("A1", "stt_2.csv"), ("A2", "stt_0.csv"), ("A2", "stt_1.csv"),
                      ("A3", "stt_2.csv")]
    assert [(r.number, r.missing) for r in ls.quarantined_rows(spark, layout).collect()] == [("A3", "amount")]

    run_both()
    assert ls.staged_rows(spark, layout).count() == 5


def test_fixed_types_take_only_decimal_and_exponent_numbers(spark):
    texts = ["12", "-1.5", "+.5e3", "12d", "3f", "0x1p3", "Infinity", " 12 ", '"12\n"']
    body = "".join(f"N{i},2025-12-01,K1,{text},C\n" for i, text in enumerate(texts))
    files = spark.createDataFrame([("landing/a.csv", "a.csv", bytearray((HEADER + body).encode()))], "file_path string, file_name string, content binary")
    found = [r.amount for r in ls.stage_fixed(files).orderBy("number").collect()]
    assert found == [12.0, -1.5, 500.0] + [None] * 6


def test_versions_from_the_staged_log_match_the_file_stream(spark, scratch):
    root = os.path.join(scratch, "stream_drop_staged")
    os.makedirs(os.path.join(root, "landing"))
    by_files = ls.StreamLayout(os.path.join(scratch, "stream_by_files"))
    by_staged = ls.StreamLayout(os.path.join(scratch, "stream_by_staged"))
    _drop(root, "stt_1.csv", "A1,2025-12-01,K1,10,C\nA2,2025-12-01,K1,5,C\n")
    for name, body in [(None, None), ("stt_2.csv", "A1,2025-12-02,K1,99,V\nA3,bad,K1,,C\n"),
                       ("stt_0.csv", "A2,2025-12-01,K9,1000,C\n")]:
        if name:
            _drop(root, name, body)
        ls.start_staging_stream(ls.landing_file_stream(spark, root), by_staged).awaitTermination()
        ls.start_versions_from_staged(spark, by_staged, "2025-12-01T18:00:00Z").awaitTermination()
        ls.start_versions_stream(ls.landing_file_stream(spark, root), by_files, "2025-12-01T18:00:00Z") \
            .awaitTermination()
    assert sorted(tuple(r) for r in ls.billing_groups(spark, by_staged).collect()) == \
        sorted(tuple(r) for r in ls.billing_groups(spark, by_files).collect())
    assert sorted(tuple(r) for r in ls.latest_versions(spark, by_staged).collect()) == \
        sorted(tuple(r) for r in ls.latest_versions(spark, by_files).collect())


def _forget_last_commit(checkpoint: str) -> int:
    """Make the next start replay the last micro-batch, as after a failure before its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return last


def test_replayed_batches_neither_lose_nor_repeat_rows(spark, scratch):
    root = os.path.join(scratch, "stream_replay")
    os.makedirs(os.path.join(root, "landing"))
    layout = ls.StreamLayout(os.path.join(scratch, "stream_replay_out"))
    _drop(root, "stt_1.csv", "A1,2025-12-01,K1,10,C\nA2,2025-12-01,K1,,C\n")
    _drop(root, "stt_2.csv", "A1,2025-12-01,K1,20,V\nA3,2025-12-02,K2,7,C\n")

    def run_both():
        ls.start_staging_stream(ls.landing_file_stream(spark, root), layout).awaitTermination()
        ls.start_versions_stream(ls.landing_file_stream(spark, root), layout, "2025-12-01T18:00:00Z") \
            .awaitTermination()

    def snapshot():
        return (sorted(tuple(r) for r in ls.staged_rows(spark, layout).collect()),
                sorted(tuple(r) for r in ls.quarantined_rows(spark, layout).collect()),
                sorted(tuple(r) for r in ls.billing_groups(spark, layout).collect()),
                sorted(tuple(r) for r in ls.latest_versions(spark, layout).collect()))

    run_both()
    before = snapshot()
    assert len(before[0]) == 4 and len(before[1]) == 1
    replayed = {name: _forget_last_commit(layout.checkpoint(name)) for name in ("staging", "versions")}
    run_both()
    for name, batch in replayed.items():
        assert os.path.exists(os.path.join(layout.checkpoint(name), "commits", str(batch)))
    assert snapshot() == before


def test_compacted_logs_read_the_same(spark, scratch):
    root = os.path.join(scratch, "stream_compact")
    os.makedirs(os.path.join(root, "landing"))
    layout = ls.StreamLayout(os.path.join(scratch, "stream_compact_out"))

    def run_versions():
        ls.start_versions_stream(ls.landing_file_stream(spark, root, max_files_per_trigger=1), layout,
                                 "2025-12-01T18:00:00Z").awaitTermination()

    def read():
        return (sorted(tuple(r) for r in ls.billing_groups(spark, layout).collect()),
                sorted(tuple(r) for r in ls.latest_versions(spark, layout).collect()))

    _drop(root, "stt_1.csv", "A1,2025-12-01,K1,10,C\nA2,2025-12-01,K1,5,C\n")
    _drop(root, "stt_2.csv", "A1,2025-12-01,K1,20,V\n")
    run_versions()
    before = read()
    first = ls.compact_version_logs(spark, layout)
    assert first is not None and read() == before
    assert ls.compact_version_logs(spark, layout) is None
    _drop(root, "stt_3.csv", "A2,2025-12-02,K2,7,V\nA4,2025-12-01,K1,1,C\n")
    run_versions()
    after = read()
    assert ls.compact_version_logs(spark, layout) > first
    assert read() == after
    groups = {(r[1], r[2]): r[3:] for r in after[0]}
    assert groups == {("K1", "V"): (1, None, 20), ("K2", "V"): (1, None, 7), ("K1", "C"): (1, 1, None)}


def test_compacted_path_log_still_stops_repeated_files(spark, scratch):
    from pyspark.sql import functions as F
    from ledgerflow.schema import LANDING_FILE_SCHEMA
    layout = ls.StreamLayout(os.path.join(scratch, "stream_paths_out"))
    source = os.path.join(scratch, "stream_paths_source")
    # Made-up file rows delivered as a stream of landing-store rows; the same path arrives twice.
    body = (HEADER + "A1,2025-12-01,K1,10,C\n").encode()
    rows = [("landing/a.csv", "a.csv", len(body), ARRIVED, bytearray(body))]

    def deliver():
        spark.createDataFrame(rows, LANDING_FILE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(LANDING_FILE_SCHEMA).parquet(source)
        ls.start_staging_stream(stream, layout).awaitTermination()

    deliver()
    assert ls.compact_staged_paths(spark, layout) == 0
    deliver()
    assert ls.staged_rows(spark, layout).where(F.col("source_file") == "a.csv").count() == 1


def test_version_changes_compare_whole_tables_of_numbers(spark):
    day = dt.date(2025, 12, 1)
    table = lambda *rows: spark.createDataFrame([(n, f, day, "K1", "C", a) for n, f, a in rows], ls.CHANGE_SCHEMA)
    earlier = table(("A1", "stt_1.csv", 10), ("A1", "stt_2.csv", 20), ("A2", "stt_5.csv", 5), ("A3", "stt_2.csv", 7), ("A9", "stt_1.csv", 1))
    arrived = table(("A1", "stt_3.csv", 30), ("A2", "stt_4.csv", 6), ("A3", "stt_2.csv", 7), ("A4", "stt_1.csv", 8))
    found = {(r.number, r.old_source_file, r.old_amount, r.new_source_file, r.new_amount) for r in ls.version_changes(arrived, earlier).collect()}
    assert found == {("A1", "stt_2.csv", 20, "stt_3.csv", 30), ("A4", None, None, "stt_1.csv", 8)}
    assert ls.version_changes(arrived, None).where("old_source_file is null").count() == 4


def test_small_batches_of_versions_are_written_in_few_files(spark, scratch):
    root = os.path.join(scratch, "stream_drop_small")
    os.makedirs(os.path.join(root, "landing"))
    layout = ls.StreamLayout(os.path.join(scratch, "stream_out_small"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        for day in (1, 2):
            _drop(root, f"stt_{day}.csv", "".join(f"N{i},2025-12-0{day},K{i},{day},C\n" for i in range(300)))
            ls.start_versions_stream(ls.landing_file_stream(spark, root), layout, "2025-12-01T18:00:00Z").awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    for log in (layout.latest_changes, layout.mart_deltas):
        for batch in ("batch_id=0", "batch_id=1"):
            assert 1 <= sum(name.endswith(".parquet") for name in os.listdir(os.path.join(log, batch))) <= 4
    assert not [name for name in os.listdir(layout.root) if name.startswith("_batch-")]
    assert {(r.amount, r.source_file) for r in ls.latest_versions(spark, layout).collect()} == {(2, "stt_2.csv")}
