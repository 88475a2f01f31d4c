"""JDBC extract and load logic, checked with stand-ins for the reader, writer and connection.

No database runs in these tests: the stand-ins record what would be sent.
"""

from __future__ import annotations

import pytest

from ledgerflow.sources import jdbc


class FakeFrame:
    def __init__(self, log):
        self.log = log
        self.write = FakeWriter(log)
        self.sparkSession = None

    def observe(self, observation, *cols):
        self.log.append(("observe",))
        return self


class FakeReader:
    def __init__(self, log):
        self.log = log

    def format(self, name):
        self.log.append(("format", name))
        return self

    def option(self, key, value):
        self.log.append(("option", key, value))
        return self

    def load(self):
        self.log.append(("load",))
        return FakeFrame(self.log)


class FakeWriter(FakeReader):
    def mode(self, name):
        self.log.append(("mode", name))
        return self

    def save(self):
        self.log.append(("save",))


class FakeSpark:
    def __init__(self, log):
        self.read = FakeReader(log)

        class Context:
            defaultParallelism = 8
        self.sparkContext = Context()


class FakeObservation:
    def __init__(self, name):
        self.get = {"rows": 3}


class FakeResult:
    def __init__(self, found):
        self.found = found

    def next(self):
        return self.found


class FakeConnection:
    def __init__(self, log, exists=True, fail_on=None):
        self.log, self.exists, self.fail_on = log, exists, fail_on

    def setAutoCommit(self, flag):
        self.log.append(("autocommit", flag))

    def createStatement(self):
        conn = self

        class Statement:
            def executeUpdate(self, sql):
                conn.log.append(("sql", sql))
                if conn.fail_on and conn.fail_on in sql:
                    raise RuntimeError("statement failed")
        return Statement()

    def getMetaData(self):
        conn = self

        class Meta:
            def getTables(self, catalog, schema, name, types):
                return FakeResult(conn.exists)
        return Meta()

    def commit(self):
        self.log.append(("commit",))

    def rollback(self):
        self.log.append(("rollback",))

    def close(self):
        self.log.append(("close",))


def test_scan_jdbc_reads_in_ranges_with_zone_less_timestamps(spark, monkeypatch):
    log = []
    monkeypatch.setattr(jdbc, "Observation", FakeObservation)
    frame, observation = jdbc.scan_jdbc(FakeSpark(log), "jdbc:postgresql://db/dwh", "dmart.billing",
                                        {"user": "reader"}, partition_column="stt_count",
                                        lower_bound=0, upper_bound=1000, num_partitions=16)
    options = {entry[1]: entry[2] for entry in log if entry[0] == "option"}
    assert options == {"url": "jdbc:postgresql://db/dwh", "dbtable": "dmart.billing", "preferTimestampNTZ": "true",
                       "user": "reader", "partitionColumn": "stt_count", "lowerBound": "0",
                       "upperBound": "1000", "numPartitions": "16"}
    assert ("observe",) in log and observation.get["rows"] == 3


def test_write_jdbc_loads_a_side_table_then_swaps_in_one_transaction(monkeypatch):
    log = []
    conn = FakeConnection(log)
    monkeypatch.setattr(jdbc, "Observation", FakeObservation)
    monkeypatch.setattr(jdbc, "_connection", lambda spark, url, props: conn)
    rows = jdbc.write_jdbc(FakeFrame(log), "jdbc:postgresql://db/dwh", "dmart.billing", {"user": "loader"})
    assert rows == 3
    side = next(entry[2] for entry in log if entry[0] == "option" and entry[1] == "dbtable")
    assert side.startswith("dmart.billing__incoming_")
    assert ("mode", "errorifexists") in log
    statements = [entry[1] for entry in log if entry[0] == "sql"]
    assert statements == ["DROP TABLE dmart.billing", f"ALTER TABLE {side} RENAME TO billing"]
    assert log.index(("autocommit", False)) < log.index(("commit",)) and log[-1] == ("close",)


def test_write_jdbc_rolls_back_a_failed_swap(monkeypatch):
    log = []
    conn = FakeConnection(log, exists=False, fail_on="RENAME")
    monkeypatch.setattr(jdbc, "Observation", FakeObservation)
    monkeypatch.setattr(jdbc, "_connection", lambda spark, url, props: conn)
    with pytest.raises(RuntimeError):
        jdbc.write_jdbc(FakeFrame(log), "jdbc:derby:memory:x", "billing", family="derby")
    statements = [entry[1] for entry in log if entry[0] == "sql"]
    assert len(statements) == 1 and statements[0].startswith("RENAME TABLE billing__incoming_")
    assert ("rollback",) in log and ("commit",) not in log and log[-1] == ("close",)
