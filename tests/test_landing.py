"""Landing store: listing, routing, CSV and workbook parsing, staging."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import landing_jobs, staging
from ledgerflow.plans.mart import billing_mart
from ledgerflow.plans.refine import refine_transactions
from ledgerflow.schema import LANDING_FILE_SCHEMA
from ledgerflow.session import read_table
from ledgerflow.sources import landing
from ledgerflow.sources.csv_text import RECORD_PATTERN, csv_headers, csv_records
from ledgerflow.sources.excel import excel_records

from tests.xlsx_writer import DateCell, build_workbook

ARRIVED = dt.datetime(2025, 12, 1, 8, 0)


def file_table(spark, files: dict[str, bytes | str]):
    rows = []
    for path, content in files.items():
        data = content.encode("utf-8") if isinstance(content, str) else content
        rows.append((path, path.rsplit("/", 1)[-1], len(data), ARRIVED, bytearray(data)))
    return spark.createDataFrame(rows, LANDING_FILE_SCHEMA)


def python_csv(content: bytes) -> tuple[list, list]:
    text = content.decode("utf-8")
    if text.startswith("\ufeff"):
        text = text[1:]
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return (records[0] if records else []), records[1:]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_csv_parser_matches_python_csv(spark, data_root, folder):
    files = read_table(spark, os.path.join(data_root, folder), "stt_file")
    csv_files = landing.readable(files).where(F.lower("file_name").endswith(".csv"))
    parsed = {}
    for r in csv_records(csv_files).collect():
        parsed.setdefault(r.file_path, []).append((r.row_no, list(r.header), list(r.fields)))
    for f in csv_files.collect():
        header, records = python_csv(bytes(f.content))
        got = sorted(parsed.get(f.file_path, []))
        assert [g[2] for g in got] == records, f.file_path
        assert all(g[1] == header for g in got)


def test_csv_edge_cases(spark):
    # Made-up file contents exercising the CSV dialect.
    content = ('\ufeffnumber,note,amount\r\n'
               'A1,"a""b,c",1\r\n'
               'A2,"line one\r\nline two",2\r\n'
               '\r\n'
               'A3,, 3 \r\n'
               'A4,NA,4')
    files = file_table(spark, {"landing/x.csv": content, "landing/empty_body.csv": "number,amount\n"})
    got = sorted((r.file_name, r.row_no, list(r.header), list(r.fields)) for r in csv_records(files).collect())
    assert got == [
        ("x.csv", 1, ["number", "note", "amount"], ["A1", 'a"b,c', "1"]),
        ("x.csv", 2, ["number", "note", "amount"], ["A2", "line one\r\nline two", "2"]),
        ("x.csv", 3, ["number", "note", "amount"], ["A3", "", " 3 "]),
        ("x.csv", 4, ["number", "note", "amount"], ["A4", "NA", "4"]),
    ]


def test_more_fields_than_header_fails(spark):
    files = file_table(spark, {"landing/wide.csv": "a,b\n1,2,3\n"})
    with pytest.raises(Exception, match="more fields than header"):
        staging.scan_landing_text(files).collect()


def test_values_bind_by_header_name(spark):
    files = file_table(spark, {"landing/a.csv": "x,y\n1,2\n", "landing/b.csv": "y,x,z\n3,4,5\n"})
    text = staging.scan_landing_text(files)
    assert text.columns[-4:] == ["x", "y", "z", "source_file"]
    got = sorted(tuple(r) for r in text.select("x", "y", "z", "source_file").collect())
    assert got == [("1", "2", None, "a.csv"), ("4", "3", "5", "b.csv")]
    assert text.select("number").distinct().collect()[0][0] is None


def test_listing_and_routing(spark):
    names = ["landing/A.CSV", "landing/b.XLSX", "landing/c.txt", "landing/d.csv.gz", "landing/.e.csv",
             "landing/sub/f.csv", "landing/_g.csv", "landing/h.xls", "other/i.csv"]
    files = file_table(spark, {n: "number\n" for n in names})
    listed = landing.route_by_extension(landing.scan_folder(files))
    formats = {r.file_name: r.format for r in listed.collect()}
    assert formats == {"A.CSV": "csv", "b.XLSX": "excel", "c.txt": "unsupported", "d.csv.gz": "unsupported",
                       "_g.csv": "csv", "h.xls": "excel"}
    reasons = {r.file_path: r.reason for r in landing.skipped_files(files).collect()}
    assert reasons == {"landing/c.txt": "unsupported", "landing/d.csv.gz": "unsupported",
                       "landing/.e.csv": "hidden", "landing/sub/f.csv": "subfolder",
                       "landing/h.xls": "unsupported", "other/i.csv": "outside"}


def test_workbook_reader(spark):
    first = [["number", "amount", "client_code", "date"],
             ["A1", 12500.0, "K1", "2025-12-01"],
             ["A2", 2.5, None, "2025-12-02"],
             [None, None, None, None],
             ["A3", -3.25, "K3", None]]
    second = [["other"], ["ignored"]]
    files = file_table(spark, {"landing/w.xlsx": build_workbook([first, second])})
    got = sorted((r.row_no, list(r.header), list(r.fields)) for r in excel_records(files).collect())
    header = ["number", "amount", "client_code", "date"]
    assert got == [
        (1, header, ["A1", "12500", "K1", "2025-12-01"]),
        (2, header, ["A2", "2.5", None, "2025-12-02"]),
        (3, header, []),
        (4, header, ["A3", "-3.25", "K3"]),
    ]


def test_real_workbooks_have_business_headers(spark, small_dir):
    files = read_table(spark, small_dir, "stt_file")
    heads = staging.landing_headers(files, formats=("excel",)).collect()
    assert heads and all({"number", "date", "amount"} <= set(h.header) for h in heads)


# The golden landing folder, made up for the tests: four CSV files plus two files that give no rows.
GOLDEN = {
    "landing/stt_1.csv": ("number,date,client_code,amount,client_type\n"
                          "A1,2025-12-01,K1,100,C\nA2,2025-12-01,K1,50,C\nA3,2025-12-01,K1,70,V\n"
                          "A4,2025-12-01,K2,30,C\nA5,2025-12-02,K2,40,X\nA6,2025-12-02,NA,10,C\n"
                          ",2025-12-02,K2,10,C\n"),
    "landing/stt_10.csv": ("client_type,amount,number,date,client_code,note\n"
                           "C,999,A1,2025-12-01,K1,loses to stt_2\n"
                           "C,,A2,2025-12-01,K1,incomplete so the older A2 survives\n"
                           "V,35,A4,2025-12-02,K2,moves to another date and type\n"),
    "landing/stt_2.CSV": ("number,date,client_code,amount,client_type\n"
                          "A1,2025-12-01,K1,120,C\nA7,12/03/2025,ABCDEFGHIJKLMNOPQRSTUV,2.5,C\n"
                          "A8,2025-12-03,ABCDEFGHIJKLMNOPQRSTXY,3.5,C\nA9,2025-12-03,K3,-20,V\n"
                          "A10,2025-12-03,K3,5,c\n"),
    "landing/stt_3.csv": "number,date,client_code,amount\nA3,2025-12-01,K1,1\n",
    "landing/notes.txt": "not data\n",
    "landing/old/stt_9.csv": "number,date,client_code,amount,client_type\nZ,2025-12-01,K9,1,C\n",
}


def test_golden_folder_end_to_end(spark, scratch):
    files = file_table(spark, GOLDEN)
    snapshot = os.path.join(scratch, "golden", "stt_staged")
    report = staging.stage_folder(files, snapshot)
    assert report.rows_written == 16 and report.files_read == 4 and report.files_skipped == 2
    staged = spark.read.parquet(snapshot)
    refined = refine_transactions(staged, "2025-12-01T18:00:00Z")
    assert refined.count() == 12
    mart = billing_mart(refined, "2025-12-01T18:00:00Z")
    got = [(r.date.isoformat(), r.client_code, r.stt_count, r.debit, r.credit) for r in mart.collect()]
    by_day = sorted(got, key=lambda t: (t[0], t[1], str(t[3]), str(t[4])))
    assert by_day == sorted([
        ("2025-12-01", "K1", 2, 170, None), ("2025-12-01", "K1", 1, None, 70),
        ("2025-12-02", "K2", 1, None, 35), ("2025-12-02", "K2", 1, None, None),
        ("2025-12-03", "ABCDEFGHIJKLMNOPQRST", 2, 6, None), ("2025-12-03", "K3", 1, None, -20),
        ("2025-12-03", "K3", 1, None, None),
    ], key=lambda t: (t[0], t[1], str(t[3]), str(t[4])))
    assert [(g[0], g[1]) for g in got] == sorted((g[0], g[1]) for g in got)


def test_no_usable_file_keeps_the_snapshot(spark, scratch):
    snapshot = os.path.join(scratch, "keep", "stt_staged")
    staging.stage_folder(file_table(spark, {"landing/a.csv": "number\nA1\n"}), snapshot)
    assert staging.stage_folder(file_table(spark, {"landing/a.txt": "x"}), snapshot) is None
    assert [r.number for r in spark.read.parquet(snapshot).collect()] == ["A1"]


def test_header_only_file_replaces_with_no_rows(spark, scratch):
    snapshot = os.path.join(scratch, "headeronly", "stt_staged")
    staging.stage_folder(file_table(spark, {"landing/a.csv": "number\nA1\n"}), snapshot)
    report = staging.stage_folder(file_table(spark, {"landing/a.csv": "number,amount\n"}), snapshot)
    assert report.rows_written == 0 and spark.read.parquet(snapshot).count() == 0


def test_rows_per_file_and_header_inventory(spark):
    files = file_table(spark, GOLDEN)
    per_file = {r.source_file: (r.rows, r.complete) for r in landing_jobs.rows_per_file(files).collect()}
    assert per_file == {"stt_1.csv": (7, 5), "stt_10.csv": (3, 2), "stt_2.CSV": (5, 5), "stt_3.csv": (1, 0)}
    inv = {r.header: (r.files, r.data_rows) for r in landing_jobs.header_inventory(files).collect()}
    assert inv["number,date,client_code,amount,client_type"] == (2, 12)
    assert inv["number,date,client_code,amount"] == (1, 1)


def test_append_new_files_adds_only_unknown_names(spark, scratch):
    files = file_table(spark, GOLDEN)
    snapshot = os.path.join(scratch, "append", "stt_staged")
    staging.stage_folder(file_table(spark, {k: v for k, v in GOLDEN.items() if "stt_1.csv" in k}), snapshot)
    combined, _ = landing_jobs.append_new_files(spark.read.parquet(snapshot), files)
    assert combined.count() == 16
    again, transient = landing_jobs.append_new_files(combined, files)
    assert transient is None and again.count() == 16


def test_read_landing_folder(spark, scratch):
    root = os.path.join(scratch, "folder")
    os.makedirs(os.path.join(root, "landing", "old"))
    for rel, text in [("landing/a b+c%.csv", "number\nA1\n"), ("landing/old/z.csv", "number\nZ\n")]:
        with open(os.path.join(root, rel), "w") as fh:
            fh.write(text)
    files = landing.read_landing_folder(spark, root)
    assert sorted(r.file_path for r in files.collect()) == ["landing/a b+c%.csv", "landing/old/z.csv"]
    rows = staging.scan_landing_text(files).collect()
    assert [(r.number, r.source_file) for r in rows] == [("A1", "a b+c%.csv")]


def test_late_landing_files(spark):
    # Made-up files and arrival times.
    rows = [
        ("landing/on_time.csv", "number,date\nA1,2025-12-01\nA2,12/3/2025\n", dt.datetime(2025, 12, 5, 9, 0)),
        ("landing/late.csv", "number,date\nB1,2025-11-20\nB2,bad\nB3,NA\n", dt.datetime(2025, 12, 5, 9, 0)),
        ("landing/old/late.csv", "number,date\nC1,2025-01-01\n", dt.datetime(2025, 12, 5, 9, 0)),
    ]
    files = spark.createDataFrame(
        [(p, p.rsplit("/", 1)[-1], len(c), m, bytearray(c.encode())) for p, c, m in rows], LANDING_FILE_SCHEMA)
    got = [(r.source_file, r.latest_date, r.days_late, r.rows) for r in landing_jobs.late_landing_files(files).collect()]
    assert got == [("late.csv", dt.date(2025, 11, 20), 15, 3)]


def test_workbook_date_styled_cells(spark):
    # 45992 is 2025-12-01 in the 1900 date system; .25 adds six hours.
    sheet = [["number", "date"], ["A1", DateCell(45992)], ["A2", DateCell(45992.25)], ["A3", 45992]]
    files = file_table(spark, {"landing/d.xlsx": build_workbook([sheet])})
    got = sorted((r.row_no, list(r.fields)) for r in excel_records(files).collect())
    assert got == [(1, ["A1", "2025-12-01"]), (2, ["A2", "2025-12-01 06:00:00"]), (3, ["A3", "45992"])]
    files = file_table(spark, {"landing/e.xlsx": build_workbook([sheet[:2]], date1904=True)})
    assert [list(r.fields) for r in excel_records(files).collect()] == [["A1", "2029-12-02"]]


def test_read_landing_folder_refuses_underscore_data_files(spark, scratch):
    root = os.path.join(scratch, "underscore")
    os.makedirs(os.path.join(root, "landing"))
    with open(os.path.join(root, "landing", "_x.csv"), "w") as fh:
        fh.write("number\nA1\n")
    with pytest.raises(ValueError, match="_x.csv"):
        landing.read_landing_folder(spark, root)


def split_records(spark, scratch, path):
    from ledgerflow.sources.csv_split import assemble_records, write_marked_lines
    return assemble_records(write_marked_lines(spark, path, os.path.join(scratch, f"lines-{uuid.uuid4().hex}")))


def test_large_csv_files_are_split_into_blocks(spark, scratch):
    root = os.path.join(scratch, "split_folder")
    os.makedirs(os.path.join(root, "landing"))
    # Made-up rows: quoted commas, doubled quotes, line breaks and blank lines inside quotes.
    text = "\ufeffnumber,note,amount\n"
    for i in range(400):
        if i % 7 == 0:
            text += f'A{i},"multi\nline ""{i}""\n\nend",{i}\n'
        elif i % 11 == 0:
            text += f'A{i},"a,b",{i}\n\n'
        else:
            text += f"A{i},plain {i},{i}\n"
    with open(os.path.join(root, "landing", "big.csv"), "w", newline="") as fh:
        fh.write(text)
    with open(os.path.join(root, "landing", "small.csv"), "w", newline="") as fh:
        fh.write("number,amount\nS1,1\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        parsed = staging.parse_landing_folder(spark, root)
        got = sorted((r.file_path, r.row_no, tuple(r.fields)) for r in parsed.data().collect())
        lines = spark.read.text(os.path.join(root, "landing", "big.csv")).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert lines > 10
    records = [r for r in csv.reader(io.StringIO(text[1:], newline="")) if r]
    want = sorted([("landing/big.csv", i + 1, tuple(r)) for i, r in enumerate(records[1:])]
                  + [("landing/small.csv", 1, ("S1", "1"))])
    assert got == want
    assert parsed.columns == list(staging.PREFERRED_ORDER)
    bad = os.path.join(root, "bad.csv")
    with open(bad, "w") as fh:
        fh.write('number,note\nA1,"open\nA2,x\n')
    with pytest.raises(ValueError, match="unbalanced quotes"):
        split_records(spark, scratch, bad)


def test_stage_landing_folder_writes_the_snapshot(spark, scratch):
    root = os.path.join(scratch, "stage_root")
    os.makedirs(os.path.join(root, "landing", "old"))
    for rel, text in GOLDEN.items():
        with open(os.path.join(root, rel), "w", newline="") as fh:
            fh.write(text)
    snapshot = os.path.join(scratch, "stage_root_out", "stt_staged")
    report = staging.stage_landing_folder(spark, root, snapshot)
    assert report.rows_written == 16 and report.files_read == 4 and report.files_skipped == 2
    mart = billing_mart(refine_transactions(spark.read.parquet(snapshot), "2025-12-01T18:00:00Z"))
    assert mart.count() == 7


def test_new_landing_files_reports_the_appended_files(spark, scratch):
    files = file_table(spark, GOLDEN)
    snapshot = os.path.join(scratch, "append_report", "stt_staged")
    staging.stage_folder(file_table(spark, {k: v for k, v in GOLDEN.items() if "stt_1.csv" in k}), snapshot)
    names = sorted(r.file_name for r in landing_jobs.new_landing_files(spark.read.parquet(snapshot), files).collect())
    assert names == ["stt_10.csv", "stt_2.CSV", "stt_3.csv"]


def test_append_to_snapshot_adds_files_once(spark, scratch):
    files = file_table(spark, GOLDEN)
    snapshot = os.path.join(scratch, "append_files", "stt_staged")
    staging.stage_folder(file_table(spark, {k: v for k, v in GOLDEN.items() if "stt_2.CSV" in k}), snapshot)
    before = sorted(os.listdir(snapshot))
    report = landing_jobs.append_to_snapshot(spark, snapshot, files)
    assert (report.files_appended, report.rows_appended) == (3, 11)
    assert spark.read.parquet(snapshot).count() == 16
    if not report.rewritten:
        assert set(before) <= set(os.listdir(snapshot))
    again = landing_jobs.append_to_snapshot(spark, snapshot, files)
    assert (again.files_appended, again.rows_appended) == (0, 0)
    assert spark.read.parquet(snapshot).count() == 16


def test_append_to_snapshot_appends_files_when_the_schema_fits(spark, scratch):
    first = {"landing/a.csv": "number,date,client_code,amount,client_type\nA1,2025-12-01,K1,1.5,C\n"}
    later = dict(first, **{"landing/b.csv": "client_type,amount,number,date,client_code\nV,2,B1,2025-12-02,K2\n"})
    snapshot = os.path.join(scratch, "append_fit", "stt_staged")
    staging.stage_folder(file_table(spark, first), snapshot)
    before = set(os.listdir(snapshot))
    report = landing_jobs.append_to_snapshot(spark, snapshot, file_table(spark, later))
    assert (report.files_appended, report.rows_appended, report.rewritten) == (1, 1, False)
    assert before < set(os.listdir(snapshot))
    got = sorted((r.number, r.amount, r.source_file) for r in spark.read.parquet(snapshot).collect())
    assert got == [("A1", 1.5, "a.csv"), ("B1", 2.0, "b.csv")]


def test_split_reading_keeps_crlf_inside_quotes(spark, scratch):
    # Made-up rows with CR LF line ends, blank lines and CR LF inside quoted fields.
    text = "number,note,amount\r\n"
    for i in range(120):
        text += f'A{i},"first\r\nsecond {i}",{i}\r\n' if i % 5 == 0 else f"A{i},n{i},{i}\r\n"
        if i % 9 == 0:
            text += "\r\n"
    path = os.path.join(scratch, "crlf_big.csv")
    with open(path, "w", newline="") as fh:
        fh.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        got = sorted((r.row_no, tuple(r.fields)) for r in split_records(spark, scratch, path).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    assert got == [(i + 1, tuple(r)) for i, r in enumerate(records[1:])]


def test_failed_staging_keeps_the_old_snapshot(spark, scratch):
    snapshot = os.path.join(scratch, "failed_stage", "stt_staged")
    staging.stage_folder(file_table(spark, {"landing/a.csv": "number\nA1\n"}), snapshot)
    # Made-up file with a data row wider than its header.
    broken = file_table(spark, {"landing/a.csv": "number\nA1\n", "landing/b.csv": "number\nB1,extra\n"})
    with pytest.raises(Exception, match="more fields than header"):
        staging.stage_folder(broken, snapshot)
    assert [r.number for r in spark.read.parquet(snapshot).collect()] == ["A1"]


def test_long_header_is_read_whole(spark):
    names = [f"column_é_{i}" for i in range(9002)]
    content = bytearray((",".join(names) + "\n1,2\n").encode())
    files = spark.createDataFrame([("a.csv", "a.csv", content)], "file_path string, file_name string, content binary")
    assert csv_headers(files).first().header == names


# Made-up files: names that need escaping in a URI, all three line ends, text after a closing quote, a lone header.
ODD_FILES = {
    "landing/stt 50%+é.csv": 'number,note\nA1,"12"" x" pipe\nA2,"one\r\ntwo"\n\nA3,"x" y "z"\n',
    "landing/cr.CSV": 'number,amount\rB1,1\rB2,2\r\rB3,3',
    "landing/crlf.csv": '\ufeffnumber,"amount"\r\nC1,"1,5"\r\n',
    "landing/lone.csv": "number,only_here\n",
    "landing/none.csv": "",
}


def test_a_folder_and_a_table_of_files_stage_the_same_rows(spark, scratch):
    root = os.path.join(scratch, "odd_names")
    os.makedirs(os.path.join(root, "landing"))
    for name, text in ODD_FILES.items():
        with open(os.path.join(root, name), "w", newline="", encoding="utf-8") as fh:
            fh.write(text)
    staging.stage_landing_folder(spark, root, os.path.join(root, "from_folder"))
    staging.stage_folder(file_table(spark, ODD_FILES), os.path.join(root, "from_table"))
    folder, table = (spark.read.parquet(os.path.join(root, n)) for n in ("from_folder", "from_table"))
    assert folder.schema == table.schema and "only_here" in folder.columns
    got = sorted((r.source_file, r.number, r.note, r.amount) for r in folder.collect())
    assert got == sorted((r.source_file, r.number, r.note, r.amount) for r in table.collect())
    assert [(r[0], r[1], r[2]) for r in got] == [
        ("cr.CSV", "B1", None), ("cr.CSV", "B2", None), ("cr.CSV", "B3", None), ("crlf.csv", "C1", None),
        ("stt 50%+é.csv", "A1", '12" x pipe'), ("stt 50%+é.csv", "A2", "one\r\ntwo"), ("stt 50%+é.csv", "A3", 'x y "z"')]


def test_workbook_values_beyond_the_header_fail(spark):
    book = build_workbook([[["number"], ["A1", "stray"]]])
    with pytest.raises(Exception, match="more fields than header"):
        landing_jobs.scan_excel(file_table(spark, {"landing/w.xlsx": book})).collect()


def test_text_of_a_file_is_cut_into_records_once(spark):
    files = spark.createDataFrame([("landing/a.csv", "a.csv", bytearray(b"x,y\n1,2\n3,4\n")), ("landing/b.csv", "b.csv", bytearray(b"x,y\n"))],
                                  "file_path string, file_name string, content binary")
    records = csv_records(files.repartition(2))
    assert sorted(tuple(r) for r in records.select("file_name", "row_no", "fields").collect()) == [("a.csv", 1, ["1", "2"]), ("a.csv", 2, ["3", "4"])]
    assert records._jdf.queryExecution().optimizedPlan().toString().count(RECORD_PATTERN) == 1
