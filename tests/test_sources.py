"""Raw recorder decoding and quarantine on small hand-made deliveries."""

from __future__ import annotations

import datetime as dt
from aerodrift.sources.extracts import asset_timeline
from aerodrift.sources.faults import clean_fault_log

# Invented deliveries for the tests; not real recorder output.
HEADER = ",DMU INTERNAL FLIGHT PHASE,COMPUTED AIRSPEED F/O,COMPUTED AIRSPEED CAPT"


def _file(file_id, text_lines, encoding="utf-8", crlf=False):
    out = []
    for i, t in enumerate(text_lines, start=1):
        b = t.encode(encoding) + (b"\r" if crlf else b"")
        out.append((file_id, "X-0001", i, bytearray(b)))
    return out


def _preamble():
    return ["导出,FDX", "机号,X-0001", "机型,T100", "航班号,ZZ1", "日期,20240101", "记录器,1", "采样率,1 Hz"]


def _deliveries(spark):
    good = _preamble() + [HEADER, ",,节,节", "23:59:58,5,248,250", "23:59:59,,NA,251",
                          "00:00:00,6,x,", "00:00:01,6,249,NaN", "00:00:02,7,249,252"]
    files = [
        (1, "X-0001", "X-0001_T100_ZZ1_1_20240101_235958.csv", dt.datetime(2024, 1, 2), 10),
        (2, "X-0001", "X-0001_T100_ZZ1_1_20240101_235958.csv", dt.datetime(2024, 1, 3), 10),
        (3, "X-0001", "X-0001_T100_ZZ2_1_20240101_995958.csv", dt.datetime(2024, 1, 2), 10),
        (4, "X-0001", "X-0001_T100_ZZ3_1_20240102_080000.csv", dt.datetime(2024, 1, 2), 10),
        (5, "X-0001", "X-0001_T100_ZZ4_1_20240102_090000.csv", dt.datetime(2024, 1, 2), 10),
        (6, "X-0001", "X-0001_T100_ZZ5_1_20240102_100000.csv", dt.datetime(2024, 1, 2), 10),
        (7, "x-0001 ", "X-0001_T100_ZZ6_1_20240102_110000.CSV.tmp", dt.datetime(2024, 1, 2), 10),
    ]
    lines = (_file(1, good, "gbk", crlf=True) + _file(1, good[:3], "gbk", crlf=True)
             + _file(2, good) + _file(3, good) + _file(4, _preamble())
             + _file(5, _preamble() + [",COMPUTED AIRSPEED CAPT", ",节", "08:00:00,250"])
             + _file(6, _preamble() + [HEADER, ",,,"]))
    f = spark.createDataFrame(files, "file_id long, folder string, file_name string, landed_at timestamp_ntz, size_bytes long")
    l_ = spark.createDataFrame(lines, "file_id long, folder string, line_no int, line binary")
    return f, l_


def test_timeline_repairs_stamps_and_drops_copies(spark):
    rows = [("q-k001 ", "20240101_235959.csv", 0, "1900-01-01 23:59:59", 1.0, 1.0, 0.5, dt.datetime(2024, 1, 2)),
            ("q-k001 ", "20240101_235959.csv", 0, "1900-01-01 23:59:59", 1.0, 1.0, 0.5, dt.datetime(2024, 1, 2)),
            ("q-k001 ", "20240101_235959.csv", 1, "1900-01-01  00:00:00 ", 1.0, 1.0, 0.7, dt.datetime(2024, 1, 2)),
            ("q-k001 ", "20240101_235959.csv", 2, "nan", 1.0, 1.0, 0.7, dt.datetime(2024, 1, 2)),
            ("q-k001 ", "20240101_235959.csv", 3, "1900-01-01", 1.0, 1.0, 0.7, dt.datetime(2024, 1, 2)),
            ("q-k001 ", "20240101_235959.csv", 4, "1900-01-01 00:00:02", 1.0, None, None, dt.datetime(2024, 1, 2))]
    ce = spark.createDataFrame(rows, "folder string, file_name string, row_no int, stamp string, ias_capt double, ias_fo double, ias_diff double, written_at timestamp_ntz")
    t = asset_timeline(ce).orderBy("ord").collect()
    assert [(r["asset_id"], r["row_idx"], r["ord"]) for r in t] == [("Q-K001", 0, 1), ("Q-K001", 1, 2)]
    assert t[1]["ts"] == dt.datetime(2024, 1, 2, 0, 0, 0)


def test_fault_log_collapses_reports(spark):
    rows = [(10, "Q-1 ", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5), "34-11", "ias split"),
            (5, "q-1", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3), "34-11", "ias split"),
            (7, "Q-1", None, dt.datetime(2024, 1, 3), "34-12", "x"),
            (8, "Q-1", None, dt.datetime(2024, 1, 4), "34-12", "x")]
    log = spark.createDataFrame(rows, "fault_id long, registration string, fault_ts timestamp_ntz, reported_at timestamp_ntz, ata_chapter string, description string")
    got = {r["fault_id"]: r["report_count"] for r in clean_fault_log(log).collect()}
    assert got == {5: 2, 7: 2}


def test_csv_and_parquet_tables_round_trip(spark):
    import tempfile

    from aerodrift.sources.tables import read_csv_table, write_table

    # Small made-up rows: a NULL number, text with a comma and a quote, and a repeated row.
    rows = [(1, "a", 1.5), (2, None, None), (3, 'x, "y"', -0.25), (3, 'x, "y"', -0.25)]
    schema = "k int, name string, v double"
    df = spark.createDataFrame(rows, schema)
    root = tempfile.mkdtemp(prefix="tables-")
    write_table(df, f"{root}/t_csv", fmt="csv")
    write_table(df, f"{root}/t_parquet")
    back = read_csv_table(spark, f"{root}/t_csv", schema=schema)
    assert sorted(map(str, (tuple(r)[:3] for r in back.collect()))) == sorted(map(str, rows))
    assert back.where("source_file IS NULL").count() == 0
    assert sorted(map(str, spark.read.parquet(f"{root}/t_parquet").collect())) == \
        sorted(map(str, df.collect()))
    picked = read_csv_table(spark, f"{root}/t_csv", schema=schema, columns=" v, k")
    assert picked.columns == ["v", "k", "source_file"]


def test_csv_cells_that_do_not_parse_become_null(spark):
    import tempfile

    from aerodrift.sources.tables import read_csv_table

    root = tempfile.mkdtemp(prefix="csv-junk-")
    with open(f"{root}/f.csv", "w") as fh:
        fh.write("k,v\n1,2.5\n2,junk\n")
    got = {r["k"]: r["v"] for r in read_csv_table(spark, root, schema="k int, v double").collect()}
    assert got == {1: 2.5, 2: None}


def test_recorder_folder_keeps_bytes_and_positions(spark, tmp_path):
    """Made-up files: GBK bytes, blank lines and a last line without its newline."""
    from aerodrift.sources.recorder_folder import read_recorder_folder
    place = tmp_path / "Q-1" / "7"
    place.mkdir(parents=True)
    (place / "a b.csv").write_bytes("\u98de\u673a,1\r\n\n\nx".encode("gbk"))
    (tmp_path / "Q-1" / "empty.csv").write_bytes(b"a\n\n")
    files, lines = read_recorder_folder(spark, str(tmp_path))
    names = {r["file_id"]: (r["folder"], r["file_name"]) for r in files.collect()}
    assert sorted(names.values()) == [("Q-1", "a b.csv"), ("Q-1", "empty.csv")]
    got = sorted((names[r["file_id"]][1], r["line_no"], bytes(r["line"])) for r in lines.collect())
    assert got == [("a b.csv", 1, "\u98de\u673a,1\r".encode("gbk")), ("a b.csv", 2, b""), ("a b.csv", 3, b""),
                   ("a b.csv", 4, b"x"), ("empty.csv", 1, b"a"), ("empty.csv", 2, b"")]
