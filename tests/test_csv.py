"""Header-bound CSV folder reading against Python's csv module."""

import csv
import os
import subprocess
import sys

from salesflow.plans import csv_jobs
from salesflow.schema import FEED_COLUMNS
from salesflow.sources import csv_files

# Made-up landed files: shuffled headers, a byte-order mark, an extra
# column, quoted commas and doubled quotes, short and long lines, blank
# lines and a repeated header.
HEADER_A = ",".join(FEED_COLUMNS)
HEADER_B = ",".join(reversed(FEED_COLUMNS)) + ",Notes"
ROW_A = ["I1", "S1", '"Mug, large"', "Home", "2", "2024-01-05 10:00", "10.00", "C1", "FR", "0.25", "Card",
         "5.00", "Online", "Not Returned", "DHL", "Paris", "Low"]
FILES = {
    "a.csv": [
        "﻿" + HEADER_A,
        ",".join(ROW_A),
        ",".join(["I2", "S2", '"He said ""hi"""', "Tech", " 3", "bad", "", "C2", "DE", "0.5", "Cash", "1", "Store",
                  "Returned", "UPS", "Berlin", "High"]),
        "",
        HEADER_A,
        "I3,S3,Pen",
        ",".join(ROW_A[:-1] + ["Low", "extra"]),
    ],
    "b.csv": [
        HEADER_B,
        ",".join(list(reversed(ROW_A)) + ["note, quoted?"]),
        ",".join(reversed(["I5", "S5", " padded ", "Toys", "1", "2024-02-01", "1.00", "C5", "UK", "0", "PayPal",
                           "2.00", "Online", "Not Returned", "DHL", "Leeds", "Medium"])) + ',"n"',
    ],
}


def _write(folder):
    for name, lines in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines))


def _expected():
    rows, bad = [], []
    for name, lines in FILES.items():
        header = next(csv.reader([lines[0].lstrip("﻿")]))
        for no, line in enumerate(lines[1:], start=2):
            if line.strip() == "" or line.lstrip("﻿") == lines[0].lstrip("﻿"):
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(header):
                bad.append((name, no, len(header), len(fields)))
            rec = []
            for col in FEED_COLUMNS:
                i = header.index(col) if col in header else None
                v = fields[i] if i is not None and i < len(fields) else None
                rec.append(v if v != "" else None)
            rows.append(tuple(rec) + (name, no))
    return rows, bad


def test_scan_binds_each_file_by_its_header(spark, scratch):
    _write(scratch)
    got = [tuple(r) for r in csv_jobs.scan_folder(spark, scratch).collect()]
    rows, _ = _expected()
    assert sorted(got, key=str) == sorted(rows, key=str)


def test_long_quoted_field_and_file_name_with_spaces(spark, scratch):
    text = 'a,""b"" ' * 20_000
    with open(os.path.join(scratch, "may 1+2.csv"), "w", encoding="utf-8") as fh:
        fh.write(f'InvoiceNo,Description\nI1,"{text}"')
    row = csv_jobs.scan_folder(spark, scratch).first()
    assert row.Description == text.replace('""', '"') and row.source_file == "may 1+2.csv"


def test_malformed_lines(spark, scratch):
    _write(scratch)
    data = csv_files.numbered_data_lines(csv_files.read_lines(spark, scratch))
    got = sorted(tuple(r) for r in csv_files.malformed_lines(data).collect())
    _, bad = _expected()
    assert got == sorted(bad)


def test_standardize_folder_keeps_every_line(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    _write(folder)
    out = csv_jobs.standardize_folder(spark, folder, os.path.join(scratch, "out"))
    assert out.count() == len(_expected()[0])
    assert out.columns[-2:] == ["source_file", "line_no"]
    row = out.where("invoice_id = 'I2'").first()
    assert row.product_description == 'He said "hi"' and row.quantity == 3 and row.invoice_ts is None


def test_a_line_does_not_carry_its_file(spark, scratch):
    _write(scratch)
    plan = csv_jobs.scan_folder(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    generate = next(line for line in plan.splitlines() if "Generate posexplode" in line)
    carried = generate.split("), [", 1)[1].split("]")[0]
    assert "header" in carried and "lines" not in carried


READ_IN_A_SMALL_HEAP = """
import sys
from salesflow.plans import csv_jobs
from salesflow.session import build_session
spark = build_session("local[2]", **{"spark.driver.memory": "1g"})
csv_jobs.scan_folder(spark, sys.argv[1]).write.parquet(sys.argv[2])
"""


def test_a_large_file_fits_into_a_small_heap(spark, scratch):
    # 100,000 copies of one made-up line of 200 bytes.
    line = ",".join(ROW_A) + "," + "x" * (199 - len(",".join(ROW_A)))
    with open(os.path.join(scratch, "large.csv"), "w", encoding="utf-8") as fh:
        fh.write(f"{HEADER_A},Notes\n" + f"{line}\n" * 100_000)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")} | {"PYTHONPATH": root}
    out = os.path.join(scratch, "out")
    subprocess.run([sys.executable, "-c", READ_IN_A_SMALL_HEAP, os.path.join(scratch, "large.csv"), out], env=env, check=True, timeout=300)
    rows = spark.read.parquet(out)
    assert rows.count() == 100_000 and rows.distinct().count() == 100_000
    assert rows.drop("line_no").distinct().count() == 1
