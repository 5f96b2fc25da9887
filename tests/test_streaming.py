"""Streaming jobs over a landing folder the test fills file by file."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesflow.operators import quality
from salesflow.operators.standardize import standardize
from salesflow.schema import FEED_COLUMNS, LANDING_COLUMNS, STANDARD_COLUMNS
from salesflow.streaming import jobs
from tests.fixtures import golden_raw, golden_rows
from tests.frames import assert_same_rows, spark_rows

SCHEMA = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", source_file string, landed_at timestamp"


def _land(folder, files):
    """Write each file's golden rows as one Parquet file, in landing order."""
    rows = golden_rows()
    names = sorted({r[-2] for r in rows})
    for order, name in enumerate(names):
        if name not in files:
            continue
        mine = [r for r in rows if r[-2] == name]
        cols = {c: pa.array([r[i] for r in mine], pa.string()) for i, c in enumerate(FEED_COLUMNS + ["source_file"])}
        cols["landed_at"] = pa.array([r[-1] for r in mine], pa.timestamp("us", tz="UTC"))
        path = os.path.join(folder, f"{order:03d}-{name}.parquet")
        pq.write_table(pa.table(cols), path)
        os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))
    return names


def _stream(spark, folder):
    return jobs.landed_stream(spark, folder, spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=1)


def _sorted(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


@pytest.fixture
def landing(scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    return folder


def test_standardize_stream_restart_is_exactly_once(spark, scratch, landing):
    names = sorted({r[-2] for r in golden_rows()})
    _land(landing, names[:1])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    jobs.standardize_stream(_stream(spark, landing), out, ckpt).awaitTermination()
    _land(landing, names[1:])
    jobs.standardize_stream(_stream(spark, landing), out, ckpt).awaitTermination()
    jobs.standardize_stream(_stream(spark, landing), out, ckpt).awaitTermination()
    cols = STANDARD_COLUMNS + LANDING_COLUMNS
    expected = standardize(golden_raw(spark), keep=LANDING_COLUMNS)
    assert_same_rows(spark_rows(spark.read.parquet(out).select(*cols)), spark_rows(expected.select(*cols)))


def test_first_invoice_and_copies(spark, scratch, landing):
    _land(landing, sorted({r[-2] for r in golden_rows()}))
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    jobs.first_invoice_stream(_stream(spark, landing), log, ckpt).awaitTermination()
    got = {r.invoice_id: r for r in jobs.read_update_log(spark, log, ["invoice_id"]).collect()}
    rows = [r for r in golden_rows() if r[0] is not None]
    assert set(got) == {r[0] for r in rows}
    b01 = [r for r in rows if r[0] == "B01"]
    first = min(b01, key=lambda r: r[-1])
    assert got["B01"].copies == 2 and got["B01"].landed_at.replace(tzinfo=None) <= max(r[-1] for r in b01).replace(tzinfo=None)
    assert got["B01"].source_file == first[-2]


def test_sales_by_month_counts_late_rows(spark, scratch, landing):
    _land(landing, sorted({r[-2] for r in golden_rows()}))
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    jobs.sales_by_month_stream(_stream(spark, landing), log, ckpt).awaitTermination()
    got = {(r.year, r.month): r for r in jobs.monthly_sales(spark, log).collect()}
    # Everything lands on 2024-06-01: January (A01, A02, A07) closed before, so late.
    assert got[(2024, 1)].late_rows == 3 and got[(2024, 1)].on_time_rows == 0
    assert got[(2024, 1)].monthly_sales is None
    assert got[(2024, 6)].on_time_rows == 2 and got[(2024, 6)].late_rows == 0
    # All landed on 2024-06-01, after January to March had closed; June has not.
    closed = jobs.closed_months(spark, log).collect()
    assert sorted((r.year, r.month) for r in closed) == [(2024, 1), (2024, 2), (2024, 3)]


def test_monthly_state_has_few_partitions(spark, scratch, landing):
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    before = spark.conf.get(jobs.PARTITIONS)
    _land(landing, {row[-2] for row in golden_rows()})
    jobs.sales_by_month_stream(_stream(spark, landing), log, ckpt).awaitTermination()
    partitions = [name for name in os.listdir(os.path.join(ckpt, "state", "0")) if name.isdigit()]
    assert len(partitions) == jobs.MONTH_PARTITIONS < int(before)
    assert spark.conf.get(jobs.PARTITIONS) == before


def test_each_month_is_emitted_once_when_it_closes(spark, scratch, landing):
    # Made-up files of one row each: (landing day, invoice date). March 7 and later lie past the close of January and February.
    files = [("2024-01-20", "2024-01-10"), ("2024-02-05", "2024-01-31"), ("2024-02-09", "2024-02-01"), ("2024-02-20", "2024-01-05"), ("2024-03-09", "2024-03-01"), ("2024-03-10", "2024-02-02")]
    values = {"UnitPrice": "10", "Quantity": "1", "Discount": "1", "ShippingCost": "0"}
    for order, (landed, sold) in enumerate(files):
        row = {c: values.get(c) for c in FEED_COLUMNS} | {"InvoiceNo": str(order), "InvoiceDate": f"{sold} 10:00", "source_file": f"{order}.csv"}
        table = pa.table({c: pa.array([v], pa.string()) for c, v in row.items()})
        at = pa.array([dt.datetime.fromisoformat(landed)], pa.timestamp("us", tz="UTC"))
        path = os.path.join(landing, f"{order}.parquet")
        pq.write_table(table.append_column("landed_at", at), path)
        os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    jobs.sales_by_month_stream(_stream(spark, landing), log, ckpt).awaitTermination()
    emitted = sorted((r.batch_id, r.year, r.month, r.monthly_sales, r.on_time_rows, r.late_rows) for r in jobs.closed_months(spark, log).collect())
    assert emitted == [(2, 2024, 1, 20.0, 2, 0), (4, 2024, 2, 10.0, 1, 0)]
    current = sorted(tuple(r) for r in jobs.monthly_sales(spark, log).collect())
    assert current == [(2024, 1, 20.0, 2, 1), (2024, 2, 10.0, 1, 1), (2024, 3, 10.0, 1, 0)]


def test_rule_counts_by_file(spark, scratch, landing):
    _land(landing, sorted({r[-2] for r in golden_rows()}))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    as_of = quality.as_of_column("2024-06-01 00:00:00")
    jobs.rule_counts_by_file_stream(_stream(spark, landing), out, ckpt, as_of).awaitTermination()
    got = _sorted(spark.read.parquet(out), ["source_file", "rule", "hits"])
    rules = quality.row_rules(quality.invoice_rules())
    flagged = quality.flag_rows(standardize(golden_raw(spark), keep=["source_file"]), as_of, rules)
    exp = (
        quality.violations(flagged, rules, columns=["source_file"])
        .groupBy("source_file", "rule").agg(F.count(F.lit(1)).alias("hits"))
    )
    assert got == _sorted(exp, ["source_file", "rule", "hits"])


def test_compacted_log_reads_the_same(spark, scratch, landing):
    names = sorted({r[-2] for r in golden_rows()})
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    _land(landing, names[:2])
    jobs.first_invoice_stream(_stream(spark, landing), log, ckpt).awaitTermination()
    before = jobs.read_update_log(spark, log, ["invoice_id"])
    cols = before.columns
    expected_mid = spark_rows(before.select(*cols))
    upto = jobs.compact_update_log(spark, log, ["invoice_id"])
    assert jobs.compact_update_log(spark, log, ["invoice_id"]) == upto
    assert_same_rows(spark_rows(jobs.read_update_log(spark, log, ["invoice_id"]).select(*cols)), expected_mid)
    _land(landing, names[2:])
    jobs.first_invoice_stream(_stream(spark, landing), log, ckpt).awaitTermination()
    after = jobs.read_update_log(spark, log, ["invoice_id"])
    b01 = after.where("invoice_id = 'B01'").first()
    assert b01.copies == 2
    assert after.count() == len({r[0] for r in golden_rows() if r[0] is not None})
