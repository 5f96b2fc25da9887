"""Quarantine reruns, publishing with definitions kept, and in-place merges."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators import quality, versions
from salesflow.plans import jobs
from salesflow.schema import STANDARD_SCHEMA
from salesflow.sinks.files import overwrite_parquet, quarantine_trend, read_quarantine, upsert_parquet, write_quarantine
from salesflow.sinks.tables import PublishError, holds, publish_tables, replace_warehouse_rows
from tests.fixtures import GOLDEN_AS_OF, golden_raw


@pytest.fixture
def std_path(spark, scratch):
    path = os.path.join(scratch, "std")
    jobs.standardize_job(spark, golden_raw(spark), path)
    return path


def test_validate_rerun_replaces_only_its_date(spark, scratch, std_path):
    root, clean = os.path.join(scratch, "q"), os.path.join(scratch, "clean")
    jobs.validate_job(spark, std_path, clean, root, "2024-03-05 00:00:00", run_date="2024-03-05")
    before_other = read_quarantine(spark, root, "2024-03-05", "future_date").count()
    # A stopped attempt for the later date left sets from another clock.
    flagged = quality.flag_rows(spark.read.parquet(std_path), "2020-01-01 00:00:00")
    write_quarantine(spark, quality.violations(flagged, quality.row_rules(quality.invoice_rules())), {},
                     root, "2024-06-01", ["future_date", "null_rows"], STANDARD_SCHEMA)
    counts = jobs.validate_job(spark, std_path, clean, root, GOLDEN_AS_OF, run_date="2024-06-01")
    assert counts["future_date"] == 1 and counts["duplicate_invoice"] == 2
    assert read_quarantine(spark, root, "2024-06-01", "future_date").count() == 1
    assert read_quarantine(spark, root, "2024-03-05", "future_date").count() == before_other
    assert counts["clean"] == 8


def test_rules_without_hits_get_empty_sets(spark, scratch, std_path):
    root = os.path.join(scratch, "q")
    jobs.validate_job(spark, std_path, os.path.join(scratch, "c"), root, GOLDEN_AS_OF,
                      rules=[r for r in quality.invoice_rules() if r.name != "future_date"] +
                      [quality.Rule("never", quality.REJECT, lambda _a: F.lit(False))])
    never = read_quarantine(spark, root, "2024-06-01", "never")
    assert never.count() == 0 and never.columns == STANDARD_SCHEMA.fieldNames()


def test_quarantine_trend_counts_empty_sets_and_changes(spark, scratch, std_path):
    root = os.path.join(scratch, "trend")
    early = jobs.validate_job(spark, std_path, os.path.join(scratch, "tc"), root, "2020-01-01 00:00:00")
    late = jobs.validate_job(spark, std_path, os.path.join(scratch, "tc"), root, "2090-01-01 00:00:00")
    found = {(str(r.run_date), r.rule): (r.row_count, r.change) for r in quarantine_trend(spark, root).collect()}
    assert late["future_date"] < early["future_date"]
    assert found == {("2020-01-01", r): (early[r], None) for r in quality.RULE_NAMES} | {
        ("2090-01-01", r): (late[r], late[r] - early[r]) for r in quality.RULE_NAMES
    }


def test_publish_keeps_definitions_and_skips_mismatched_targets(spark, scratch):
    db = "test_publish_db"
    jobs.ensure_database(spark, db, os.path.join(scratch, "wh"))
    good = spark.createDataFrame([("a", 1.0), ("b", None)], "k string, v double")
    spark.sql(f"CREATE TABLE {db}.good (v double, k string) USING parquet TBLPROPERTIES ('team' = 'sales')")
    spark.sql(f"CREATE TABLE {db}.bad (k string, v int) USING parquet")
    spark.sql(f"INSERT INTO {db}.bad VALUES ('keep', 1)")
    with pytest.raises(PublishError) as err:
        publish_tables(spark, {"good": good, "bad": good}, db)
    assert "bad" in err.value.mismatched
    assert spark.table(f"{db}.bad").count() == 1
    assert sorted(spark.table(f"{db}.good").collect(), key=str) == sorted([(1.0, "a"), (None, "b")], key=str)
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {db}.good").collect()}
    assert props.get("team") == "sales"
    assert publish_tables(spark, {"good": good}, db) == {"good": 2}


def test_upsert_is_idempotent(spark, scratch):
    from salesflow.operators.standardize import standardize

    clean = quality.validate(standardize(golden_raw(spark)), GOLDEN_AS_OF)
    target = os.path.join(scratch, "target")
    old = clean.where(F.col("invoice_id").isin("A01", "A02")).withColumn("quantity", F.lit(99))
    extra = old.where("invoice_id = 'A01'").withColumn("invoice_id", F.lit("Z99"))
    overwrite_parquet(old.unionByName(extra), target)
    n1 = upsert_parquet(spark, clean, target, versions.merge_invoices)
    first = sorted(spark.read.parquet(target).collect(), key=str)
    n2 = upsert_parquet(spark, clean, target, versions.merge_invoices)
    assert n1 == n2 == 9
    assert sorted(spark.read.parquet(target).collect(), key=str) == first
    assert spark.read.parquet(target).where("invoice_id = 'A01'").first().quantity == 2


def test_partitioned_upsert_rewrites_only_touched_months(spark, scratch):
    from salesflow.operators.standardize import standardize

    clean = versions.with_invoice_month(quality.validate(standardize(golden_raw(spark)), GOLDEN_AS_OF))
    target = os.path.join(scratch, "by_month")
    overwrite_parquet(clean.where("invoice_id <> 'A06'"), target, partition_by=["invoice_month"])
    before = {p: sorted(os.listdir(os.path.join(target, p))) for p in os.listdir(target) if p.startswith("invoice_month=")}
    # A06 is new (June); A02 (January) changes quantity.
    source = clean.where("invoice_id = 'A06'").unionByName(
        clean.where("invoice_id = 'A02'").withColumn("quantity", F.lit(7))
    )
    n = upsert_parquet(spark, source, target, versions.merge_invoices, partition_col="invoice_month")
    out = spark.read.parquet(target)
    assert n == out.count() == clean.count()
    assert out.where("invoice_id = 'A02'").first().quantity == 7
    after = {p: sorted(os.listdir(os.path.join(target, p))) for p in os.listdir(target) if p.startswith("invoice_month=")}
    assert after["invoice_month=2024-02"] == before["invoice_month=2024-02"]
    assert after["invoice_month=none"] == before["invoice_month=none"]
    assert after["invoice_month=2024-01"] != before["invoice_month=2024-01"]
    assert "invoice_month=2024-06" in after


def test_upsert_moves_an_invoice_out_of_a_month_that_ends_empty(spark, scratch):
    from salesflow.operators.standardize import standardize

    clean = versions.with_invoice_month(quality.validate(standardize(golden_raw(spark)), GOLDEN_AS_OF))
    target = os.path.join(scratch, "moving")
    one = clean.where("invoice_id = 'A02'")
    overwrite_parquet(one.withColumn("invoice_month", F.lit("none")).unionByName(clean.where("invoice_id = 'A06'")), target, partition_by=["invoice_month"])
    for _ in range(2):
        assert upsert_parquet(spark, one, target, versions.merge_invoices, partition_col="invoice_month") == 2
        rows = spark.read.parquet(target).select("invoice_id", "invoice_month").collect()
        assert sorted(map(tuple, rows)) == [("A02", "2024-01"), ("A06", "2024-06")]


def test_daily_run_stops_at_the_first_failure(spark, scratch):
    db = "test_daily_db"
    jobs.ensure_database(spark, db, os.path.join(scratch, "wh"))
    spark.sql(f"CREATE TABLE {db}.sales_by_month (year string) USING parquet")
    layout = jobs.Layout(os.path.join(scratch, "pipe"))
    with pytest.raises(PublishError) as err:
        jobs.daily_run(spark, golden_raw(spark), layout, db, GOLDEN_AS_OF)
    assert set(err.value.mismatched) == {"sales_by_month"}
    assert spark.read.parquet(layout.clean).count() == 8
    assert spark.read.parquet(layout.gold("sales_by_month")).count() == 4
    assert spark.table(f"{db}.invoices").count() == 8
    assert spark.table(f"{db}.sales_by_month").count() == 0


def test_warehouse_load_checks_every_target_before_changing_any(spark, scratch):
    for db in ("test_wh_a", "test_wh_b"):
        jobs.ensure_database(spark, db, os.path.join(scratch, db))
    spark.sql("CREATE TABLE test_wh_a.wide (N decimal(12, 0), k string) USING parquet")
    spark.sql("CREATE TABLE test_wh_b.narrow (k string, n smallint) USING parquet")
    spark.sql("INSERT INTO test_wh_a.wide VALUES (1, 'old')")
    rows = spark.createDataFrame([("a", 5), ("b", None)], "k string, n int")
    for targets in ({"x": "test_wh_a.wide", "y": "test_wh_b.narrow"}, {"x": "test_wh_a.wide", "y": "test_wh_a.WIDE"}):
        with pytest.raises(PublishError):
            replace_warehouse_rows(spark, {"x": rows, "y": rows}, targets)
        assert [r.k for r in spark.table("test_wh_a.wide").collect()] == ["old"]
    assert replace_warehouse_rows(spark, {"x": rows}, {"x": "test_wh_a.wide"}) == {"x": 2}
    assert {(r.k, r.N) for r in spark.table("test_wh_a.wide").collect()} == {("a", 5), ("b", None)}


def test_only_types_that_hold_every_value_fit():
    assert holds(T.DoubleType(), T.IntegerType()) and holds(T.LongType(), T.IntegerType())
    assert not holds(T.DoubleType(), T.LongType()) and not holds(T.FloatType(), T.DoubleType())
    assert holds(T.DecimalType(19, 0), T.LongType()) and not holds(T.DecimalType(19, 1), T.LongType())
