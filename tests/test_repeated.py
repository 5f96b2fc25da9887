"""Rows whose invoice number occurs once are not shuffled, and results stay exact (made-up rows)."""

import pytest
from pyspark.sql import functions as F

from salesflow.operators import corrections, profiling, quality, versions
from salesflow.operators.repeated import perhaps_with_keys, without_keys
from salesflow.operators.standardize import standardize
from salesflow.schema import FEED_COLUMNS, LANDING_COLUMNS

AS_OF = "2026-01-01 00:00:00"


@pytest.fixture
def landed(spark):
    """Invoices 0 to 299, of which every tenth landed again a day later, and two rows without a number."""
    ids = spark.range(300).select(F.col("id").cast("string").alias("InvoiceNo"), F.lit(1).alias("day"))
    again = ids.where("InvoiceNo % 10 = 0").withColumn("day", F.lit(2))
    unnumbered = spark.range(2).select(F.lit(None).cast("string").alias("InvoiceNo"), F.lit(1).alias("day"))
    rows = ids.unionByName(again).unionByName(unnumbered)
    empty = {name: F.lit(None).cast("string") for name in FEED_COLUMNS if name != "InvoiceNo"}
    times = {"landed_at": F.timestamp_seconds(F.col("day") * 86_400), "source_file": F.concat(F.lit("f"), "day")}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more ids than can be broadcast
    yield rows.withColumns(empty | times).select(*FEED_COLUMNS, *LANDING_COLUMNS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _violations(std):
    flagged = quality.flag_rows(std, AS_OF)
    return quality.violations(quality.attach_key_rows(flagged, quality.key_stats(flagged))).where("rule = 'duplicate_invoice'")


CASES = {
    "violations": (lambda raw: _violations(standardize(raw)), 62),
    "clean": (lambda raw: quality.validate(standardize(raw), AS_OF), 270),
    "repeated ids": (lambda raw: profiling.duplicate_invoice_keys(standardize(raw, keep=LANDING_COLUMNS)), 31),
    "repeated rows": (profiling.repeated_feed_rows, 31),
    "latest versions": (lambda raw: versions.latest_invoice_version(standardize(raw, keep=LANDING_COLUMNS)), 300),
    "version history": (lambda raw: versions.invoice_version_history(standardize(raw, keep=LANDING_COLUMNS)), 330),
    "recovered": (lambda raw: corrections.recoverable_duplicates(standardize(raw, keep=LANDING_COLUMNS), AS_OF), 30),
}


@pytest.mark.parametrize("name", CASES)
def test_single_rows_stay_in_place(landed, capsys, name):
    function, expected = CASES[name]
    result = function(landed)
    result.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert result.count() == expected


def test_key_map_misses_no_key(spark):
    rows, keys = spark.range(20_000).select(F.col("id").cast("string").alias("k")), spark.range(0, 20_000, 7).select(F.col("id").cast("string").alias("k"))
    without, perhaps = without_keys(rows, ["k"], keys), perhaps_with_keys(rows, ["k"], keys)
    assert without.join(keys, "k", "left_semi").isEmpty()
    assert without.count() + perhaps.count() == 20_000
    assert perhaps.count() < 2_900  # 2,858 keys and hardly any others
