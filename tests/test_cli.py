"""The command line runs the pipeline and writes reports."""

import json
import os

from salesflow.__main__ import main
from salesflow.plans import reports


def test_daily_run_and_report(spark, sf_small, scratch, capsys):
    main([
        "daily-run", "--raw", os.path.join(sf_small, "invoice_raw.parquet"), "--root", os.path.join(scratch, "pipe"),
        "--database", "cli_test_db", "--as-of", "2026-01-01 00:00:00",
    ])
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts["standardized"] == spark.read.parquet(os.path.join(sf_small, "invoice_raw.parquet")).count()
    assert counts["warehouse.invoices"] == counts["clean"]
    out = os.path.join(scratch, "report")
    main(["report", "sales_by_country", "--tables", sf_small, "--out", out])
    assert spark.read.parquet(out).count() == reports.sales_by_country(spark, sf_small).count()
