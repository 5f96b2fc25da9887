"""A star schema of the clean invoices, under keys that stay.

Layout under one root::

    keys/customers, keys/products    every id ever seen, with its key; only ever appended to
    customers, products, invoices    rewritten by each run

A stopped run is simply run again: ids that it gave keys to keep them, and the
other tables follow from the clean table and the keys.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.operators.customers import customer_dimension
from salesflow.operators.products import product_dimension
from salesflow.operators.quality import validate
from salesflow.operators.standardize import standardize
from salesflow.plans.inputs import raw_rows, report_as_of
from salesflow.session import stage, work_dir
from salesflow.sinks.files import overwrite_parquet

NO_ID_KEY = 0
SERIES = 4096

# Table -> its key column, the id column of the invoices, and what describes an id.
DIMENSIONS = {
    "customers": ("customer_key", "customer_id", customer_dimension),
    "products": ("product_key", "product_sku", product_dimension),
}


def assign_keys(ids: DataFrame, path: str, key: str) -> DataFrame:
    """Give each new id of the one-column ``ids`` an unused key, store it at ``path``, and return all keys.

    Ids are dealt into series by hash. Keys of series s are s + 4096, s + 8192
    and so on, so that series are numbered apart from each other. NULL has no
    row here; its key is always 0.
    """
    spark, name = ids.sparkSession, ids.columns[0]
    ids = ids.where(F.col(name).isNotNull()).distinct()
    try:
        known = spark.read.parquet(path)
    except AnalysisException:  # the first run
        known = spark.createDataFrame([], ids.withColumn(key, F.lit(0).cast("long")).schema)
    series = known.groupBy(F.pmod(key, F.lit(SERIES)).alias("series")).agg(F.max(key).alias("last"))
    new = ids.join(known, name, "left_anti").withColumn("series", F.pmod(F.xxhash64(name), F.lit(SERIES)))
    place = F.row_number().over(Window.partitionBy("series").orderBy(name))
    keyed = new.join(series, "series", "left").select(name, (F.coalesce("last", "series") + place * F.lit(SERIES)).cast("long").alias(key))
    stage(keyed, "keys").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def star_schema_job(clean: DataFrame, root: str) -> None:
    """Write customers, products and invoices; ids keep the keys of earlier runs.

    Customers and products that no clean invoice names any more stay in their
    tables, described by their id and key alone. Invoices without a customer or
    product have the key of the row without an id.
    """
    invoices = clean
    for table, (key, name, describe) in DIMENSIONS.items():
        keys = assign_keys(clean.select(name), f"{root}/keys/{table}", key)
        no_id = clean.sparkSession.createDataFrame([(None, NO_ID_KEY)], keys.select(name, key).schema)
        described = describe(clean.where(F.col(name).isNotNull()))
        overwrite_parquet(keys.unionByName(no_id).join(described, name, "left"), f"{root}/{table}")
        invoices = invoices.join(keys, name, "left").fillna(NO_ID_KEY, [key])
    columns = ["invoice_id", "customer_key", "product_key", "invoice_ts", "quantity", "invoice_total"]
    overwrite_parquet(invoices.select(*columns), f"{root}/invoices")


def job_star_schema(spark: SparkSession, tables_dir: str, cut: str = "2025-07-01 00:00:00") -> DataFrame:
    """Run once over what had landed by ``cut`` (UTC) and once over everything; the invoices of the second run."""
    root, landed = work_dir(spark, "job_star_schema"), raw_rows(spark, tables_dir)
    for seen in (landed.where(F.col("landed_at") <= F.lit(f"{cut}+00:00").cast("timestamp")), landed):
        star_schema_job(stage(validate(standardize(seen), report_as_of(spark)), "clean"), root)
    return spark.read.parquet(f"{root}/invoices")
