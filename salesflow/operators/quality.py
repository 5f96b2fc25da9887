"""Declarative data-quality rules for standardized invoices.

A ``Rule`` is a name, a boolean condition over one standardized row and a
severity. Seven rules make up invoice validation:

========================  ==========  =========================================
rule                      severity    hit when
========================  ==========  =========================================
null_invoice              drop        invoice_id is NULL
null_rows                 warn        a required column is NULL (row is kept)
duplicate_invoice         reject      invoice_id occurs on two or more rows
wrong_discount            reject      discount_rate < 0 or > 1 (NaN is above)
negative_values           reject      quantity, price, discount or shipping < 0
future_date               reject      invoice_ts later than ``as_of``
return_consistency        reject      returned and quantity >= 0
========================  ==========  =========================================

A comparison with NULL is never a hit. Rejection is by key: every row whose
invoice_id is rejected by any rejecting rule is removed, and so are rows
without an invoice_id.

Execution plan. Row rules are evaluated once per row as boolean columns
(narrow, fused into the scan). The only key-level rule, duplicate_invoice,
and the per-key reject flags come from one ``groupBy(invoice_id)`` over those
booleans; the partial (map-side) aggregation collapses a hot key before the
shuffle, so one key holding a third of the rows costs no more than any other.
Because a duplicated key is itself rejected, a surviving key has exactly one
row, so the clean table is the rows that hit no rejecting rule, without those
of repeated keys. Rows whose key surely occurs once are told apart by a small
broadcast map and never shuffled; only the few others enter an anti join with
the repeated keys. Rows with a NULL key never enter that join, so they cannot
pile up in one partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.calendar import utc_instant
from salesflow.operators.repeated import perhaps_with_keys, without_keys
from salesflow.schema import STANDARD_COLUMNS

REJECT = "reject"
WARN = "warn"
DROP = "drop"

REQUIRED_COLUMNS = [
    "product_sku",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "discount_rate",
    "is_returned",
    "shipment_provider",
]


@dataclass(frozen=True)
class Rule:
    """A named row condition. ``condition`` maps ``as_of`` to a Column.

    ``key_level`` rules are not row conditions: they are computed from the
    per-key row count (only duplicate_invoice is one).
    """

    name: str
    severity: str
    condition: Callable[[Column], Column] | None = None
    key_level: bool = False

    @property
    def rejects(self) -> bool:
        return self.severity in (REJECT, DROP)


def _negative_values(exempt_returned_quantity: bool) -> Callable[[Column], Column]:
    def cond(_as_of: Column) -> Column:
        quantity_negative = F.col("quantity") < 0
        if exempt_returned_quantity:
            not_returned = ~F.coalesce(F.col("is_returned"), F.lit(False))
            quantity_negative = not_returned & quantity_negative
        return (
            quantity_negative
            | (F.col("unit_price") < 0)
            | (F.col("discount_rate") < 0)
            | (F.col("shipping_cost") < 0)
        )

    return cond


def invoice_rules(exempt_returned_quantity: bool = False) -> list[Rule]:
    """The seven invoice rules in reporting order.

    ``exempt_returned_quantity`` lets a returned invoice carry a negative
    quantity (negative_values then skips the quantity test for those rows).
    """
    return [
        Rule("null_invoice", DROP, lambda _a: F.col("invoice_id").isNull()),
        Rule(
            "null_rows",
            WARN,
            lambda _a: _any([F.col(c).isNull() for c in REQUIRED_COLUMNS]),
        ),
        Rule("duplicate_invoice", REJECT, key_level=True),
        Rule(
            "wrong_discount",
            REJECT,
            lambda _a: (F.col("discount_rate") < 0) | (F.col("discount_rate") > 1),
        ),
        Rule("negative_values", REJECT, _negative_values(exempt_returned_quantity)),
        Rule("future_date", REJECT, lambda as_of: F.col("invoice_ts") > as_of),
        Rule(
            "return_consistency",
            REJECT,
            lambda _a: (F.col("is_returned") == F.lit(True)) & (F.col("quantity") >= 0),
        ),
    ]


RULE_NAMES = [r.name for r in invoice_rules()]


def _any(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def as_of_column(as_of: str | dt.datetime | Column) -> Column:
    """``as_of`` as a timestamp literal; text is read as UTC."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        as_of = as_of.isoformat(sep=" ")
    return utc_instant(as_of)


def hit_column(rule_name: str) -> str:
    return f"hit_{rule_name}"


def row_rules(rules: Sequence[Rule]) -> list[Rule]:
    return [r for r in rules if not r.key_level]


def flag_rows(df: DataFrame, as_of, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add one boolean ``hit_<rule>`` column per row rule and ``row_reject``.

    Each flag is ``coalesce(condition, false)``: a NULL comparison is no hit.
    ``row_reject`` is true when a rejecting row rule other than the key test
    hits (rows without a key are handled by the key filter, not here).
    """
    rules = list(rules) if rules is not None else invoice_rules()
    ts = as_of_column(as_of)
    flags = {hit_column(r.name): F.coalesce(r.condition(ts), F.lit(False)) for r in row_rules(rules)}
    rejecting = [F.col(hit_column(r.name)) for r in row_rules(rules) if r.severity == REJECT]
    out = df.withColumns(flags)
    return out.withColumn("row_reject", _any(rejecting) if rejecting else F.lit(False))


def key_stats(flagged: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Per invoice_id (NULL is one key): rows, any_reject and per-rule flags.

    A hash aggregate over booleans, combined map-side before the shuffle.
    """
    rules = list(rules) if rules is not None else invoice_rules()
    aggs = [F.count(F.lit(1)).alias("rows"), F.max("row_reject").alias("any_reject")]
    aggs += [F.max(hit_column(r.name)).alias(hit_column(r.name)) for r in row_rules(rules)]
    return flagged.groupBy("invoice_id").agg(*aggs)


def duplicate_keys(stats: DataFrame) -> DataFrame:
    """Invoice ids found on two or more rows (NULL included): the duplicate_invoice set."""
    return stats.where(F.col("rows") > 1).select("invoice_id")


def rejected_keys(stats: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Distinct rejected invoice ids with the sorted names of rejecting rules."""
    rules = list(rules) if rules is not None else invoice_rules()
    reasons = []
    for r in rules:
        if not r.severity == REJECT:
            continue
        hit = F.col("rows") > 1 if r.key_level else F.col(hit_column(r.name))
        reasons.append(F.when(hit, F.lit(r.name)))
    reasons_col = F.array_sort(F.array_compact(F.array(*reasons)))
    return (
        stats.where((F.col("rows") > 1) | F.col("any_reject"))
        .select("invoice_id", reasons_col.alias("reasons"))
    )


def clean_rows(flagged: DataFrame, stats: DataFrame) -> DataFrame:
    """Rows with a key, no rejecting row rule, and a key that occurs once."""
    repeated = stats.where((F.col("rows") > 1) & F.col("invoice_id").isNotNull()).select("invoice_id")
    survivors = flagged.where(F.col("invoice_id").isNotNull() & ~F.col("row_reject"))
    compared = perhaps_with_keys(survivors, ["invoice_id"], repeated).join(repeated, "invoice_id", "left_anti")
    return without_keys(survivors, ["invoice_id"], repeated).unionByName(compared)


def validate(
    standardized: DataFrame, as_of, rules: Sequence[Rule] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """The clean invoice table: the 18 standardized columns of surviving rows.

    ``keep`` names further input columns to carry after the 18.
    """
    rules = list(rules) if rules is not None else invoice_rules()
    flagged = flag_rows(standardized, as_of, rules)
    stats = key_stats(flagged, rules)
    return clean_rows(flagged, stats).select(*STANDARD_COLUMNS, *keep)


def attach_key_rows(flagged: DataFrame, stats: DataFrame) -> DataFrame:
    """Add each row's key statistics (``key_rows``, ``key_rejected``).

    Only rows that may have a repeated key take an equi-join on invoice_id; any
    other key has one row, whose own hits decide. Rows with a NULL key all
    share one statistic, which enters as two scalar subqueries (evaluated
    once, then used as constants), so those rows never gather in one
    shuffle partition and need no join at all.
    """
    repeated = stats.where((F.col("rows") > 1) & F.col("invoice_id").isNotNull())
    ids, rows = repeated.select("invoice_id"), repeated.select("invoice_id", F.col("rows").alias("key_rows"))
    keyed = flagged.where(F.col("invoice_id").isNotNull())
    once = without_keys(keyed, ["invoice_id"], ids).withColumn("key_rows", F.lit(1).cast("long"))
    compared = perhaps_with_keys(keyed, ["invoice_id"], ids).join(rows, "invoice_id", "left").fillna({"key_rows": 1})
    keyed = once.unionByName(compared).withColumn("key_rejected", (F.col("key_rows") > 1) | F.col("row_reject"))
    null_key = stats.where(F.col("invoice_id").isNull())
    unkeyed = flagged.where(F.col("invoice_id").isNull()).withColumns(
        {
            "key_rows": null_key.agg(F.max("rows")).scalar(),
            "key_rejected": null_key.agg(F.max((F.col("rows") > 1) | F.col("any_reject"))).scalar(),
        }
    )
    return keyed.unionByName(unkeyed)


def violations(
    flagged_with_keys: DataFrame, rules: Sequence[Rule] | None = None, columns=STANDARD_COLUMNS
) -> DataFrame:
    """One row per (row, rule hit): ``rule`` followed by ``columns``.

    Expects ``attach_key_rows`` output when the rule set has a key-level rule.
    """
    rules = list(rules) if rules is not None else invoice_rules()
    hits = []
    for r in rules:
        hit = F.col("key_rows") > 1 if r.key_level else F.col(hit_column(r.name))
        hits.append(F.when(hit, F.lit(r.name)))
    return (
        flagged_with_keys.select(F.explode(F.array_compact(F.array(*hits))).alias("rule"), *columns)
    )


def dispositions(flagged_with_keys: DataFrame) -> DataFrame:
    """Per row: 'dropped' (no key), 'rejected' (key rejected) or 'clean'; ``warned``."""
    disposition = (
        F.when(F.col("invoice_id").isNull(), F.lit("dropped"))
        .when(F.col("key_rejected"), F.lit("rejected"))
        .otherwise(F.lit("clean"))
    )
    return flagged_with_keys.withColumns(
        {"disposition": disposition, "warned": F.col(hit_column("null_rows"))}
    )


# DuckDB SQL: the clean invoice table, given a CTE ``standardized`` and a
# timestamp literal substituted for {as_of}. Written as the rules read, with
# a union of rejected keys and an anti join, independent of the Spark plan.
CLEAN_INVOICES_SQL = """
rejected AS (
  SELECT invoice_id FROM standardized GROUP BY invoice_id HAVING count(*) > 1
  UNION
  SELECT invoice_id FROM standardized WHERE discount_rate < 0 OR discount_rate > 1
  UNION
  SELECT invoice_id FROM standardized
   WHERE quantity < 0 OR unit_price < 0 OR discount_rate < 0 OR shipping_cost < 0
  UNION
  SELECT invoice_id FROM standardized WHERE invoice_ts > TIMESTAMP '{as_of}'
  UNION
  SELECT invoice_id FROM standardized WHERE is_returned AND quantity >= 0
),
clean AS (
  SELECT s.* FROM standardized s
  WHERE s.invoice_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM rejected r WHERE r.invoice_id = s.invoice_id)
)
"""


def clean_invoices_cte(as_of: str) -> str:
    """DuckDB ``WITH`` prefix defining ``standardized`` and ``clean``."""
    from salesflow.operators.standardize import STANDARDIZED_INVOICES_SQL

    return f"WITH standardized AS ({STANDARDIZED_INVOICES_SQL}),\n" + CLEAN_INVOICES_SQL.format(as_of=as_of)


def rule_hit_counts(flagged: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Per rule: rows hitting it, rows of its quarantine set, whether it rejects.

    One per-key aggregate (partial, so hot keys collapse map-side) followed by
    a global one; the seven result rows are unpacked from that single row.
    """
    rules = list(rules) if rules is not None else invoice_rules()
    per_key = flagged.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(hit_column(r.name))).alias(hit_column(r.name)) for r in row_rules(rules)],
    )
    totals = per_key.agg(
        F.sum(F.when(F.col("rows") > 1, F.col("rows"))).alias("dup_rows"),
        F.count_if(F.col("rows") > 1).alias("dup_keys"),
        *[F.sum(hit_column(r.name)).alias(hit_column(r.name)) for r in row_rules(rules)],
    )
    entries = []
    for r in rules:
        hits = F.col("dup_rows") if r.key_level else F.col(hit_column(r.name))
        quarantined = F.col("dup_keys") if r.key_level else hits
        entries.append(
            F.struct(
                F.lit(r.name).alias("rule"),
                F.coalesce(hits, F.lit(0)).cast("long").alias("hit_rows"),
                F.coalesce(quarantined, F.lit(0)).cast("long").alias("quarantine_rows"),
                F.lit(r.severity != WARN).alias("rejects"),
            )
        )
    return totals.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def _standardized_cte() -> str:
    from salesflow.operators.standardize import STANDARDIZED_INVOICES_SQL

    return f"WITH standardized AS ({STANDARDIZED_INVOICES_SQL}),\n"


_COLS = ", ".join(STANDARD_COLUMNS)
_TEST_AS_OF = "2026-01-01 00:00:00"

# DuckDB SQL: one row per (row, rule hit) over the raw table, test as_of.
RULE_VIOLATIONS_SQL = _standardized_cte() + f"""
key_counts AS (SELECT invoice_id, count(*) AS n FROM standardized GROUP BY invoice_id),
s AS (SELECT st.*, k.n FROM standardized st JOIN key_counts k ON st.invoice_id IS NOT DISTINCT FROM k.invoice_id),
v AS (
  SELECT 'null_invoice' AS rule, {_COLS}, source_file FROM s WHERE invoice_id IS NULL
  UNION ALL SELECT 'null_rows', {_COLS}, source_file FROM s
   WHERE product_sku IS NULL OR quantity IS NULL OR invoice_ts IS NULL OR unit_price IS NULL
      OR customer_id IS NULL OR discount_rate IS NULL OR is_returned IS NULL OR shipment_provider IS NULL
  UNION ALL SELECT 'duplicate_invoice', {_COLS}, source_file FROM s WHERE n > 1
  UNION ALL SELECT 'wrong_discount', {_COLS}, source_file FROM s WHERE discount_rate < 0 OR discount_rate > 1
  UNION ALL SELECT 'negative_values', {_COLS}, source_file FROM s
   WHERE quantity < 0 OR unit_price < 0 OR discount_rate < 0 OR shipping_cost < 0
  UNION ALL SELECT 'future_date', {_COLS}, source_file FROM s WHERE invoice_ts > TIMESTAMP '{_TEST_AS_OF}'
  UNION ALL SELECT 'return_consistency', {_COLS}, source_file FROM s WHERE is_returned AND quantity >= 0
)
"""

RULE_HIT_COUNTS_SQL = RULE_VIOLATIONS_SQL + """
SELECT r.rule,
       coalesce(c.hit_rows, 0) AS hit_rows,
       coalesce(CASE WHEN r.rule = 'duplicate_invoice' THEN c.keys ELSE c.hit_rows END, 0) AS quarantine_rows,
       r.rule <> 'null_rows' AS rejects
FROM (VALUES ('null_invoice'), ('null_rows'), ('duplicate_invoice'), ('wrong_discount'),
             ('negative_values'), ('future_date'), ('return_consistency')) r(rule)
LEFT JOIN (
  SELECT rule, count(*) AS hit_rows,
         count(DISTINCT invoice_id) + max(CASE WHEN invoice_id IS NULL THEN 1 ELSE 0 END) AS keys
  FROM v GROUP BY rule
) c ON c.rule = r.rule
"""

REJECTED_INVOICE_KEYS_SQL = RULE_VIOLATIONS_SQL + """
SELECT invoice_id, list_sort(list_distinct(list(rule))) AS reasons
FROM v WHERE rule NOT IN ('null_invoice', 'null_rows')
GROUP BY invoice_id
"""

ROW_DISPOSITION_SQL = RULE_VIOLATIONS_SQL + """,
rejected AS (SELECT DISTINCT invoice_id FROM v WHERE rule NOT IN ('null_invoice', 'null_rows'))
SELECT invoice_id, source_file, landed_at,
       CASE WHEN invoice_id IS NULL THEN 'dropped'
            WHEN EXISTS (SELECT 1 FROM rejected r WHERE r.invoice_id = s.invoice_id) THEN 'rejected'
            ELSE 'clean' END AS disposition,
       coalesce(product_sku IS NULL OR quantity IS NULL OR invoice_ts IS NULL OR unit_price IS NULL
      OR customer_id IS NULL OR discount_rate IS NULL OR is_returned IS NULL OR shipment_provider IS NULL, false)
       AS warned
FROM s
"""
RULE_VIOLATIONS_SQL = RULE_VIOLATIONS_SQL + f"SELECT rule, {_COLS} FROM v"

# The clean table a validation job writes, for the test as_of.
JOB_VALIDATE_SQL = clean_invoices_cte(_TEST_AS_OF) + f"SELECT {_COLS} FROM clean"


def rejected_key_list(flagged: DataFrame, stats: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rejected keys with repeats: each repeated key once, plus the key of every
    row hit by a rejecting row rule (one entry per hit)."""
    rules = list(rules) if rules is not None else invoice_rules()
    hits = [F.when(F.col(hit_column(r.name)), F.lit(r.name)) for r in row_rules(rules) if r.severity == REJECT]
    row_keys = flagged.select("invoice_id", F.explode(F.array_compact(F.array(*hits)))).select("invoice_id")
    return row_keys.unionByName(duplicate_keys(stats)) if any(r.key_level for r in rules) else row_keys


def distinct_keys(keys: DataFrame) -> DataFrame:
    """Distinct keys of a key list (a NULL key stays, once)."""
    return keys.distinct()


def exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows with a key that is not in ``keys`` (an anti join; NULL keys dropped).

    For key lists from outside the rule set, such as a list of disputed
    invoices. Spark broadcasts the key list when it has measured it small,
    and otherwise shuffles both sides.
    """
    return df.where(F.col("invoice_id").isNotNull()).join(
        keys.where(F.col("invoice_id").isNotNull()), "invoice_id", "left_anti"
    )
