"""Count audits: what a job read against what it wrote.

A table's audit is three numbers: rows, key count (rows, whether the key is
null or not) and distinct keys (null counted as one value). Each side is one
aggregation pass; the numbers are unpivoted into labelled metric rows so a
report can put the sides next to each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SOURCE = "source"
LOADED = "loaded"
ROW_COUNT = "row_count"
KEY_COUNT = "key_count"
DISTINCT_KEY_COUNT = "distinct_key_count"

# Labels older check files carry. Six-label checks name each number; in
# ten-label checks labels repeat, so the position (1-10) says what it is.
SIX_LABELS = {
    "DL_pk_count": ("log", SOURCE, KEY_COUNT),
    "distinct_DL_pk_count": ("log", SOURCE, DISTINCT_KEY_COUNT),
    "DL_total_row_count": ("log", SOURCE, ROW_COUNT),
    "DW_pk_count": ("log", LOADED, KEY_COUNT),
    "distinct_DW_pk_count": ("log", LOADED, DISTINCT_KEY_COUNT),
    "DW_total_row_count": ("log", LOADED, ROW_COUNT),
}
TEN_LABELS = [
    "s3MessageidCount",
    "distinctCount",
    "TotalCount",
    "redShiftMessageidCount",
    "distinctCount",
    "TotalCount",
    "s3SessionidCount",
    "totalCount",
    "redShiftSessionidCount",
    "totalCount",
]
TEN_POSITIONS = [
    ("log", SOURCE, KEY_COUNT),
    ("log", SOURCE, DISTINCT_KEY_COUNT),
    ("log", SOURCE, ROW_COUNT),
    ("log", LOADED, KEY_COUNT),
    ("log", LOADED, DISTINCT_KEY_COUNT),
    ("log", LOADED, ROW_COUNT),
    ("log_session", SOURCE, KEY_COUNT),
    ("log_session", SOURCE, ROW_COUNT),
    ("log_session", LOADED, KEY_COUNT),
    ("log_session", LOADED, ROW_COUNT),
]


def row_count() -> Column:
    return F.count(F.lit(1))


def key_count(key: str) -> Column:
    """Rows of the key column, null keys included (equal to the row count)."""
    return F.count(F.lit(1))


def distinct_key_count(key: str) -> Column:
    """Exact distinct keys, a null key counted as one value."""
    return F.count_distinct(F.col(key)) + F.coalesce(F.max(F.col(key).isNull().cast("long")), F.lit(0))


def key_counts(df: DataFrame, key: str, with_distinct: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """row_count, key_count and (optionally) distinct_key_count: one row, or
    one row per value of the ``by`` columns."""
    aggs = [row_count().alias(ROW_COUNT), key_count(key).alias(KEY_COUNT)]
    if with_distinct:
        aggs.append(distinct_key_count(key).alias(DISTINCT_KEY_COUNT))
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def metric_rows(counts: DataFrame, table_name: str, side: str, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot count columns into (by..., table_name, side, metric, value)."""
    metrics = [c for c in (KEY_COUNT, DISTINCT_KEY_COUNT, ROW_COUNT) if c in counts.columns]
    ids = [*by, "table_name", "side"]
    return counts.select(
        *by, F.lit(table_name).alias("table_name"), F.lit(side).alias("side"), *metrics
    ).unpivot(ids, metrics, "metric", "value")


def reconcile(
    source: DataFrame, loaded: DataFrame, key: str = "messageId", table_name: str = "log", by: Sequence[str] = ()
) -> DataFrame:
    """Six audit rows (per ``by`` group): the three counts of a table before
    writing and after reading it back."""
    return metric_rows(key_counts(source, key, by=by), table_name, SOURCE, by).unionByName(
        metric_rows(key_counts(loaded, key, by=by), table_name, LOADED, by)
    )


def reconcile_batch(
    raw: DataFrame,
    log_loaded: DataFrame,
    sessions: DataFrame,
    sessions_loaded: DataFrame,
    key: str = "messageId",
    session_key: str = "session_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Ten audit rows (per ``by`` group): raw input against the stored log
    (three counts each) and the session table against its stored copy (rows
    and keys)."""
    return (
        reconcile(raw, log_loaded, key, "log", by)
        .unionByName(metric_rows(key_counts(sessions, session_key, False, by), "log_session", SOURCE, by))
        .unionByName(metric_rows(key_counts(sessions_loaded, session_key, False, by), "log_session", LOADED, by))
    )


def label_audit_rows(rows: DataFrame, suffix: str = ".json") -> DataFrame:
    """Map stored check lines (file, line, batch, metric, value) to
    (batch, table_name, side, metric, value).

    Only files whose path ends in ``suffix`` count (stale copies are
    skipped). Six-label lines map by name; ten-label lines by their position
    within the batch, in file then line order. After ten lines a batch's next
    check begins, so a check that was stored twice is read twice.
    """
    rows = rows.where(F.col("file").endswith(suffix))
    six = F.create_map(
        *[x for label, dest in SIX_LABELS.items() for x in (F.lit(label), F.array(*map(F.lit, dest)))]
    )
    ten = F.array(*[F.array(*map(F.lit, dest)) for dest in TEN_POSITIONS])
    is_ten = F.col("metric").isin(*sorted(set(TEN_LABELS)))
    pos = F.row_number().over(Window.partitionBy("batch", is_ten).orderBy("file", "line"))
    labelled = rows.select(
        "batch",
        "value",
        F.when(is_ten, F.get(ten, (pos - 1) % len(TEN_POSITIONS))).otherwise(F.try_element_at(six, F.col("metric"))).alias("dest"),
    ).where(F.col("dest").isNotNull())
    return labelled.select(
        "batch",
        F.get("dest", 0).alias("table_name"),
        F.get("dest", 1).alias("side"),
        F.get("dest", 2).alias("metric"),
        "value",
    )


def audit_report(labelled: DataFrame) -> DataFrame:
    """Source and loaded counts side by side per (batch, table_name, metric),
    with their difference and whether both are present and equal."""
    agg = labelled.groupBy("batch", "table_name", "metric").agg(
        F.max(F.when(F.col("side") == SOURCE, F.col("value"))).alias("source"),
        F.max(F.when(F.col("side") == LOADED, F.col("value"))).alias("loaded"),
    )
    return agg.select(
        "batch",
        "table_name",
        "metric",
        "source",
        "loaded",
        (F.col("source") - F.col("loaded")).alias("difference"),
        F.coalesce(F.col("source") == F.col("loaded"), F.lit(False)).alias("matches"),
    )


def audit_history(report: DataFrame) -> DataFrame:
    """Per batch, in folder order: metrics compared, metrics that do not
    match, whether the batch passed, and how many batches failed so far.

    The running count is a window over one row per batch (one per day), so
    it stays small however large the audited tables are.
    """
    per_batch = report.groupBy("batch").agg(
        F.count(F.lit(1)).alias("metrics"),
        F.count_if(~F.col("matches")).alias("mismatches"),
    )
    passed = F.col("mismatches") == 0
    order = Window.orderBy(F.length("batch"), "batch").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        "batch",
        "metrics",
        "mismatches",
        passed.alias("passed"),
        F.sum((~passed).cast("long")).over(order).alias("failed_so_far"),
    )
