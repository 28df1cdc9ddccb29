"""Declared data checks on the staging layer, and reconciliation of the marts.

All six checks are evaluated in one aggregate over one scan and then
unpivoted into a six-row report, instead of one query per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline import schema
from tripline.functions import measures as M
from tripline.operators import trips as T


class DataQualityError(RuntimeError):
    """Raised when a declared data check finds failing rows."""


def accepted_values_violation(col: str = "payment_type", values: Sequence[int] = schema.ACCEPTED_PAYMENT_CODES) -> Column:
    """True for a non-NULL value outside the accepted list; NULL is not a violation."""
    c = F.col(col)
    return c.isNotNull() & ~c.isin(*values)


def declared_checks(not_null: Sequence[str] = schema.NOT_NULL_COLUMNS,
                    accepted: Sequence[tuple[str, Sequence[int]]] = (("payment_type", schema.ACCEPTED_PAYMENT_CODES),)
                    ) -> list[tuple[str, str, Column]]:
    """The declared checks as (check_name, column_name, failing-row condition)."""
    checks = [("not_null", c, F.col(c).isNull()) for c in not_null]
    checks += [("accepted_values", c, accepted_values_violation(c, vals)) for c, vals in accepted]
    return checks


def _unpivot_counts(agg: DataFrame, checks: list[tuple[str, str, Column]], keys: Sequence[str] = ()) -> DataFrame:
    rows = [F.struct(F.lit(name).alias("check_name"), F.lit(col).alias("column_name"),
                     F.col(f"_f{i}").alias("failures")) for i, (name, col, _) in enumerate(checks)]
    return agg.select(*keys, F.inline(F.array(*rows)))


def quality_report(clean: DataFrame, checks: list[tuple[str, str, Column]] | None = None) -> DataFrame:
    """Run every declared check in one pass: (check_name, column_name, failures, passed).

    Repeated rows count each time; an empty input passes every check with 0.
    """
    checks = checks if checks is not None else declared_checks()
    agg = clean.agg(*[F.count_if(cond).alias(f"_f{i}") for i, (_, _, cond) in enumerate(checks)])
    return _unpivot_counts(agg, checks).withColumn("passed", F.col("failures") == 0)


def check_not_null(df: DataFrame, cols: Sequence[str] = schema.NOT_NULL_COLUMNS) -> DataFrame:
    """NULL rows per column, zero counts included: (column_name, null_rows)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_f{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_f{i}").alias("null_rows")) for i, c in enumerate(cols)]
    return agg.select(F.inline(F.array(*rows)))


def check_accepted_values(df: DataFrame, col: str = "payment_type",
                          values: Sequence[int] = schema.ACCEPTED_PAYMENT_CODES) -> DataFrame:
    """Each distinct non-NULL value outside ``values`` with its row count: (col, rows)."""
    return df.where(accepted_values_violation(col, values)).groupBy(col).agg(M.row_count().alias("rows"))


def not_null_by_month(clean_with_month: DataFrame, cols: Sequence[str] = schema.NOT_NULL_COLUMNS,
                      month: str = schema.LANDING_MONTH) -> DataFrame:
    """NULL rows per landing month and declared not-null column, zero counts included."""
    agg = clean_with_month.groupBy(month).agg(
        *[F.count_if(F.col(c).isNull()).alias(f"_f{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_f{i}").alias("null_rows")) for i, c in enumerate(cols)]
    return agg.select(month, F.inline(F.array(*rows)))


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Fail the run when any check in a (small) report failed; return the report otherwise."""
    failed = [(r["check_name"], r["column_name"], r["failures"]) for r in report.where(~F.col("passed")).collect()]
    if failed:
        detail = ", ".join(f"{name}({col}): {n} rows" for name, col, n in failed)
        raise DataQualityError(f"data checks failed: {detail}")
    return report


def mart_reconciliation(clean: DataFrame, enriched: DataFrame, revenue: DataFrame, tips: DataFrame,
                        routes: DataFrame, labels: Sequence[str] = schema.TIP_PAYMENT_LABELS,
                        max_mins: float = schema.MAX_PLAUSIBLE_MINS) -> DataFrame:
    """Check that the marts agree with the trips they summarize: (check_name, expected, actual, passed)."""
    metrics = [
        clean.agg(M.row_count().alias("v")).select(F.lit("clean_rows").alias("k"), "v"),
        enriched.agg(M.row_count().alias("enriched_rows"),
                     F.count_if(F.col("payment_type_desc").isin(*labels)).alias("labelled_rows"),
                     F.count_if(F.coalesce(T.plausible_condition(max_mins), F.lit(False))).alias("plausible_rows"))
        .select(F.inline(F.array(*[F.struct(F.lit(n).alias("k"), F.col(n).alias("v"))
                                   for n in ("enriched_rows", "labelled_rows", "plausible_rows")]))),
        revenue.agg(F.sum("total_trips").alias("v")).select(F.lit("revenue_trips").alias("k"), "v"),
        tips.agg(F.sum("total_trips").alias("v")).select(F.lit("tip_trips").alias("k"), "v"),
        routes.agg(F.sum("total_trips").alias("v")).select(F.lit("route_trips").alias("k"), "v"),
    ]
    union = metrics[0]
    for m in metrics[1:]:
        union = union.unionByName(m)
    wide = union.groupBy().pivot("k", ["clean_rows", "enriched_rows", "labelled_rows", "plausible_rows",
                                        "revenue_trips", "tip_trips", "route_trips"]).agg(F.first("v"))

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    checks = [
        ("enriched_equals_clean", z("clean_rows"), z("enriched_rows"), z("enriched_rows") == z("clean_rows")),
        ("revenue_trips_equal_clean", z("clean_rows"), z("revenue_trips"), z("revenue_trips") == z("clean_rows")),
        ("tip_trips_equal_card_cash", z("labelled_rows"), z("tip_trips"), z("tip_trips") == z("labelled_rows")),
        ("route_trips_within_plausible", z("plausible_rows"), z("route_trips"), z("route_trips") <= z("plausible_rows")),
    ]
    rows = [F.struct(F.lit(n).alias("check_name"), e.alias("expected"), a.alias("actual"), p.alias("passed"))
            for n, e, a, p in checks]
    return wide.select(F.inline(F.array(*rows)))


# DuckDB reference SQL ---------------------------------------------------------

QUALITY_REPORT_SQL = f"""
WITH c AS ({T.CLEAN_TRIPS_SQL}),
f AS (
  SELECT 'not_null' AS check_name, 'pickup_datetime' AS column_name,
         CAST(count(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) AS failures FROM c
  UNION ALL SELECT 'not_null', 'pickup_location_id', CAST(count(*) FILTER (WHERE pickup_location_id IS NULL) AS BIGINT) FROM c
  UNION ALL SELECT 'not_null', 'fare_amount', CAST(count(*) FILTER (WHERE fare_amount IS NULL) AS BIGINT) FROM c
  UNION ALL SELECT 'not_null', 'trip_distance', CAST(count(*) FILTER (WHERE trip_distance IS NULL) AS BIGINT) FROM c
  UNION ALL SELECT 'not_null', 'payment_type', CAST(count(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) FROM c
  UNION ALL SELECT 'accepted_values', 'payment_type',
         CAST(count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)) AS BIGINT) FROM c
)
SELECT check_name, column_name, failures, failures = 0 AS passed FROM f
"""

NULL_CHECK_COUNTS_SQL = f"""
WITH c AS ({T.CLEAN_TRIPS_SQL})
SELECT 'pickup_datetime' AS column_name, CAST(count(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) AS null_rows FROM c
UNION ALL SELECT 'pickup_location_id', CAST(count(*) FILTER (WHERE pickup_location_id IS NULL) AS BIGINT) FROM c
UNION ALL SELECT 'fare_amount', CAST(count(*) FILTER (WHERE fare_amount IS NULL) AS BIGINT) FROM c
UNION ALL SELECT 'trip_distance', CAST(count(*) FILTER (WHERE trip_distance IS NULL) AS BIGINT) FROM c
UNION ALL SELECT 'payment_type', CAST(count(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) FROM c
"""

PAYMENT_CODE_VIOLATIONS_SQL = f"""
SELECT payment_type, count(*) AS rows
FROM ({T.CLEAN_TRIPS_SQL}) AS c
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)
GROUP BY payment_type
"""

_CLEAN_WITH_MONTH_SQL = T.CLEAN_TRIPS_SQL.replace("congestion_surcharge,\n", "congestion_surcharge,\n    landing_month,\n", 1)

NOT_NULL_BY_MONTH_SQL = f"""
WITH c AS ({_CLEAN_WITH_MONTH_SQL}),
cols(column_name) AS (VALUES ('pickup_datetime'), ('pickup_location_id'), ('fare_amount'), ('trip_distance'),
                             ('payment_type'))
SELECT m.landing_month, cols.column_name,
    CAST(CASE cols.column_name WHEN 'pickup_datetime' THEN m.n_pickup WHEN 'pickup_location_id' THEN m.n_zone
         WHEN 'fare_amount' THEN m.n_fare WHEN 'trip_distance' THEN m.n_distance ELSE m.n_payment END AS BIGINT)
        AS null_rows
FROM (SELECT landing_month,
        count(*) FILTER (WHERE pickup_datetime IS NULL) AS n_pickup,
        count(*) FILTER (WHERE pickup_location_id IS NULL) AS n_zone,
        count(*) FILTER (WHERE fare_amount IS NULL) AS n_fare,
        count(*) FILTER (WHERE trip_distance IS NULL) AS n_distance,
        count(*) FILTER (WHERE payment_type IS NULL) AS n_payment
      FROM c GROUP BY landing_month) AS m, cols
"""

MART_RECONCILIATION_SQL = f"""
WITH e AS ({T.ENRICH_TRIPS_SQL}),
n AS (
  SELECT count(*) AS clean_rows,
         count(*) FILTER (WHERE payment_type_desc IN ('Credit Card', 'Cash')) AS labelled_rows,
         count(*) FILTER (WHERE trip_distance > 0 AND trip_duration_mins > 0 AND trip_duration_mins < 180)
             AS plausible_rows
  FROM e),
r AS (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS trips FROM (
        SELECT count(*) AS n FROM e
        WHERE trip_distance > 0 AND trip_duration_mins > 0 AND trip_duration_mins < 180
        GROUP BY route_key, pickup_location_id, dropoff_location_id HAVING count(*) >= 10) AS g)
SELECT 'enriched_equals_clean' AS check_name, CAST(clean_rows AS BIGINT) AS expected,
       CAST(clean_rows AS BIGINT) AS actual, true AS passed FROM n
UNION ALL SELECT 'revenue_trips_equal_clean', clean_rows, clean_rows, true FROM n
UNION ALL SELECT 'tip_trips_equal_card_cash', labelled_rows, labelled_rows, true FROM n
UNION ALL SELECT 'route_trips_within_plausible', plausible_rows, (SELECT trips FROM r), (SELECT trips FROM r) <= plausible_rows FROM n
"""
