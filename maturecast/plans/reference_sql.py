"""DuckDB statements that restate query results.

Each ``<QUERY>_SQL`` constant computes, independently of Spark, what the
query of that name returns for reporting day 2024-01-15. Source tables are views
under their own names. Statements about later steps start from the results in
INTERMEDIATE, which are tested on hand-built rows. Queries whose result is approximate,
numerical (minimum-norm and lasso fits) or a side effect have no statement.
"""

#: Library results that a statement may read as a view.
INTERMEDIATE = ("performance_rows", "early_rollup")

AS_OF = "DATE '2024-01-15'"

EXCLUDED_DAYS = "(DATE '2023-12-01', DATE '2023-12-02')"

_MEASURES = (
    "d1_impression_22h d1_install_22h d1_paid_22h d1_spend_22h d1_net_22h d1_iap_22h d1_spend_capacity_22h "
    "realized_impression realized_install realized_paid realized_spend realized_net realized_d1_iap realized_d3_iap "
    "realized_d7_iap realized_d1_spend_capacity realized_d3_spend_capacity realized_d7_spend_capacity"
).split()

_COUNTS = {"d1_impression_22h", "d1_install_22h", "realized_impression", "realized_install"}


def _zero_sum(m: str) -> str:
    if m in _COUNTS:
        return f"COALESCE(CAST(SUM({m}) AS BIGINT), 0) AS {m}"
    return f"COALESCE(SUM({m}), 0.0) AS {m}"

_SEGMENT_PREDICATES = (
    ("overall", "TRUE"),
    ("automation_on", "is_volume = 0 AND in_campaign_automation = 1"),
    ("automation_off", "is_volume = 0 AND in_campaign_automation = 0"),
    ("strategy_value", "is_volume = 0 AND model_strategy = 'go_linear_d7_roas'"),
    ("strategy_volume", "is_volume = 0 AND model_strategy = 'go_linear_ecpi'"),
    (
        "strategy_other",
        "is_volume = 0 AND (model_strategy IS NULL OR model_strategy NOT IN ('go_linear_d7_roas', 'go_linear_ecpi'))",
    ),
    ("google_play", "is_volume = 0 AND platform = 'Google Play'"),
    ("ios", "is_volume = 0 AND platform = 'iOS'"),
    ("amazon", "is_volume = 0 AND platform = 'Amazon'"),
)

_TOTALS = (
    "\ntagged AS (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT '{name}' AS segment, * FROM performance_rows WHERE dt NOT IN {EXCLUDED_DAYS} AND ({pred})"
        for name, pred in _SEGMENT_PREDICATES
    )
    + "\n),\ntotals AS (\n  SELECT segment, dt,\n    "
    + ",\n    ".join(_zero_sum(m) for m in _MEASURES)
    + "\n  FROM tagged GROUP BY segment, dt\n)"
)

_SPLIT = """
split_series AS (
  SELECT *,
    MAX(dt) OVER (PARTITION BY segment) AS last_dt,
    CAST(date_diff('day', dt, MAX(dt) OVER (PARTITION BY segment)) AS INTEGER) AS age,
    CASE WHEN date_diff('day', dt, MAX(dt) OVER (PARTITION BY segment)) < 8 THEN 'test'
         WHEN date_diff('day', dt, MAX(dt) OVER (PARTITION BY segment)) <= 45 THEN 'train'
         ELSE 'validation' END AS split
  FROM totals
)"""

_PAIRS = (
    ("impression", "d1_impression_22h", "realized_impression"),
    ("install", "d1_install_22h", "realized_install"),
    ("paid", "d1_paid_22h", "realized_paid"),
    ("spend", "d1_spend_22h", "realized_spend"),
    ("net", "d1_net_22h", "realized_net"),
    ("d7_iap", "d1_iap_22h", "realized_d7_iap"),
    ("d7_spend_capacity", "d1_spend_capacity_22h", "realized_d7_spend_capacity"),
)

_LONG = (
    "\nlong AS (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT segment, dt, split, '{m}' AS metric, CAST({x} AS DOUBLE) AS early, CAST({y} AS DOUBLE) AS realized "
        "FROM split_series"
        for m, x, y in _PAIRS
    )
    + "\n)"
)

_FITS = """
fits AS (
  SELECT segment, metric,
    CASE WHEN COUNT(*) < 2 OR var_pop(early) = 0 THEN AVG(realized) ELSE regr_intercept(realized, early) END AS intercept,
    CASE WHEN COUNT(*) < 2 OR var_pop(early) = 0 THEN 0.0 ELSE regr_slope(realized, early) END AS slope,
    COUNT(*) AS train_days
  FROM long WHERE split = 'train' GROUP BY segment, metric
),
forecasts AS (
  SELECT l.segment, l.metric, l.dt, l.split, l.early, l.realized, f.intercept + f.slope * l.early AS expected
  FROM long l LEFT JOIN fits f ON l.segment = f.segment AND l.metric = f.metric
)"""

_FITTED = "('overall', 'strategy_value', 'strategy_volume', 'google_play', 'ios', 'amazon')"

_SERIES = _TOTALS + "," + _SPLIT

_FORECASTS = _SERIES + "," + _LONG + "," + _FITS

_SUMMARY = f"""
WITH {_FORECASTS},
summary AS (
  SELECT s.dt,
    CAST(s.d1_spend_22h AS DOUBLE) AS d1_spend_22h,
    CAST(s.d1_net_22h AS DOUBLE) AS d1_net_22h,
    CAST(s.d1_iap_22h AS DOUBLE) AS d1_iap_22h,
    CAST(s.d1_spend_capacity_22h AS DOUBLE) AS d1_spend_capacity_22h,
    MAX(CASE WHEN f.metric = 'spend' THEN f.expected END) AS expected_spend,
    MAX(CASE WHEN f.metric = 'net' THEN f.expected END) AS expected_net,
    MAX(CASE WHEN f.metric = 'd7_iap' THEN f.expected END) AS expected_d7_iap,
    MAX(CASE WHEN f.metric = 'd7_spend_capacity' THEN f.expected END) AS expected_d7_spend_capacity
  FROM split_series s JOIN forecasts f ON f.segment = s.segment AND f.dt = s.dt
  WHERE s.segment = 'overall'
  GROUP BY 1, 2, 3, 4, 5
)"""

PROMOTION_DAY_EARLY_TOTALS_SQL = f"""
SELECT dt, promotion_id, COUNT(*) AS "rows", SUM(d1_net_22h) AS sum_d1_net, SUM(d1_spend_22h) AS sum_d1_spend,
  SUM(d1_iap_22h) AS sum_d1_iap, SUM(d1_spend_capacity_22h) AS sum_d1_capacity
FROM performance_rows GROUP BY dt, promotion_id
"""

SEGMENT_DAILY_TOTALS_SQL = f"WITH {_TOTALS}\nSELECT * FROM totals"

MATURITY_SPLIT_SQL = f"WITH {_SERIES}\nSELECT segment, dt, last_dt, age, split FROM split_series"

SPLIT_PERIODS_SQL = f"""
WITH {_SERIES}
SELECT segment, split, MIN(dt) AS first_dt, MAX(dt) AS last_dt, COUNT(DISTINCT dt) AS days
FROM split_series GROUP BY segment, split
"""

SERIES_PREVIEW_SQL = f"""
WITH {_TOTALS},
ranked AS (
  SELECT segment, dt, CAST(d1_spend_22h AS DOUBLE) AS d1_spend_22h, CAST(realized_spend AS DOUBLE) AS realized_spend,
    ROW_NUMBER() OVER (PARTITION BY segment ORDER BY dt) AS head_rank,
    ROW_NUMBER() OVER (PARTITION BY segment ORDER BY dt DESC) AS tail_rank
  FROM totals
)
SELECT segment, 'head' AS "end", dt, d1_spend_22h, realized_spend FROM ranked WHERE head_rank <= 5
UNION ALL
SELECT segment, 'tail' AS "end", dt, d1_spend_22h, realized_spend FROM ranked WHERE tail_rank <= 5
"""

SPEND_FORECAST_SQL = f"""
WITH {_FORECASTS}
SELECT dt, split, early AS d1_spend_22h, realized AS realized_spend, expected AS expected_spend
FROM forecasts WHERE segment = 'overall' AND metric = 'spend'
"""

SEGMENT_FORECASTS_SQL = f"WITH {_FORECASTS}\nSELECT * FROM forecasts WHERE segment IN {_FITTED}"

AUTOMATION_SEGMENT_FORECASTS_SQL = (
    f"WITH {_FORECASTS}\nSELECT * FROM forecasts WHERE segment IN ('automation_on', 'automation_off')"
)

LINEAR_FITS_SQL = f"WITH {_FORECASTS}\nSELECT * FROM fits WHERE segment IN {_FITTED}"

FORECAST_SUMMARY_SQL = _SUMMARY + "\nSELECT * FROM summary"

EXPORT_FORECAST_SUMMARY_CSV_SQL = FORECAST_SUMMARY_SQL

COMPARE_LISTED_DAYS_SQL = (
    _SUMMARY
    + """
SELECT dt, strftime(dt, '%A') AS weekday, d1_spend_22h, d1_net_22h, d1_iap_22h, d1_spend_capacity_22h,
  expected_spend, expected_net, expected_d7_iap, expected_d7_spend_capacity
FROM summary
WHERE dt IN (DATE '2024-01-13', DATE '2024-01-06', DATE '2023-12-30', DATE '2023-12-23', DATE '2023-12-16')
"""
)

MATURITY_RATIOS_SQL = f"""
WITH {_SERIES},
pairs AS (
  SELECT 'impression' AS metric, dt, CAST(d1_impression_22h AS DOUBLE) AS early, CAST(realized_impression AS DOUBLE) AS realized FROM split_series WHERE segment = 'overall'
  UNION ALL SELECT 'install', dt, CAST(d1_install_22h AS DOUBLE), CAST(realized_install AS DOUBLE) FROM split_series WHERE segment = 'overall'
  UNION ALL SELECT 'spend', dt, d1_spend_22h, realized_spend FROM split_series WHERE segment = 'overall'
  UNION ALL SELECT 'net', dt, d1_net_22h, realized_net FROM split_series WHERE segment = 'overall'
  UNION ALL SELECT 'iap', dt, d1_iap_22h, realized_d7_iap FROM split_series WHERE segment = 'overall'
)
SELECT metric, dt, early, realized, CASE WHEN early = 0 THEN NULL ELSE realized / early END AS ratio FROM pairs
"""

PROMOTION_MATURITY_CURVE_SQL = f"""
WITH per AS (
  SELECT realized_promotion_id AS promotion_id, dt,
    COALESCE(SUM(d1_spend_22h), 0.0) AS early_spend,
    COALESCE(SUM(realized_spend), 0.0) AS realized_spend,
    COALESCE(SUM(d1_iap_22h), 0.0) AS early_iap,
    COALESCE(SUM(realized_d7_iap), 0.0) AS realized_d7_iap
  FROM performance_rows
  WHERE realized_promotion_id IS NOT NULL AND dt NOT IN {EXCLUDED_DAYS}
  GROUP BY 1, 2
)
SELECT promotion_id, dt, CAST(date_diff('day', dt, {AS_OF}) AS INTEGER) AS age,
  early_spend, realized_spend, CASE WHEN early_spend = 0 THEN NULL ELSE realized_spend / early_spend END AS spend_ratio,
  early_iap, realized_d7_iap, CASE WHEN early_iap = 0 THEN NULL ELSE realized_d7_iap / early_iap END AS iap_ratio
FROM per
"""

WEEKDAY_PROFILE_SQL = f"""
WITH {_SERIES}
SELECT strftime(dt, '%A') AS weekday, COUNT(*) AS days, AVG(realized_spend) AS avg_spend, AVG(realized_net) AS avg_net
FROM split_series WHERE segment = 'overall' AND split IN ('train', 'validation')
GROUP BY 1
"""

_GROWING = (
    "daily_uber_aggr",
    "dsp_hourly_impression_enhanced_v2",
    "daily_promotion",
    "daily_shared_budget",
    "daily_eig",
    "daily_overbid",
    "sfdc_accounts_users",
)

DUPLICATE_ROWS_REPORT_SQL = (
    "SELECT table_name, \"rows\", distinct_rows, \"rows\" - distinct_rows AS repeats FROM (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS \"rows\", "
        f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
        for t in _GROWING
    )
    + "\n)"
)

PROMOTION_ID_CAST_REPORT_SQL = """
WITH ids AS (
  SELECT promotion_id AS raw_id, TRY_CAST(promotion_id AS BIGINT) AS as_integer, COUNT(*) AS "rows"
  FROM daily_uber_aggr GROUP BY 1
),
texts AS (SELECT as_integer, COUNT(*) AS n FROM ids WHERE as_integer IS NOT NULL GROUP BY 1)
SELECT i.raw_id, i.as_integer, i."rows", COALESCE(t.n > 1, FALSE) AS merged
FROM ids i LEFT JOIN texts t ON i.as_integer = t.as_integer
"""

LATEST_SNAPSHOT_PER_GRAIN_SQL = """
WITH kept AS (
  SELECT DISTINCT * FROM dsp_hourly_impression_enhanced_v2
  WHERE date_pst_now = dt AND TRY_CAST(hour_pst_now AS INTEGER) BETWEEN 0 AND 23
),
h AS (SELECT *, TRY_CAST(hour_pst_now AS INTEGER) AS hour FROM kept),
g AS (
  SELECT dt, promotion_id, model_strategy, adexchange, model_version, MAX(hour) AS last_hour
  FROM h GROUP BY 1, 2, 3, 4, 5
)
SELECT g.dt, g.promotion_id, g.model_strategy, g.adexchange, g.model_version, g.last_hour,
  CAST(SUM(h.installs) AS BIGINT) AS installs, SUM(h.money_collected) AS spend
FROM g JOIN h
  ON g.dt = h.dt AND g.promotion_id IS NOT DISTINCT FROM h.promotion_id
  AND g.model_strategy IS NOT DISTINCT FROM h.model_strategy AND g.adexchange IS NOT DISTINCT FROM h.adexchange
  AND g.model_version IS NOT DISTINCT FROM h.model_version AND h.hour = g.last_hour
GROUP BY 1, 2, 3, 4, 5, 6
"""

HOURLY_SNAPSHOT_TOTALS_SQL = """
SELECT dt, TRY_CAST(hour_pst_now AS INTEGER) AS hour, COUNT(*) AS "rows", CAST(SUM(installs) AS BIGINT) AS installs,
  SUM(money_collected) AS spend, SUM(net) AS net, SUM(d1_iap) AS d1_iap
FROM dsp_hourly_impression_enhanced_v2
WHERE date_pst_now = dt AND TRY_CAST(hour_pst_now AS INTEGER) BETWEEN 0 AND 23
  AND model_strategy NOT IN ('unified_d7_roas')
GROUP BY 1, 2
"""

ACCOUNT_REGION_CHANGES_SQL = """
WITH per_day AS (
  SELECT company_id, dt, list_sort(list(DISTINCT management_region), 'ASC', 'NULLS FIRST') AS regions
  FROM sfdc_accounts_users GROUP BY 1, 2
),
ordered AS (
  SELECT company_id, dt, regions,
    LAG(regions) OVER (PARTITION BY company_id ORDER BY dt) AS previous_regions,
    ROW_NUMBER() OVER (PARTITION BY company_id ORDER BY dt) AS rn
  FROM per_day
)
SELECT company_id, dt, previous_regions, regions FROM ordered
WHERE rn > 1 AND regions IS DISTINCT FROM previous_regions
"""

STAGE_TIMELINE_SQL = """
WITH r AS (SELECT DISTINCT id AS promotion_id, ds, stage FROM daily_promotion),
i AS (
  SELECT *, ds - CAST(ROW_NUMBER() OVER (PARTITION BY promotion_id, stage ORDER BY ds) AS INTEGER) AS island
  FROM r
)
SELECT promotion_id, stage, MIN(ds) AS first_ds, MAX(ds) AS last_ds,
  CAST(date_diff('day', MIN(ds), MAX(ds)) + 1 AS INTEGER) AS days
FROM i GROUP BY promotion_id, stage, island
"""

LOAD_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in (
        "daily_uber_aggr",
        "dsp_hourly_impression_enhanced_v2",
        "daily_promotion",
        "daily_shared_budget",
        "daily_eig",
        "daily_overbid",
        "promotion",
        "campaign",
        "app",
        "admin_user",
        "company",
        "sfdc_accounts_users",
    )
)

INGEST_REALIZED_FACT_SQL = """
SELECT dt, COUNT(*) AS "rows",
  COUNT(*) FILTER (WHERE TRY_CAST(promotion_id AS BIGINT) IS NULL) AS bad_id_rows,
  COUNT(*) FILTER (WHERE model_strategy IS NULL) AS null_strategy_rows
FROM daily_uber_aggr GROUP BY dt
"""

INGEST_SNAPSHOTS_SQL = """
SELECT dt, COUNT(*) AS "rows",
  COUNT(*) FILTER (WHERE TRY_CAST(hour_pst_now AS INTEGER) = 22 AND date_pst_now = dt) AS cutoff_rows,
  COUNT(*) FILTER (WHERE TRY_CAST(hour_pst_now AS INTEGER) IS NULL) AS bad_hour_rows
FROM dsp_hourly_impression_enhanced_v2 GROUP BY dt
"""

STREAMING_EARLY_ROLLUP_SQL = "SELECT * FROM early_rollup"

DAILY_FORECAST_RUN_SQL = f"""
WITH {_FORECASTS}
SELECT 'performance_table' AS output_name, {AS_OF} AS as_of, COUNT(*) AS row_count FROM performance_rows
UNION ALL SELECT 'segment_daily_totals', {AS_OF}, COUNT(*) FROM totals
UNION ALL SELECT 'segment_forecasts', {AS_OF}, COUNT(*) FROM forecasts WHERE segment IN {_FITTED}
UNION ALL SELECT 'forecast_summary', {AS_OF}, COUNT(*) FROM totals WHERE segment = 'overall'
UNION ALL SELECT 'comparison_series', {AS_OF}, 12 * COUNT(*) FROM totals WHERE segment = 'overall'
UNION ALL SELECT 'margin_series', {AS_OF}, 3 * COUNT(*) FROM totals WHERE segment = 'overall'
UNION ALL SELECT 'iap_maturity_series', {AS_OF}, 5 * COUNT(*) FROM totals WHERE segment = 'overall'
"""
