"""DuckDB reference queries for the time series jobs, run against views named after the input tables."""

from fitloom.plans.sql_parts import finite, log, robust_scale, rolling, rounded

_READING_COLUMNS = "point_id, series_id, observed_at"
_READINGS = (
    f"(SELECT {_READING_COLUMNS}, {finite('amount')} AS amount FROM indicator_points)"
)
_SERIES_WINDOW = "WINDOW w AS (PARTITION BY series_id ORDER BY observed_at, point_id)"
_FORWARD_FILLED = f"(SELECT *, last_value(amount IGNORE NULLS) OVER w AS filled FROM {_READINGS} {_SERIES_WINDOW})"
_ROLE = "CASE WHEN year(observed_at) <= 2014 THEN 'train' ELSE 'test' END AS role"
_TREND = f"""
    growth, {rolling("avg", "growth", 3, 1)} AS prior_mean, {rolling("stddev_samp", "growth", 3, 1)} AS prior_std,
    growth - prior_mean AS trend_dev"""

REPEATED_TIMES = """
SELECT series_id, observed_at, count(*) AS n_rows FROM indicator_points GROUP BY ALL HAVING n_rows > 1"""

AFTER_WARM_UP = f"""
SELECT {_READING_COLUMNS}, amount, row_number() OVER w - 1 AS position
FROM {_READINGS} {_SERIES_WINDOW} QUALIFY position >= 3 AND lead(point_id) OVER w IS NOT NULL"""

GROWTH_RATES = f"""
SELECT {_READING_COLUMNS}, amount / nullif(lag(amount) OVER w, 0) - 1 AS growth,
       filled / nullif(lag(filled) OVER w, 0) - 1 AS growth_filled
FROM {_FORWARD_FILLED} {_SERIES_WINDOW}"""

LAGS_AND_LEAD = f"""
SELECT {_READING_COLUMNS}, amount, lag(amount) OVER w AS lag1, lag(amount, 2) OVER w AS lag2, amount - lag1 AS delta,
       lead(amount) OVER w AS next_amount
FROM {_READINGS} {_SERIES_WINDOW}"""

LOG_GROWTH_TARGET = f"""
SELECT {_READING_COLUMNS}, log_amount, lead(log_amount) OVER w - log_amount AS prediction_target, {_ROLE}
FROM (SELECT *, {log("amount")} AS log_amount FROM {_READINGS}) {_SERIES_WINDOW} QUALIFY prediction_target IS NOT NULL"""

ROLLING_STATS = f"""
SELECT {_READING_COLUMNS}, {rolling("avg", "amount", 2, 0)} AS rmean3, {rolling("stddev_samp", "amount", 2, 0)} AS rstd3,
       amount - rmean3 AS trend_dev
FROM {_READINGS} {_SERIES_WINDOW}"""

PRIOR_TREND = f"""
SELECT {_READING_COLUMNS}, {_TREND}
FROM (SELECT *, filled / nullif(lag(filled) OVER w, 0) - 1 AS growth FROM {_FORWARD_FILLED} {_SERIES_WINDOW}) {_SERIES_WINDOW}"""

LATEST_TREND = f"""
SELECT series_id, count(*) OVER w AS n, point_id, observed_at, amount, {_TREND},
       coalesce(growth < 0, false)::int AS is_decline
FROM (SELECT *, amount / nullif(lag(amount) OVER w, 0) - 1 AS growth FROM {_READINGS} WHERE amount IS NOT NULL {_SERIES_WINDOW})
{_SERIES_WINDOW} QUALIFY lead(point_id) OVER w IS NULL"""

_FOLDS = f"""
SELECT point_id, series_id, fold, position, amount,
       CASE WHEN position >= n - (5 - fold) * (n // 6) THEN 'test' ELSE 'train' END AS role
FROM (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS fold
    FROM (
        SELECT *, row_number() OVER w - 1 AS position, count(*) OVER (PARTITION BY series_id) AS n
        FROM {_READINGS} {_SERIES_WINDOW}
    )
)
WHERE n >= 6 AND position < n - (4 - fold) * (n // 6)"""

EXPANDING_FOLDS = f"SELECT * EXCLUDE (amount) FROM ({_FOLDS})"

SCALE_PER_FOLD = f"""
WITH folds AS ({_FOLDS}),
scales AS (SELECT series_id, fold, {robust_scale("amount")} FROM folds WHERE role = 'train' GROUP BY ALL)
SELECT point_id, series_id, fold, position, role, center, spread, (amount - center) / spread AS scaled
FROM folds LEFT JOIN scales USING (series_id, fold)"""

FORECAST_METRICS = f"""
SELECT series_id, count(*) AS n, avg(miss * miss) AS mse, sqrt(mse) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN min(amount) = max(amount) THEN (mse = 0)::double ELSE 1 - mse / var_pop(amount) END AS r2,
       CASE WHEN min(amount) = max(amount) THEN (min(miss) = max(miss))::double
            ELSE 1 - var_pop(miss) / var_pop(amount) END AS explained_variance
FROM (SELECT *, amount - lag(amount) OVER w AS miss FROM {_READINGS} {_SERIES_WINDOW})
WHERE miss IS NOT NULL GROUP BY series_id"""

GENERALIZATION_GAP = f"""
WITH pairs AS (
    SELECT series_id, {_ROLE}, amount AS x, lead(amount) OVER w AS y
    FROM {_READINGS} {_SERIES_WINDOW} QUALIFY x IS NOT NULL AND y IS NOT NULL
),
fits AS (
    SELECT series_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs WHERE role = 'train' GROUP BY series_id HAVING min(x) < max(x)
),
sides AS (
    SELECT series_id, role, count(*) AS n, 1 - avg((y - intercept - slope * x) ** 2) / var_pop(y) AS r2
    FROM pairs JOIN fits USING (series_id) GROUP BY ALL HAVING min(y) < max(y)
)
SELECT series_id, a.n AS train_rows, b.n AS test_rows, a.r2 AS r2_train, b.r2 AS r2_test,
       {rounded("a.r2", 4)} - {rounded("b.r2", 4)} AS gap
FROM sides a JOIN sides b USING (series_id) WHERE a.role = 'train' AND b.role = 'test'"""

MONTHLY_REVENUE_TREND = f"""
WITH months AS (
    SELECT o_orderpriority, (100 * year(o_orderdate) + month(o_orderdate))::int AS year_month,
           sum(o_totalprice) AS revenue
    FROM orders WHERE o_orderpriority IS NOT NULL AND o_orderdate IS NOT NULL AND isfinite(o_totalprice)
    GROUP BY ALL
),
grown AS (
    SELECT *, revenue / nullif(lag(revenue) OVER w, 0) - 1 AS growth, {log("revenue")} AS log_revenue
    FROM months WINDOW w AS (PARTITION BY o_orderpriority ORDER BY year_month)
)
SELECT o_orderpriority, year_month, revenue, {_TREND}, coalesce(growth < 0, false)::int AS is_decline,
       lead(log_revenue) OVER w - log_revenue AS prediction_target
FROM grown WINDOW w AS (PARTITION BY o_orderpriority ORDER BY year_month) QUALIFY prediction_target IS NOT NULL"""
