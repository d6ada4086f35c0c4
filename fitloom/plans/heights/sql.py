"""DuckDB SQL equivalents of the height jobs, run against views named after the input tables."""

from fitloom.plans.sql_parts import expand_template, finite, number, trimmed

_POINTS = """(
    SELECT clinic_id, measured_at::date AS measured_on, age_months AS x, height_feet AS y
    FROM child_heights WHERE isfinite(age_months) AND isfinite(height_feet)
)"""
_REGRESSION_AGGREGATES = """
    count(*) AS n, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope, avg(y) - slope * avg(x) AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r2"""

CLINIC_LINES = f"SELECT clinic_id, {_REGRESSION_AGGREGATES} FROM {_POINTS} WHERE clinic_id IS NOT NULL GROUP BY clinic_id"

RUNNING_LINES = f"""
SELECT days.measured_on, {_REGRESSION_AGGREGATES}
FROM (SELECT DISTINCT measured_on FROM {_POINTS}) days JOIN {_POINTS} seen ON seen.measured_on <= days.measured_on
GROUP BY days.measured_on"""

SCATTER_BINS = f"""
SELECT age_bin, height_bin, x0 + age_bin * (x1 - x0) / 20 AS age_from,
       y0 + height_bin * (y1 - y0) / 20 AS height_from, count(*) AS n
FROM (
    SELECT min(x) OVER () AS x0, max(x) OVER () AS x1, min(y) OVER () AS y0, max(y) OVER () AS y1,
           CASE WHEN x0 = x1 THEN 0 ELSE least(floor(20 * (x - x0) / (x1 - x0)), 19)::int END AS age_bin,
           CASE WHEN y0 = y1 THEN 0 ELSE least(floor(20 * (y - y0) / (y1 - y0)), 19)::int END AS height_bin
    FROM {_POINTS}
)
GROUP BY ALL"""

_OVER_COMPLETE_ROWS = "FILTER (y + a + b + c IS NOT NULL) OVER ()"
_PAIRS = ("aa", "ab", "ac", "bb", "bc", "cc", "ya", "yb", "yc")
# Solve for the three coefficients from the covariances using Cramer's rule. The predictors must not be collinear.
_SCORED = f"""
WITH children AS (
    SELECT child_id, measured_at, {finite("height_feet")} AS y, {finite("age_months")} AS a,
           {finite("height_birth_feet")} AS b,
           CASE biological_sex WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE {number(trimmed("biological_sex"))} END AS c
    FROM child_heights
),
moments AS (
    SELECT *, {expand_template(f"avg($) {_OVER_COMPLETE_ROWS} AS $0", "yabc")},
           {", ".join(f"covar_pop({i}, {j}) {_OVER_COMPLETE_ROWS} AS {i}{j}" for i, j in _PAIRS)}
    FROM children
)
SELECT child_id, measured_at, c AS sex, y0 + (
           (a - a0) * (ya * (bb * cc - bc * bc) + yb * (ac * bc - ab * cc) + yc * (ab * bc - ac * bb))
           + (b - b0) * (ya * (ac * bc - ab * cc) + yb * (aa * cc - ac * ac) + yc * (ab * ac - aa * bc))
           + (c - c0) * (ya * (ab * bc - ac * bb) + yb * (ab * ac - aa * bc) + yc * (aa * bb - ab * ab))
       ) / (aa * (bb * cc - bc * bc) + ab * (ac * bc - ab * cc) + ac * (ab * bc - ac * bb)) AS predicted,
       y - predicted AS residual
FROM moments"""

SCORED_CHILDREN = f"SELECT child_id, sex, predicted, residual FROM ({_SCORED})"

DAILY_MODEL_ERROR = f"""
SELECT measured_at::date AS measured_on, count(*) AS n, avg(residual) AS mean_residual,
       sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae
FROM ({_SCORED}) WHERE residual IS NOT NULL GROUP BY measured_on"""
