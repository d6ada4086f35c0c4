"""DuckDB SQL equivalents of the accounts jobs, run against views named after the input tables."""

from fitloom.plans.accounts.features import (
    FOREST_FEATURES,
    GROWTH_COLUMNS,
    LASSO_FEATURES,
    LASSO_LAG_COLUMNS,
    TREND_COLUMNS,
)
from fitloom.plans.sql_parts import (
    correlations,
    expand_template,
    log,
    number,
    robust_scale,
    rolling,
    rounded,
    trimmed,
)
from fitloom.sources.schemas import LEVELS, MEASURES

_SERIES_WINDOW = "WINDOW w AS (PARTITION BY economy_id ORDER BY acct_year)"
_CLEANED_TEXT = trimmed("replace($, ',', '')")

CURRENT_ACCOUNTS = f"""
SELECT economy_id, acct_year, record_id, {expand_template(number("$") + " AS $", MEASURES)}
FROM (
    SELECT economy_id, acct_year, record_id, {expand_template(_CLEANED_TEXT + " AS $", MEASURES)}
    FROM yearly_accounts WHERE acct_year IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY economy_id, acct_year)
)"""

BAD_CELLS = f"""
SELECT record_id, economy_id, acct_year, measure, raw_text
FROM (
    SELECT *, {expand_template(_CLEANED_TEXT, ["raw_text"])} AS bare
    FROM (UNPIVOT yearly_accounts ON {expand_template("$", MEASURES)} INTO NAME measure VALUE raw_text)
)
WHERE bare NOT IN ('', 'NA', 'N/A', 'NaN', 'nan') AND {number("bare")} IS NULL"""

YEAR_CHECK = f"""
SELECT economy_id, count(*) AS n_rows, count(*) - count(acct_year) AS null_year_rows,
       count(DISTINCT acct_year) AS n_years, min(acct_year) AS first_year, max(acct_year) AS last_year,
       count(DISTINCT acct_year) FILTER (step = 0) AS repeated_years,
       coalesce(last_year::bigint - first_year + 1 - n_years, 0) AS missing_years,
       greatest(max(step) - 1, 0)::bigint AS longest_gap
FROM (SELECT economy_id, acct_year, acct_year::bigint - lag(acct_year) OVER w AS step FROM yearly_accounts {_SERIES_WINDOW})
GROUP BY economy_id"""

ACCOUNT_RATIOS = f"""
SELECT economy_id, acct_year, {rounded("wages / nullif(income, 0)", 3)} AS wage_ratio,
       {rounded("transfers / nullif(income, 0)", 3)} AS transfer_dependency,
       {rounded("taxes / nullif(income, 0)", 3)} AS tax_ratio,
       {rounded("consumption / nullif(gdp, 0)", 3)} AS consumption_share,
       {rounded("(wages - consumption) / nullif(wages, 0)", 3)} AS wage_surplus_rate, saving_pct / 100 AS savings_rate
FROM ({CURRENT_ACCOUNTS})"""

_RATES = f"""
SELECT *, {expand_template("$_filled / nullif(lag($_filled) OVER w, 0) - 1 AS $_yoy", GROWTH_COLUMNS)},
       saving_pct / 100 AS savings_rate, wages / nullif(income, 0) AS wage_ratio,
       transfers / nullif(income, 0) AS transfer_dependency, consumption / nullif(gdp, 0) AS consumption_share,
       taxes / nullif(income, 0) AS tax_ratio, coalesce(gdp_yoy < 0, false)::int AS is_recession,
       lead(log_gdp) OVER w - log_gdp AS prediction_target, log_gdp - lag(log_gdp) OVER w AS last_growth
FROM (
    SELECT *, {expand_template("last_value($ IGNORE NULLS) OVER w AS $_filled", GROWTH_COLUMNS)}, {log("gdp")} AS log_gdp
    FROM ({CURRENT_ACCOUNTS}) {_SERIES_WINDOW}
) {_SERIES_WINDOW}"""

RECESSION_FLAGS = f"""
SELECT economy_id, acct_year, gdp_yoy, is_recession, lag(is_recession, 1, 0) OVER w AS is_recession_lag1
FROM ({_RATES}) {_SERIES_WINDOW}"""

GROWTH_RANKING = f"""
SELECT economy_id, acct_year, gdp_yoy,
       row_number() OVER (ORDER BY gdp_yoy DESC NULLS LAST, economy_id, acct_year) - 1 AS position
FROM ({_RATES})"""

TOP_GROWTH_BY_YEAR = f"""
SELECT acct_year, (row_number() OVER (PARTITION BY acct_year ORDER BY gdp_yoy DESC, economy_id) - 1)::int AS position,
       economy_id, gdp_yoy
FROM ({_RATES}) WHERE gdp_yoy IS NOT NULL QUALIFY position < 15"""

GROWTH_RESIDUAL_REPORT = f"""
SELECT economy_id, acct_year, prediction_target AS actual, last_growth AS predicted,
       CASE WHEN abs(actual - predicted) < 1e-12 THEN 0 ELSE actual - predicted END AS residual,
       CASE WHEN residual >= 0 THEN 'Under-prediction' ELSE 'Over-prediction' END AS direction,
       printf('%+.4f', residual) AS residual_label
FROM ({_RATES}) WHERE acct_year > 2014 AND prediction_target - last_growth IS NOT NULL"""

ROBUST_SCALED_LEVELS = f"""
WITH levels AS (
    SELECT economy_id, acct_year, unnest([{expand_template("'$'", LEVELS)}]) AS measure, unnest([{expand_template("$", LEVELS)}]) AS x,
           CASE WHEN acct_year <= 2014 THEN 'train' ELSE 'test' END AS role
    FROM ({CURRENT_ACCOUNTS})
),
scales AS (SELECT economy_id, measure, {robust_scale("x")} FROM levels WHERE role = 'train' GROUP BY ALL)
SELECT economy_id, acct_year, measure, role, center, spread, (x - center) / spread AS scaled
FROM levels LEFT JOIN scales USING (economy_id, measure)"""

_TREND_TEMPLATE = f"""
    {rolling("avg", "$", 3, 1)} AS $_rmean3, {rolling("stddev_samp", "$", 3, 1)} AS $_rstd3,
    $ - $_rmean3 AS $_trend_dev"""
_LABELLED_YEARS = f"""
SELECT *, {expand_template(_TREND_TEMPLATE, TREND_COLUMNS)}, {expand_template("lag($) OVER w AS $_lag1, lag($, 2) OVER w AS $_lag2", LASSO_LAG_COLUMNS)},
       lag(is_recession) OVER w AS is_recession_lag1
FROM ({_RATES}) {_SERIES_WINDOW} QUALIFY prediction_target IS NOT NULL"""

GROWTH_FEATURES_LASSO = f"""
SELECT economy_id, acct_year, {expand_template("coalesce($, 0) AS $", LASSO_FEATURES)}, prediction_target
FROM ({_LABELLED_YEARS})"""

GROWTH_FEATURES_FOREST = f"""
SELECT economy_id, acct_year, {expand_template("coalesce($, 0) AS $", FOREST_FEATURES)}, prediction_target
FROM ({_LABELLED_YEARS})"""

GROWTH_FEATURE_CORRELATIONS = correlations(
    f"FROM ({GROWTH_FEATURES_LASSO}) WHERE acct_year <= 2014",
    (*LASSO_FEATURES, "prediction_target"),
)
