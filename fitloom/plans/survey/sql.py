"""DuckDB reference queries for the school study, run against views named after the input tables."""

from fitloom.plans.sql_parts import correlations, expand_template, finite, rounded
from fitloom.sources.schemas import BACKGROUND, ITEMS, SCHOOL_ANSWERS, TEACHER_MEASURES

_VARIABLES = (
    "totwgts",
    "is18c_plan_capacity",
    *BACKGROUND,
    *ITEMS,
    *TEACHER_MEASURES,
    *SCHOOL_ANSWERS,
)
_STUDENT_COLUMNS = f"""
    idstud, idschool, {finite("totwgts")} AS totwgts, is18c_plan_capacity,
    {expand_template(finite("$") + " AS $", BACKGROUND)}, {expand_template("$", ITEMS)}"""
_TEACHER_MEANS = expand_template(f"avg({finite('$')}) AS $", TEACHER_MEASURES)
_CONTEXT_JOIN = f"""
    students JOIN (SELECT idschool, {_TEACHER_MEANS} FROM teachers GROUP BY idschool) USING (idschool)
    JOIN schools USING (idschool)"""

SURVEY_TABLE = f"SELECT {_STUDENT_COLUMNS}, {expand_template('$', TEACHER_MEASURES + SCHOOL_ANSWERS)} FROM {_CONTEXT_JOIN}"

STUDENTS_WITH_CONTEXT = f"""
SELECT DISTINCT idstud, idschool, submitted_at, is18c_plan_capacity, {expand_template("$", TEACHER_MEASURES + SCHOOL_ANSWERS)}
FROM {_CONTEXT_JOIN}"""

COMMON_SCHOOLS = """
SELECT idschool FROM schools INTERSECT SELECT idschool FROM students INTERSECT SELECT idschool FROM teachers"""

JOIN_LOSSES = """
WITH s AS (SELECT idschool, count(*) AS n, count(DISTINCT idstud) AS people FROM students GROUP BY idschool),
t AS (SELECT idschool, count(*) AS n FROM teachers GROUP BY idschool),
ids AS (SELECT idschool FROM s UNION SELECT idschool FROM t UNION SELECT idschool FROM schools)
SELECT s.idschool IS NOT NULL AS in_students, t.idschool IS NOT NULL AS in_teachers,
       schools.idschool IS NOT NULL AS in_schools, count(ids.idschool) AS n_schools,
       coalesce(sum(s.n), 0)::bigint AS student_rows, coalesce(sum(s.people), 0)::bigint AS n_students,
       coalesce(sum(t.n), 0)::bigint AS teacher_rows
FROM ids LEFT JOIN s ON s.idschool IS NOT DISTINCT FROM ids.idschool
LEFT JOIN t ON t.idschool IS NOT DISTINCT FROM ids.idschool
LEFT JOIN schools ON schools.idschool = ids.idschool
GROUP BY ALL"""

TEACHER_SCHOOL_MEANS = f"""
SELECT idschool, count(*) AS teacher_rows, count({finite("it05f_indiv")}) AS n_indiv,
       count({finite("it06d_indep")}) AS n_indep, {_TEACHER_MEANS}
FROM teachers WHERE idschool IS NOT NULL GROUP BY idschool"""

LATEST_TEACHER_MEANS = f"""
SELECT idschool, count(*) AS teacher_rows, {_TEACHER_MEANS}, max(submitted_at) AS last_submitted_at
FROM teachers WHERE idschool IS NOT NULL GROUP BY idschool"""

STUDENT_ANSWERS_LONG = f"""
UNPIVOT (SELECT DISTINCT idstud, idschool, {expand_template("$", ITEMS)} FROM students)
ON {expand_template("$", ITEMS)} INTO NAME item VALUE answer"""

NUMBERED_STUDENTS = f"""
SELECT row_number() OVER (ORDER BY idstud) - 1 AS row_index, {_STUDENT_COLUMNS}, submitted_at FROM students"""

SURVEY_CORRELATIONS = f"""
SELECT col_a, col_b, n, {rounded("correlation", 2)} AS correlation FROM ({correlations(SURVEY_TABLE, _VARIABLES)})"""

_FILLED_ITEMS = expand_template("coalesce($, 0) AS $", ITEMS)
_SCHOOL_ITEMS = (
    f"SELECT idschool, {_FILLED_ITEMS} FROM students WHERE idschool IS NOT NULL"
)
_LABELLED = f"""
SELECT idstud, idschool, coalesce(is18c_plan_capacity, 0) AS label, {_FILLED_ITEMS},
       CASE WHEN md5('42:' || idstud)[1] IN ('0', '1', '2', '3') THEN 'test' ELSE 'train' END AS role
FROM students WHERE idschool IN ({COMMON_SCHOOLS})"""

ITEM_CORRELATIONS = f"SELECT col_a AS item_a, col_b AS item_b, n, correlation FROM ({correlations(_LABELLED, ITEMS)})"

SCHOOL_ITEM_CORRELATIONS = f"""
SELECT idschool, col_a AS item_a, col_b AS item_b, n, correlation
FROM ({correlations(_SCHOOL_ITEMS, ITEMS, "idschool,")}) WHERE col_a < col_b"""

_DESCRIBE_TEMPLATE = """
SELECT '$' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value
FROM (SELECT $::double AS x FROM combined)"""
SURVEY_DESCRIBE = f"WITH combined AS MATERIALIZED ({SURVEY_TABLE}) {expand_template(_DESCRIBE_TEMPLATE, _VARIABLES, ' UNION ALL ')}"

_NULL_COUNT_TEMPLATE = "SELECT '$' AS column_name, count(*) - count($) AS null_rows, count(*) AS total_rows FROM combined"
SURVEY_NULL_COUNTS = f"""
WITH combined AS MATERIALIZED ({SURVEY_TABLE})
{expand_template(_NULL_COUNT_TEMPLATE, ("idstud", "idschool", *_VARIABLES), " UNION ALL ")}"""

WEIGHTED_TRAINING_TABLE = f"""
SELECT idstud, role, label,
       CASE WHEN role = 'train' THEN count(*) OVER side
           / (count(DISTINCT label) OVER side * count(*) OVER (PARTITION BY role, label)) END AS weight,
       {expand_template("$", ITEMS)}
FROM ({_LABELLED}) WINDOW side AS (PARTITION BY role)"""

_STANDARDISE_TEMPLATE = """
    ($ - (SELECT avg($) FROM train))
    / (SELECT CASE WHEN min($) = max($) THEN 1 ELSE stddev_pop($) END FROM train) AS $"""
STANDARDISED_ITEMS = f"""
WITH labelled AS MATERIALIZED ({_LABELLED}), train AS MATERIALIZED (FROM labelled WHERE role = 'train')
SELECT idstud, role, {expand_template(_STANDARDISE_TEMPLATE, ITEMS)} FROM labelled"""

_BENCHMARK = f"""
WITH labelled AS ({_LABELLED}),
lookup AS (
    SELECT is17a, is17c, is17e, label AS commonest FROM labelled WHERE role = 'train'
    GROUP BY is17a, is17c, is17e, label
    QUALIFY row_number() OVER (PARTITION BY is17a, is17c, is17e ORDER BY count(*) DESC, label) = 1
),
tested AS (
    SELECT idschool, label, coalesce(commonest, 0) AS predicted
    FROM labelled LEFT JOIN lookup USING (is17a, is17c, is17e) WHERE role = 'test'
)"""

SCHOOL_CONFUSION_COUNTS = f"{_BENCHMARK} SELECT idschool, label, predicted, count(*) AS n FROM tested GROUP BY ALL"

SCHOOL_BENCHMARK_SCORES = f"""
{_BENCHMARK},
classes AS (SELECT idschool, label AS class FROM tested UNION SELECT idschool, predicted FROM tested),
scores AS (
    SELECT idschool, count_if(label = class) AS support, count_if(label = class AND predicted = class) AS hits,
           2 * hits / (support + count_if(predicted = class)) AS f
    FROM classes JOIN tested USING (idschool) GROUP BY idschool, class
)
SELECT idschool, sum(support)::bigint AS n, sum(hits) / sum(support) AS accuracy, avg(f) AS macro_f,
       sum(f * support) / sum(support) AS weighted_f
FROM scores GROUP BY idschool"""
