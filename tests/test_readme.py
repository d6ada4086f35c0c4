import re
from pathlib import Path


def test_readme_example_runs(spark, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    example = re.search(
        r"## Build your own study.*?```python\n(.*?)```", readme, re.DOTALL
    )[1]
    month_expr = "202001 + 100 * (id DIV 24) + id DIV 2 % 12 AS month"
    sales_df = spark.range(120).selectExpr(
        "id % 2 AS shop",
        month_expr,
        "if(id = 31, NULL, 100 + id + 9 * sin(id)) AS amount",
    )
    exec(example, {"sales": sales_df})
    stdout = capsys.readouterr().out
    assert "r2_test" in stdout and "NULL" not in stdout
