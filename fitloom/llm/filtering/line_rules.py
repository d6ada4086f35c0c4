"""Line-level filtering: remove lines that fail a rule, then reject documents that lose too much text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.functions.sql import literal
from fitloom.llm.common.batches import unused_name

# Lowercase phrases that indicate legal notices and website boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "creative commons",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under",
    "skip to content",
    "spdx-license-identifier",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
_MAX_BOILERPLATE_CHARS = 200

# SQL predicates that reject a trimmed, non-empty `line`. Each line is attributed to the first matching rule.
LINE_RULES = {
    "boilerplate": f"length(line) <= {_MAX_BOILERPLATE_CHARS} AND lower(line) RLIKE {literal('|'.join(BOILERPLATE_PHRASES))}",
    # Menus and breadcrumbs: at least two separators, and at least one per 30 characters.
    "navigation": "regexp_count(line, ' [|>/»›·•] ') >= greatest(2, length(line) / 30)",
    # At least three symbols or punctuation marks, making up at least 10% of the line.
    "heavy_punctuation": "regexp_count(line, '[#*$%&|<>{}~^=!?]') >= greatest(3, length(line) / 10)",
    "no_end_punctuation": r"""NOT right(line, 4) RLIKE r'[.!?…:;。！？؟।][\x22\x27”’»)\]」 ]*\z'""",
}

_WHITE_SPACE = r"' \u0009\u000B\u000C\u000D'"


def clean_lines(
    docs: DataFrame, rules: Mapping[str, str] = LINE_RULES, max_loss: float = 0.4
) -> DataFrame:
    """Apply ``rules`` to every line of ``text``, without a shuffle or a Python UDF.

    Adds ``clean_text`` (failing lines removed), ``n_lines`` (non-blank lines), ``n_<rule>_lines`` for
    each rule, ``lost_share`` (fraction of line characters removed), and ``kept`` (true if some text
    remains and ``lost_share`` is at most ``max_loss``). Blank lines are preserved, so a text with no
    failing lines is unchanged. Null and empty texts have zero loss and are not kept. Each row is
    evaluated independently, regardless of its length or any duplicates.
    """
    when_clauses = "".join(
        f" WHEN {predicate} THEN {literal(name)}" for name, predicate in rules.items()
    )
    lines_sql = r"split(coalesce(text, ''), '\n')"
    lines_col = unused_name(docs, "_lines")
    classify_sql = f"""zip_with({lines_sql}, transform({lines_sql}, raw -> btrim(raw, {_WHITE_SPACE})), (raw, line) -> named_struct(
        'raw', raw, 'chars', length(line), 'broke', CASE WHEN line = '' THEN string(NULL){when_clauses} END))"""

    def sum_if(value: str, condition: str) -> str:
        return f"aggregate({lines_col}, 0L, (total, line) -> total + if({condition}, {value}, 0))"

    removed_chars = sum_if("line.chars", "line.broke IS NOT NULL")
    remaining_chars = sum_if("line.chars", "line.broke IS NULL")
    lost_share = f"{removed_chars} / greatest({sum_if('line.chars', 'true')}, 1)"
    output_exprs = {
        "clean_text": rf"array_join(filter({lines_col}, line -> line.broke IS NULL).raw, '\n')",
        "n_lines": sum_if("1", "line.chars > 0"),
        **{
            f"n_{name}_lines": sum_if("1", f"line.broke = {literal(name)}")
            for name in rules
        },
        "lost_share": lost_share,
        "kept": f"{remaining_chars} > 0 AND {lost_share} <= {literal(float(max_loss))}",
    }
    # Explode a single-element array to block predicate pushdown, which would re-evaluate the rules.
    with_lines = docs.withColumn(lines_col, expr(f"explode(array({classify_sql}))"))
    return with_lines.withColumns(
        {name: expr(sql) for name, sql in output_exprs.items()}
    ).drop(lines_col)
