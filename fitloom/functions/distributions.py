"""Tail probabilities, computed in the JVM by the Commons Math library that ships with Spark."""

from __future__ import annotations

# P-values below this threshold (roughly machine epsilon for doubles) are reported as 0.
MIN_P_VALUE = 2e-16

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def _call_java_method(java_class: str, method: str, *args: str) -> str:
    all_not_null = " AND ".join(f"({arg}) IS NOT NULL" for arg in args)
    double_args = ", ".join(f"double({arg})" for arg in args)
    return f"if({all_not_null}, double(java_method('{_SPECIAL_FUNCTIONS_PACKAGE}.{java_class}', '{method}', {double_args})), NULL)"


def f_upper_tail(f_stat: str, numerator_dof: str, denominator_dof: str) -> str:
    """Return the upper-tail probability of the F distribution."""
    x = f"try_divide({denominator_dof}, ({denominator_dof}) + ({numerator_dof}) * ({f_stat}))"
    return _call_java_method(
        "Beta",
        "regularizedBeta",
        x,
        f"({denominator_dof}) / 2D",
        f"({numerator_dof}) / 2D",
    )


def student_two_sided(t_stat: str, dof: str) -> str:
    """Return the two-sided p-value under Student's t distribution."""
    return f_upper_tail(f"({t_stat}) * ({t_stat})", "1", dof)


def chi_square_upper_tail(x: str, dof: str) -> str:
    """Return the upper-tail probability of the chi-square distribution."""
    return _call_java_method(
        "Gamma", "regularizedGammaQ", f"({dof}) / 2D", f"({x}) / 2D"
    )


def zero_small_p_value(p_value: str) -> str:
    """Replace p-values below ``MIN_P_VALUE`` with 0 for reporting."""
    return f"if({p_value} < {MIN_P_VALUE}D, 0D, {p_value})"
