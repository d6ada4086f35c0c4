"""Null-safe arithmetic. Null is the only missing value, and zero or null inputs never raise."""

from __future__ import annotations


def finite(value: str) -> str:
    """Return the value as a double, or null if it is NaN or infinite."""
    # Modulo infinity yields the value itself or NaN, so an expensive ``value`` is evaluated only once.
    return f"nanvl(({value}) % double('inf'), double(NULL))"


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return f"try_divide({numerator}, {denominator})"


def surplus_rate(income: str, spending: str) -> str:
    """Return the fraction of ``income`` left after ``spending``; negative for a deficit."""
    return ratio(f"({income}) - ({spending})", income)


def percent_to_fraction(value: str) -> str:
    """Convert a percentage to a fraction, e.g. 7.5 to 0.075."""
    return f"(({value}) / 100D)"


def natural_log(value: str) -> str:
    """Return the natural logarithm, or null if the value is not positive."""
    return f"ln({value})"


def below_flag(value: str, threshold: float = 0) -> str:
    """Return 1 if the value is below the threshold, otherwise 0 (including for null)."""
    return f"if(({value}) < {float(threshold)!r}D, 1, 0)"


def round_half_even(value: str, digits: int) -> str:
    """Round as NumPy does: scale in double precision, round half to even, then scale back.

    Spark's ``bround`` uses the decimal representation instead, so it rounds 0.5015 to 0.502
    whereas this returns 0.501.
    """
    return f"(rint(({value}) * 1e{digits}D) / 1e{digits}D)"


def signed_label(value: str, digits: int = 4) -> str:
    """Format the value with an explicit sign, e.g. ``+0.0123``. Nulls are preserved."""
    return (
        f"if(({value}) IS NULL, NULL, format_string('%+.{digits}f', double({value})))"
    )
