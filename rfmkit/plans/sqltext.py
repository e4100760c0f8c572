"""Small builders for the text of reference SQL (DuckDB dialect).

The reference queries restate what each job returns in plain SQL, with
whole-table ``NTILE`` windows and direct joins, so that tests can compare the
distributed plans with an independent formulation. Exact rounding is done in
128-bit integers, as decimal division in SQL engines rounds the quotient.
"""

from __future__ import annotations


def hugeint(expr: str, scale: int) -> str:
    """``expr`` (a decimal of the given scale, or an integer) as an exact HUGEINT of units of 10^-scale."""
    if scale == 0:
        return f"CAST({expr} AS HUGEINT)"
    return f"CAST(({expr}) * {10**scale} AS HUGEINT)"


def ratio(a: str, b: str, s: int, a_scale: int = 0, b_scale: int = 0, precision: int = 38) -> str:
    """SQL for ``a / b`` rounded half away from zero to ``s`` places, exactly.

    ``a_scale`` and ``b_scale`` are the decimal scales of the operands.
    """
    return ratio_units(hugeint(a, a_scale), hugeint(b, b_scale), s, a_scale, b_scale, precision)


def ratio_units(A: str, B: str, s: int, a_scale: int = 0, b_scale: int = 0, precision: int = 38) -> str:
    """Like :func:`ratio` for HUGEINT operands counted in units of 10^-a_scale and 10^-b_scale."""
    num = f"(abs({A}) * {10 ** (s + b_scale)})"
    den = f"(abs({B}) * {10 ** a_scale})"
    q = f"((2 * {num} + {den}) // (2 * {den}))"
    unit = "1" if s == 0 else "0." + "0" * (s - 1) + "1"
    return f"CAST(CAST(sign({A}) * sign({B}) * {q} AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{s}))"


def day_diff(start: str, end: str) -> str:
    return f"date_diff('day', CAST({start} AS DATE), CAST({end} AS DATE))"
