"""Decimal-exact means without the cost of decimal arithmetic.

``round(avg(x), 2)`` depends on summation order: the mean of 0.01 and 0.02 may round either way, so a
retried task can change a mart. High-precision decimal sums are exact but much slower, and overflow on
very large values. A *total* is therefore a struct of integer components, which doubles add losslessly:

``count``
    the number of finite values; null, NaN and infinities are skipped;
``thousandths``
    the sum in whole thousandths, which is sufficient for typical readings;
``fine``
    the residual from rounding to thousandths, in whole units of 1e-18;
``millions`` and ``quadrillions``
    the high-order digits of values >= 1e6, whose low-order digits go into ``thousandths``;
``vast``
    the sum of values >= 1e30, scaled down by a power of two to prevent overflow.

Sums are exact for up to a million values below 1e24, regardless of cancellation, and for many more smaller values.
Only values >= 1e30 are summed at double precision. A mean is rounded exactly when its
final sum is below 1e12, and has double precision beyond that.
Build totals with ``totals``, combine them with ``merged_totals`` and read them with the other functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOTAL_FIELDS = ("count", "thousandths", "fine", "millions", "quadrillions", "vast")
_OVERFLOW_SCALE = "power(2, 64)"


def _total(name: str) -> Column:
    value, magnitude = f"`{name}`", f"abs(`{name}`)"
    is_finite = f"{magnitude} < double('inf')"
    is_fast_path = f"{magnitude} < 1e6 AND rint({value} * 1000) / 1000 = {value}"
    # These decimal casts are slow, but only run for large values and those with more than three decimal places.
    rounded = f"cast({value} AS decimal(34, 3))"
    residual = f"cast({value} AS decimal(33, 18)) - cast({value} AS decimal(19, 3))"
    is_large = f"{magnitude} >= 1e5 AND {magnitude} < 1e30"
    return F.expr(
        f"""named_struct(
            'count', count(CASE WHEN {is_finite} THEN 1 END),
            'thousandths', sum(CASE WHEN {is_fast_path} THEN rint({value} * 1000)
                                    WHEN {magnitude} < 1e30 THEN double({rounded} % 1000000 * 1000)
                                    WHEN {is_finite} THEN 0 END),
            'fine', sum(if({magnitude} < 1e15 AND NOT ({is_fast_path}), double(({residual}) * 1000000000000000000), 0)),
            'millions', sum(if({is_large}, double({rounded} % 1000000000000000 div 1000000), 0)),
            'quadrillions', sum(if({is_large}, double({rounded} div 1000000000000000), 0)),
            'vast', sum(CASE WHEN {magnitude} < 1e30 THEN 0 WHEN {is_finite} THEN {value} / {_OVERFLOW_SCALE} END))"""
    )


def totals(*names: str) -> list[Column]:
    """Aggregate each named double column into a total struct with the same name."""
    return [_total(name).alias(name) for name in names]


def merged_totals(*names: str) -> list[Column]:
    """Aggregate each named column of partial totals into one total with the same name."""
    sums = {
        name: ", ".join(f"sum({name}.{field}) AS {field}" for field in _TOTAL_FIELDS)
        for name in names
    }
    return [F.expr(f"struct({fields}) AS {name}") for name, fields in sums.items()]


def _whole_thousandths(total: str) -> str:
    """Return SQL for the sum in whole thousandths, adding high-order digits first so cancellation precedes rounding."""
    return (
        f"(({total}.quadrillions * 1e9 + {total}.millions) * 1e9 + {total}.thousandths)"
    )


def _overflow_mean(total: str) -> str:
    return f"{total}.vast / {total}.count * {_OVERFLOW_SCALE}"


def mean(total: str) -> Column:
    """Return the unrounded mean of a total, or null if it has no values."""
    return F.expr(
        f"({_whole_thousandths(total)} + {total}.fine / 1e15) / ({total}.count * 1e3) + {_overflow_mean(total)}"
    )


def _in_thousandths(total: str) -> str:
    """Return SQL for the sum in thousandths. Any fractional part becomes 0.5, preserving comparisons with integers."""
    residual = f"(floor({total}.fine / 1e15) + ceil({total}.fine / 1e15)) * 5e-1"
    return f"({_whole_thousandths(total)} + {residual})"


def rounded_mean(total: str) -> Column:
    """Return the mean of a total to two decimal places, rounding half away from zero."""
    # Scaling by the next double above 1 breaks ties away from zero without pushing other quotients past a midpoint.
    tie_breaker = (
        f"if(abs({total}.quadrillions) > {total}.count, 1, {math.nextafter(1, 2)}D)"
    )
    return F.expr(
        f"rint({_in_thousandths(total)} / ({total}.count * 1e1) * {tie_breaker}) / 100 + {_overflow_mean(total)}"
    )


def banding_mean(total: str) -> Column:
    """Return an approximate mean that exceeds a bound of up to three decimals if and only if the exact mean does.

    A plain double-precision mean may equal a bound from which the exact mean differs slightly.
    """
    return F.expr(
        f"({_in_thousandths(total)} + {total}.vast * (1e3 * {_OVERFLOW_SCALE})) / ({total}.count * 1e3)"
    )
