"""Tail probabilities and critical values for the F and t distributions, which Spark SQL lacks.

These functions are evaluated once per test on aggregated values, and remain accurate when the
degrees of freedom reach the trillions.
"""

import itertools
import math

SMALLEST_P_VALUE = 1e-300


def f_survival(f_stat: float, df_between: float, df_within: float) -> float:
    """Return P(F > f_stat). Probabilities below ``SMALLEST_P_VALUE`` are returned as 0."""
    odds = f_stat * df_between / df_within
    if odds <= 0:
        return 1.0
    if math.isinf(odds):
        return 0.0
    a, b = df_within / 2, df_between / 2
    x, y = 1 / (1 + odds), odds / (1 + odds)
    prefactor = math.exp(
        -a * math.log1p(odds) - b * math.log1p(1 / odds) - _log_beta(a, b)
    )
    p_value = (
        prefactor / _beta_continued_fraction(a, b, x, y)
        if f_stat >= 1
        else 1 - prefactor / _beta_continued_fraction(b, a, y, x)
    )
    return p_value if p_value >= SMALLEST_P_VALUE else 0.0


def t_critical(confidence: float, df: float) -> float:
    """Return the two-sided critical value of Student's t distribution at the given ``confidence`` level."""
    if not 0 < confidence < 1:
        raise ValueError(
            f"confidence must lie strictly between 0 and 1, got {confidence}"
        )

    def is_below_critical(t: float) -> bool:
        return f_survival(t * t, 1, df) > 1 - confidence

    low, high = 0.0, 1.0
    while is_below_critical(high):
        low, high = high, 2 * high
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if is_below_critical(mid) else (low, mid)
    return high


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1000:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series for lgamma(total) - lgamma(large) to avoid catastrophic cancellation.
    total = small + large
    lgamma_diff = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(total) - 1
    )
    lgamma_diff += (1 / total - 1 / large) / 12 - (total**-3 - large**-3) / 360
    return math.lgamma(small) - lgamma_diff


def _beta_continued_fraction(a: float, b: float, x: float, y: float) -> float:
    """Evaluate the incomplete beta function's continued fraction (DiDonato and Morris, 1992), where y = 1 - x."""
    offset = a * y - b * x + 1
    value = lentz_c = a * offset / (a + 1)
    lentz_d = 0.0
    for m in itertools.count(1):
        term = m * (b - m) * x / (a + 2 * m - 1)
        numerator = term * x * (a + m - 1) * (a + b + m - 1) / (a + 2 * m - 1)
        denominator = m + term + (a + m) * (offset + m * (1 + y)) / (a + 2 * m + 1)
        lentz_d = 1 / (denominator + numerator * lentz_d)
        lentz_c = denominator + numerator / lentz_c
        value *= lentz_c * lentz_d
        if not abs(lentz_c * lentz_d - 1) > 1e-15:
            return value
