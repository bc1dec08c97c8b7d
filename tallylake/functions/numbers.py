"""Ratio and dispersion expressions that handle empty and constant input."""


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 when the denominator is 0 or null."""
    return f"coalesce(try_divide(DOUBLE({numerator}), {denominator}), 0D)"


def percent(numerator: str, denominator: str) -> str:
    return safe_divide(f"100D * ({numerator})", denominator)


def stable_dispersion(agg_function: str, value: str) -> str:
    """Build a variance or standard deviation aggregate that is exactly 0 for constant input, despite rounding error."""
    return f"if(min({value}) = max({value}), 0D, {agg_function}({value}))"


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return f"abs({value}) < DOUBLE('Infinity')"
