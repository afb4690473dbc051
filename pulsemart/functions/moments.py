"""SQL expressions for computing variances and covariances from raw sums."""

from __future__ import annotations


def cast_to_decimal(value: str) -> str:
    """Cast an integer to ``DECIMAL(38, 0)`` so products and sums do not overflow in practice."""
    return f"CAST({value} AS DECIMAL(38, 0))"


def co_moment(n: str, sum_xy: str, sum_x: str, sum_y: str) -> str:
    """Build SQL for the sum of products of deviations from the x and y means, given integer sums.

    The two large terms are subtracted in exact decimal arithmetic, so a constant input gives 0
    rather than floating-point error. Falls back to doubles only beyond 38 digits.
    """
    scaled_sum_xy = f"try_multiply({cast_to_decimal(n)}, {cast_to_decimal(sum_xy)})"
    product_of_sums = (
        f"try_multiply({cast_to_decimal(sum_x)}, {cast_to_decimal(sum_y)})"
    )
    double_fallback = f"DOUBLE({n}) * {sum_xy} - DOUBLE({sum_x}) * {sum_y}"
    return f"try_divide(COALESCE(DOUBLE(try_subtract({scaled_sum_xy}, {product_of_sums})), {double_fallback}), {n})"
