"""Small symmetric co-moment matrices, stored as one row per series and one column per entry."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comoment_column_name(i: int, j: int) -> str:
    """Return the column name for the co-moment of variables ``i <= j``."""
    return f"moment_{i}_{j}"


def regression_coefficient(i: int, j: int) -> Column:
    """Return the slope of variable ``j`` regressed on variable ``i``, or 0 if ``i`` is constant."""
    return F.coalesce(
        F.try_divide(comoment_column_name(i, j), comoment_column_name(i, i)), F.lit(0.0)
    )


def eliminate_variables(moments: DataFrame, n_variables: int, pivots: int) -> DataFrame:
    """Regress the first ``pivots`` variables out of all later ones by Gaussian elimination.

    Each resulting entry is a residual co-moment, controlling for the eliminated variables before it.
    """
    for pivot in range(pivots):
        moments = moments.withColumns(
            {
                comoment_column_name(i, j): F.col(comoment_column_name(i, j))
                - regression_coefficient(pivot, i)
                * F.col(comoment_column_name(pivot, j))
                for i, j in combinations_with_replacement(
                    range(pivot + 1, n_variables), 2
                )
            }
        )
    return moments
