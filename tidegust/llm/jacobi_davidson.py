"""Matrix-free solver for the leading eigenpairs of a covariance matrix.

Implements block Jacobi-Davidson (Sleijpen and van der Vorst, 1996). Each matrix product requires a
pass over the data, so all columns of a block are multiplied together. Only a basis of a few blocks
is held in memory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Multiplies a symmetric, positive semi-definite matrix by the columns of a block.
MatrixProduct = Callable[[np.ndarray], np.ndarray]

# Rounding error leaves a residual of a few ulps of sqrt(largest eigenvalue * current eigenvalue).
TOLERANCE = 64 * np.finfo(np.float64).eps

# Eigenvalues below this fraction of the largest are treated as numerically zero.
_ZERO_EIGENVALUE_RATIO = 1e-20

# Extra vectors per block, so a small eigengap after the last requested pair won't slow convergence.
_GUARD_VECTORS = 6
_BLOCKS_IN_BASIS, _BLOCKS_AFTER_RESTART = 6, 3
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order, unit eigenvectors as columns, and residual norms."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def leading_eigenpairs(
    matmul: MatrixProduct, dimension: int, k: int, inner_steps: int = 5
) -> Eigenpairs:
    """Compute the ``k`` largest eigenpairs, omitting any with a zero eigenvalue.

    Each iteration extracts Ritz pairs from the basis, locks the leading pairs that have converged
    to within rounding error, and expands the basis with corrections for the next pairs, computed
    with ``inner_steps`` MINRES iterations. Signs are chosen so that each eigenvector's
    largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary orthonormal basis.
    """
    rng = np.random.default_rng(0)
    locked, values, locked_norms = np.empty((dimension, 0)), [], []
    basis = products = locked
    block_size = k + _GUARD_VECTORS
    directions = rng.standard_normal((dimension, block_size))
    for _ in range(_MAX_ITERATIONS):
        new_vectors = _orthonormalize(directions, np.hstack([locked, basis]), rng)
        basis = np.hstack([basis, new_vectors])
        if not basis.shape[1]:
            break
        # If the basis cannot grow, the only way to improve the pairs is to recompute the products
        # without their accumulated rounding error.
        n_cached = products.shape[1] if new_vectors.shape[1] else 0
        products = np.hstack([products[:, :n_cached], matmul(basis[:, n_cached:])])
        ritz, basis, products = _rayleigh_ritz(basis, products)

        largest = values[0] if values else ritz[0]
        if ritz[0] <= _ZERO_EIGENVALUE_RATIO * largest:
            break
        residuals = _without(locked, products - basis * ritz)
        norms = np.linalg.norm(residuals, axis=0)
        is_converged = (norms**2 <= TOLERANCE**2 * largest * ritz) & (
            ritz > ritz[0] / 100
        )
        n_conv = min(int(np.cumprod(is_converged).sum()), k - len(values))
        locked = np.hstack([locked, basis[:, :n_conv]])
        values += ritz[:n_conv].tolist()
        locked_norms += norms[:n_conv].tolist()
        if len(values) == k:
            break

        active = slice(n_conv, n_conv + block_size - len(values))
        # A Ritz value plus its residual norm is an upper bound on its eigenvalue, so this shift
        # steers convergence towards larger eigenvalues.
        shifts = (ritz + norms)[active]
        span = np.hstack([locked, basis[:, active]])
        directions = residuals[:, :0]
        if len(values) + basis.shape[1] - n_conv < dimension:
            directions = _solve_corrections(
                matmul, span, shifts, residuals[:, active], inner_steps
            )
        is_full = basis.shape[1] >= _BLOCKS_IN_BASIS * block_size
        retained = slice(
            n_conv, n_conv + _BLOCKS_AFTER_RESTART * block_size if is_full else None
        )
        basis = basis[:, retained]
        products = products[:, retained]
        if n_conv < len(ritz) and ritz[n_conv] <= ritz[0] / 100:
            # Discard the cached products: they carry rounding error from much larger ones.
            products = products[:, :0]
    else:
        raise RuntimeError(f"only {len(values)} of {k} eigenpairs converged")

    order = np.argsort(values, kind="stable")[::-1]
    signs = [np.sign(vector[np.abs(vector).argmax()]) for vector in locked.T]
    return Eigenpairs(
        np.array(values)[order],
        (locked * signs)[:, order],
        np.array(locked_norms)[order],
    )


def minres(operator: MatrixProduct, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Approximately solve a symmetric system for each column of ``rhs``.

    Runs ``steps`` iterations of MINRES (Paige and Saunders, 1975).
    """
    zero = np.zeros_like(rhs)
    beta = residual = np.linalg.norm(rhs, axis=0)
    v_prev, v = zero, _safe_divide(rhs, beta)
    solution = direction = prev_direction = zero
    cosine = 1.0
    sine = 0.0
    prev_cosine = 1.0
    prev_sine = 0.0
    for _ in range(steps):
        product = operator(v)
        alpha = (v * product).sum(axis=0)
        v_next = product - alpha * v - beta * v_prev
        next_beta = np.linalg.norm(v_next, axis=0)

        # Apply the last two Givens rotations to the new column of the Lanczos matrix.
        superdiag2 = prev_sine * beta
        superdiag1 = sine * alpha + prev_cosine * cosine * beta
        diagonal = cosine * alpha - prev_cosine * sine * beta
        pivot = np.hypot(diagonal, next_beta)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(diagonal, pivot)
        sine = _safe_divide(next_beta, pivot)

        step = _safe_divide(
            v - superdiag1 * direction - superdiag2 * prev_direction, pivot
        )
        prev_direction, direction = direction, step
        solution = solution + cosine * residual * step
        residual = -sine * residual
        v_prev = v
        v = _safe_divide(v_next, next_beta)
        beta = next_beta
    return solution


def _solve_corrections(
    matmul: MatrixProduct,
    span: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Approximately solve ``P (A - shift) P t = -residual``, where ``P`` projects out ``span``."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _without(span, vectors)
        return _without(span, matmul(vectors) - vectors * shifts)

    return minres(apply_projected_operator, -_without(span, residuals), steps)


def _rayleigh_ritz(basis: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values in descending order, the Ritz vectors and their matrix products."""
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _orthonormalize(directions: np.ndarray, span: np.ndarray, rng) -> np.ndarray:
    """Orthonormalize ``directions`` against ``span`` and return the new columns.

    Stops at full rank. Linearly dependent directions are replaced with random ones.
    """
    dimension, n_existing = span.shape
    for direction in directions.T[: dimension - n_existing]:
        orthogonal = _without(span, direction)
        if np.linalg.norm(orthogonal) <= 1e-10 * np.linalg.norm(direction):
            orthogonal = _without(span, rng.standard_normal(dimension))
        orthogonal = _without(span, orthogonal)
        span = np.column_stack([span, orthogonal / np.linalg.norm(orthogonal)])
    return span[:, n_existing:]


def _without(span: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - span @ (span.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide, returning zero where the divisor is zero (a column that is already solved)."""
    return values / np.where(divisors > 0, divisors, np.inf)
