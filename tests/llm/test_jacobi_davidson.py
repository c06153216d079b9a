import numpy as np
import pytest

from tidegust.llm.jacobi_davidson import TOLERANCE, leading_eigenpairs, minres

SPECTRA = {
    "clustered": np.linspace(1.1, 1, 600),
    "decaying": 1 / np.arange(1, 401) ** 2,
    "tied": np.repeat([5.0, 3.0, 2.0, 1.0], [3, 8, 9, 280]),
    "all equal": np.ones(200),
    "one huge": np.append(1e14, np.linspace(2, 1, 299)),
    "steep": 10.0 ** -np.arange(64),
    "few dimensions": np.array([3.0, 2.0, 1.0]),
    "low rank": np.append([9.0, 4.0, 1e-6], np.zeros(200)),
    "zero": np.zeros(30),
}


def matrix_with_gram_eigenvalues(eigenvalues):
    """Return a matrix whose Gram matrix has the given eigenvalues, and the matching eigenvectors."""
    eigenvectors, _ = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues),) * 2)
    )
    return np.sqrt(eigenvalues)[:, None] * eigenvectors.T, eigenvectors


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_converge_to_double_precision(name):
    matrix, _ = matrix_with_gram_eigenvalues(eigenvalues := SPECTRA[name])
    result = leading_eigenpairs(
        lambda block: matrix.T @ (matrix @ block), len(eigenvalues), 16
    )

    expected = eigenvalues[eigenvalues > 0][:16]
    assert result.values == pytest.approx(expected, rel=1e-7, abs=0)
    assert result.vectors.T @ result.vectors == pytest.approx(
        np.eye(len(expected)), abs=1e-13
    )
    residuals = matrix.T @ (matrix @ result.vectors) - result.vectors * result.values
    assert (
        np.linalg.norm(residuals, axis=0).max(initial=0)
        <= 4 * TOLERANCE * eigenvalues[0]
    )
    whitened = matrix @ result.vectors / np.sqrt(result.values)
    assert whitened.T @ whitened == pytest.approx(np.eye(len(expected)), abs=1e-6)


def test_block_width_and_multiplication_count_are_bounded():
    (matrix, eigenvectors), block_widths = (
        matrix_with_gram_eigenvalues(SPECTRA["decaying"]),
        [],
    )

    def apply_gram_matrix(block):
        block_widths.append(block.shape[1])
        return matrix.T @ (matrix @ block)

    result = leading_eigenpairs(apply_gram_matrix, 400, 16)
    assert np.abs((result.vectors * eigenvectors[:, :16]).sum(axis=0)) == pytest.approx(
        1, abs=1e-12
    )
    assert max(block_widths) < 140 and len(block_widths) < 80


def test_minres_solves_indefinite_systems_column_by_column():
    diagonal = np.array([[-3.0], [-1.0], [2.0], [5.0]])
    rhs = np.array([[1.0, 0, 0], [2, 0, 0], [3, 0, 4], [4, 0, 0]])
    solution = minres(lambda block: diagonal * block, rhs, steps=4)
    assert solution == pytest.approx(rhs / diagonal)
