import math

import numpy as np
import pytest

from tests.llm.brute_force import assert_whitened
from tests.support import collect_records, collect_tuples
from tidegust.llm import whitening
from tidegust.llm.whitening import fit_whitening, whiten, whitened_components
from tidegust.runtime import create_local_dataframe

CONFLICTING_COLUMNS = (
    "pos col n count dimension sums whitened deviation component".split()
)


def embeddings_frame(spark, rows):
    extra_fields = "".join(f", {name} string" for name in CONFLICTING_COLUMNS)
    padded_rows = [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]
    return create_local_dataframe(
        spark, padded_rows, f"vec_id long, embedding array<double>{extra_fields}"
    )


def test_sample_matches_dense_decomposition(sample):
    vectors = collect_tuples(sample["embeddings"], "vec_id", "embedding")
    quantized = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in vectors
    ]
    assert_whitened(
        collect_records(whitened_components(sample["embeddings"], 16, 256)),
        quantized,
        16,
    )


def test_handles_edge_case_vectors_with_large_offset(spark, monkeypatch):
    """Invalid and wrong-dimension vectors are dropped; duplicates are retained but fitted once."""
    monkeypatch.setattr(whitening, "_TILE_ROWS", 7)
    noise = np.random.default_rng(3).normal(size=(60, 5)) * [900, 300, 70, 20, 5]
    valid_rows = list(enumerate((np.floor(noise) + 10**13).tolist()))
    valid_rows += [
        (None, valid_rows[0][1]),
        valid_rows[1],
        *((100 + n, valid_rows[2][1]) for n in range(40)),
    ]
    non_finite_vectors = [
        [1.0, 2, 3, 4, value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    invalid_rows = [
        (-1, vector)
        for vector in (None, [], [1.0, 2.0], [0.0] * 50_000, *non_finite_vectors)
    ]
    df = embeddings_frame(spark, valid_rows + invalid_rows).repartition(3)
    quantized = [
        (vec_id, [int(value) for value in vector]) for vec_id, vector in valid_rows
    ]
    assert_whitened(collect_records(whitened_components(df, 16, 1)), quantized, 5)


def test_only_components_with_variance_are_returned(spark):
    collinear_rows = [(step, [step, 2.0 * step, 7.0]) for step in range(5)]
    model = fit_whitening(embeddings_frame(spark, collinear_rows), resolution=1)
    assert model.explained == pytest.approx([1])
    held_out_result = collect_records(
        whiten(embeddings_frame(spark, [(9, [6.0, 12.0, 7.0])]), model)
    )
    assert held_out_result == [
        {"vec_id": 9, "whitened": [pytest.approx(8**0.5)], "deviation": 25 * 80}
    ]


def test_equal_eigenvalues_yield_an_orthonormal_basis(spark):
    square_corners = [
        (0, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (2, [-1.0, 1.0]),
        (3, [-1.0, -1.0]),
    ]
    model = fit_whitening(embeddings_frame(spark, square_corners))
    assert model.explained == pytest.approx([0.5, 0.5]) and model.identity_error < 1e-14


def test_deviation_is_null_on_int64_overflow(spark):
    extreme_rows = [(0, [-1e300]), (1, [0.0]), (2, [1e300])]
    actual = collect_tuples(
        whitened_components(embeddings_frame(spark, extreme_rows)),
        "vec_id",
        "deviation",
    )
    assert actual == [(0, None), (1, 0), (2, None)]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_zero_variance_returns_no_rows(spark, rows):
    report = whitened_components(embeddings_frame(spark, rows))
    columns = "vec_id component n deviation whitened explained identity_error".split()
    assert (report.columns, report.count()) == (columns, 0)
