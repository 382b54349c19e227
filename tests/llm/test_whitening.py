import numpy as np
import pytest

from gleanery.llm import whitening
from gleanery.llm.qdwh import leading_eigenpairs, polar_factor
from tests.support import create_df, records, collect_sorted_tuples

SCHEMA = "vec_id long, vector array<long>, whitened string, pos string"
SPECTRA = {
    "spread evenly": np.arange(41.0),
    "graded": 10.0 ** -np.arange(0, 30, 0.5),
    "repeated": np.repeat([5.0, 2.0, 0.0], 10),
    "nearly equal": 1 + 1e-13 * np.arange(20),
    "of either sign": np.array([-3.0, 0.0, 3.0]),
    "zero": np.zeros(4),
    "single": np.array([7.0]),
}


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(0).normal(size=(30, 30))
    left, _, right = np.linalg.svd(matrix)
    assert np.abs(polar_factor(matrix) - left @ right).max() < 1e-12


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_within_rounding_error(name):
    spectrum = np.sort(SPECTRA[name])[::-1]
    size = len(spectrum)
    tolerance = 1e-14 * np.linalg.norm(spectrum)
    for seed in range(5):
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size))).Q
        matrix = rotation * spectrum @ rotation.T
        for count in (size, 2):
            eigenvalues, eigenvectors = leading_eigenpairs(matrix, count)
            assert np.abs(eigenvalues - spectrum[:count]).max() <= tolerance
            assert (
                np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
                <= tolerance
            )
            assert (
                np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max()
                < 1e-13
            )


@pytest.mark.parametrize("offset", [0, 2**60], ids=["near the origin", "far from it"])
def test_whitening_matches_numpy_reference_on_distinct_vectors(
    spark, small_batches, offset
):
    rng = np.random.default_rng(0)
    points = (rng.normal(size=(80, 6)) @ rng.normal(0, 40, (6, 6))).astype(np.int64)
    rows = list(enumerate((points + offset).tolist()))
    rows += [rows[0]] * 40 + [
        (None, rows[1][1]),
        (90, None),
        (91, [1, None, 3, 4, 5, 6]),
    ]
    df = create_df(spark, SCHEMA, rows).repartition(3)
    model = whitening.fit(df, 4)

    centred = points - points.mean(axis=0)
    variances, axes = (
        part[..., :-5:-1] for part in np.linalg.eigh(centred.T @ centred / 80)
    )
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(4)])
    assert model.count == 80 and model.identity_error < 1e-12
    assert model.explained == pytest.approx(
        variances / centred.var(axis=0).sum(), rel=1e-12
    )
    actual = records(model.apply(df).withColumn("deviation", model.deviation()))
    assert len(actual) == 121
    for row in actual:
        index = 1 if row["vec_id"] is None else row["vec_id"]
        assert row["whitened"] == pytest.approx(
            centred[index] @ axes / variances**0.5, abs=1e-10
        )
        assert (
            row["deviation"] == ((80 * points[index] - points.sum(axis=0)) ** 2).sum()
        )


@pytest.mark.parametrize(
    ("vectors", "whitened"),
    [
        ([], []),
        ([[]], [[]]),
        ([[3, 4], [3, 4]], [[], []]),
        ([[], [6, 8]], [[-1.0], [1.0]]),
        ([[-(2**62)], [2**62]], [[-1.0], [1.0]]),
    ],
)
def test_component_count_is_limited_by_rank(spark, vectors, whitened):
    df = create_df(spark, SCHEMA, enumerate(vectors))
    actual = collect_sorted_tuples(whitening.fit(df, 4).apply(df), "vec_id", "whitened")
    assert [vector for _, vector in actual] == [
        pytest.approx(vector) for vector in whitened
    ]


def test_tied_variances_are_whitened_and_deviation_is_null_on_overflow(spark):
    df = create_df(
        spark, SCHEMA, enumerate([[2**40, 0], [-(2**40), 0], [0, 2**40], [0, -(2**40)]])
    )
    model = whitening.fit(df, 4)
    assert model.explained == [0.5, 0.5] and model.identity_error < 1e-15
    assert set(collect_sorted_tuples(df, model.deviation())) == {(None,)}
    assert collect_sorted_tuples(
        model.apply(create_df(spark, SCHEMA, [(1, [0, 0, 9])])), "whitened"
    ) == [([0, 0],)]


@pytest.mark.parametrize("scale", [10**3, 10**6, 10**9])
def test_small_components_are_preserved_when_one_component_dominates(spark, scale):
    # Use +/- pairs of points along four orthogonal directions, each mixing the first four dimensions.
    directions = np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]])
    magnitudes = np.array([7 * scale + 1, 5, 3, 2])
    points = np.pad(magnitudes[:, None] * directions, [(0, 0), (0, 2)])
    df = create_df(
        spark, SCHEMA, enumerate((np.vstack([points, -points]) + 11).tolist())
    )
    model = whitening.fit(df, 6)
    variances = magnitudes.astype(float) ** 2
    assert model.explained == pytest.approx(
        variances / variances.sum(), rel=1e-6, abs=0
    )
    assert model.identity_error < 1e-5
    actual = np.abs(
        [
            vector
            for _, vector in collect_sorted_tuples(
                model.apply(df), "vec_id", "whitened"
            )
        ]
    )
    assert actual == pytest.approx(2 * np.vstack([np.eye(4)] * 2), abs=1e-5)


def test_rounding_errors_do_not_create_spurious_components(spark):
    rng = np.random.default_rng(0)
    weights = rng.integers(-99, 99, (200, 3)) * [10**6, 10**3, 1]
    df = create_df(
        spark, SCHEMA, enumerate((weights @ rng.integers(-9, 9, (3, 48))).tolist())
    )
    model = whitening.fit(df, 8)
    assert len(model.explained) == 3 and model.identity_error < 1e-8
