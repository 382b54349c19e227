"""Test table profiling against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from gleanery.jobs.profile import TableProfile
from tests.support import collect_sorted_tuples

MEASURES = ["miles.per.gallon", "gears", "far from zero", "constant"]


@pytest.fixture(scope="module")
def cars():
    rng = np.random.default_rng(4)
    mpg = rng.normal(20, 6, 60)
    values = [mpg, rng.integers(0, 11, 60), 1e9 - mpg + rng.normal(0, 1, 60), 0.1]
    pdf = pd.DataFrame(
        dict(zip(MEASURES, values)), index=[f"car {n % 7}" for n in range(60)]
    )
    return pdf.mask(rng.random(pdf.shape) < 0.1)


@pytest.fixture(scope="module")
def reports(spark, cars, tmp_path_factory):
    path = tmp_path_factory.mktemp("cars") / "cars.csv"
    cars.to_csv(path)
    return TableProfile.from_csv(spark, str(path), names=["name"]).reports()


def test_columns(reports, cars):
    assert collect_sorted_tuples(
        reports["columns"], "pos", "column_name", "filled_count"
    ) == [
        (1, "name", 60),
        *((pos, name, cars[name].count()) for pos, name in enumerate(MEASURES, 2)),
    ]


def test_statistics(reports, cars):
    stats_pdf = reports["statistics"].toPandas().set_index("column_name").loc[MEASURES]
    np.testing.assert_allclose(stats_pdf, cars.describe().T, rtol=1e-6, atol=1e-12)


def test_frequencies(reports):
    name_counts_df = reports["frequencies"].where("column_name = 'name'")
    assert collect_sorted_tuples(name_counts_df, "pos", "value", "row_count") == [
        (n + 1, f"car {n}", 9 if n < 4 else 8) for n in range(7)
    ]


def test_histograms(reports, cars):
    bins = collect_sorted_tuples(reports["histograms"])
    for name in MEASURES:
        counts, edges = np.histogram(cars[name].dropna(), 10)
        assert [row[2:] for row in bins if row[0] == name] == list(
            zip(edges, edges[1:], counts)
        )


def test_correlations(reports, cars):
    correlations_pdf = reports["correlations"].toPandas()
    matrix = correlations_pdf.pivot(
        index="column_a", columns="column_b", values="correlation"
    )
    np.testing.assert_allclose(matrix.loc[MEASURES, MEASURES], cars.corr(), atol=1e-6)
