"""Tests for k-NN mutual information against a brute-force pairwise estimate."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sievelab.operators.information import (
    exclusive_upper_bounds,
    knn_mutual_information,
)
from sievelab.plans import students
from sievelab.runtime import create_small_table
from tests.support import draw, to_pandas, read_report, rows, read_stored_table


def reference_mutual_information(
    values: np.ndarray, labels: np.ndarray, k: int = 3
) -> float:
    values, labels = values[np.isfinite(values)], labels[np.isfinite(values)]
    class_sizes = (labels[:, None] == labels).sum(axis=1)
    values = values[class_sizes > 1]
    labels = labels[class_sizes > 1]
    class_sizes = class_sizes[class_sizes > 1]
    if len(set(labels)) < 2:
        return 0.0
    digamma = (
        np.append([np.nan, 0], np.cumsum(1 / np.arange(1, len(values))))
        - np.euler_gamma
    )
    distances = np.abs(values[:, None] - values)
    ranks = np.minimum(k, class_sizes - 1)
    np.fill_diagonal(distances, np.inf)
    radii = np.sort(np.where(labels[:, None] == labels, distances, np.inf), axis=1)[
        np.arange(len(values)), ranks - 1
    ]
    counts = 1 + (distances < radii[:, None]).sum(axis=1)
    return max(
        digamma[len(values)]
        + np.mean(digamma[ranks] - digamma[class_sizes] - digamma[counts]),
        0.0,
    )


@given(st.floats(-1e300, 1e300), st.floats(-1e300, 1e300))
def test_exclusive_upper_bound_is_bit_exact(value, other):
    radius = abs(other - value)
    (bound,) = exclusive_upper_bounds(np.array([value]), np.array([radius]))
    assert bound - value >= radius and (
        bound == value or np.nextafter(bound, -np.inf) - value < radius
    )


@pytest.mark.parametrize("jitter", [0.0, 2.0**-14])
def test_handles_ties_missing_values_and_small_classes_across_chunks(
    spark, like_a_cluster, jitter
):
    rng = np.random.default_rng(0)
    labels = np.append(rng.integers(3, size=297), [7, 8, 8])
    columns = {
        "telling": labels + rng.standard_normal(300),
        "tenths": np.round(0.3 * labels + 3 * rng.standard_normal(300), 1),
        "constant": np.ones(300),
        "huge": 1e17 * (labels + rng.integers(30, size=300)),
        "one_class": np.where(labels == 1, rng.random(300), np.nan),
        "missing": np.full(300, np.inf),
    }
    schema = "id long, kind int, " + ", ".join(f"{name} double" for name in columns)
    df = create_small_table(
        spark, zip(range(300), labels.tolist(), *columns.values()), schema
    )
    actual = dict(
        rows(
            knn_mutual_information(
                df, "id", list(columns), "kind", jitter=jitter, chunk_size=7
            )
        )
    )
    noise = jitter * np.array([draw(key) for key in range(300)])
    expected = {
        name: reference_mutual_information(values + noise, labels)
        for name, values in columns.items()
    }
    assert actual == pytest.approx(expected, abs=1e-12) and actual["telling"] > 0.1


def test_student_features_are_ranked_by_mutual_information(spark, data, output):
    students_pdf = read_stored_table(data, "students")
    actual = to_pandas(
        students.student_neighbour_information(spark, data, output), "place"
    )
    noise = students_pdf.student_id.map(draw).to_numpy() / 2**14
    labels = students_pdf.graduated.to_numpy()
    expected = [
        reference_mutual_information(students_pdf[name].to_numpy(float) + noise, labels)
        for name in actual.feature_name
    ]
    assert len(actual) == 20 and actual.mutual_info.tolist() == pytest.approx(
        expected, abs=1e-12
    )
    assert actual.equals(
        actual.sort_values(["mutual_info", "feature_name"], ascending=[False, True])
    )
    reported = {row["feature_name"] for row in read_report(output)}
    assert (
        reported <= set(actual.feature_name[~actual.informative])
        and len(reported) >= 16 - actual.informative.sum()
    )
