"""Tests for pixel and shot jobs whose expected results cannot be expressed in SQL."""

import numpy as np
import pandas as pd
import pytest

from sievelab.plans import pixels
from tests.support import (
    to_pandas,
    principal_axes,
    read_numeric_lines,
    read_report,
    rows,
    write_files,
    write_table,
)


@pytest.fixture(scope="module")
def changes(data) -> np.ndarray:
    series = read_numeric_lines(data, "pixel_lines", None, 242).to_numpy()[:, 2:]
    series = series[series.mean(axis=1) != 0]
    return series / series.mean(axis=1, keepdims=True) - 1


def test_pca_scores_are_computed_per_view(spark, data, changes, output):
    scores = to_pandas(pixels.pixel_components(spark, data, output), "line_id")
    blocks = changes.reshape(-1, 12, 20)
    for name, view in {
        "full": changes,
        "phase": blocks.sum(axis=1),
        "block": blocks.sum(axis=2),
    }.items():
        actual = scores[scores.view_name == name]
        expected = view @ principal_axes(np.cov(view.T), 3)
        np.testing.assert_allclose(
            actual[["score1", "score2", "score3"]], expected, atol=1e-9
        )
        assert (
            actual.angle.isna().tolist()
            == (np.hypot(expected[:, 0], expected[:, 1]) < 1e-9).tolist()
        )
    sizes_df = spark.read.parquet(f"{output}/components").selectExpr(
        "view_name", "size(components)", "size(eigenvalues)"
    )
    assert rows(sizes_df) == [("block", 3, 12), ("full", 3, 240), ("phase", 3, 20)]
    assert int(read_report(f"{output}/lines")[0]["accepted"]) == len(changes)


def test_reconstruction_projects_centred_series(spark, data, changes):
    actual = to_pandas(pixels.pixel_reconstruction(spark, data), "line_id")
    axes = principal_axes(np.cov(changes.T), 3)
    expected = (changes - changes.mean(axis=0)) @ axes @ axes.T + changes.mean(axis=0)
    np.testing.assert_allclose(np.stack(actual.rebuilt), expected, atol=1e-10)
    np.testing.assert_allclose(
        actual.rmse, np.sqrt(((expected - changes) ** 2).mean(axis=1)), atol=1e-10
    )


@pytest.mark.parametrize(
    "job",
    [pixels.pixel_components, pixels.pixel_covariance, pixels.pixel_reconstruction],
)
def test_text_file_of_dead_pixels_returns_no_rows(spark, tmp_path, job):
    assert job(
        spark, write_files(tmp_path, {"frames.txt": "1 2" + " 0" * 240})
    ).isEmpty()
