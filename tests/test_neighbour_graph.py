"""Tests for approximate nearest neighbours (NN-descent) against brute-force search."""

from pathlib import Path

import numpy as np
import pytest
from sievelab.plans import students
from tests.support import to_pandas, read_report, rows, read_stored_table


def make_gaussian_points(count: int, dimensions: int = 24) -> np.ndarray:
    return np.random.default_rng(count).standard_normal((count, dimensions))


def test_student_nearest_peers_returns_neighbours_and_reports_recall(
    spark, data, output
):
    peers = to_pandas(
        students.student_nearest_peers(spark, data, output), "student_id", "place"
    )
    labels = read_stored_table(data, "students").set_index("student_id").graduated
    assert peers.student_id.tolist() == sorted(labels.index.repeat(5))
    assert peers.peer_graduated.tolist() == labels[peers.peer_id].tolist()
    assert float(read_report(f"{output}/recall")[0]["recall"]) > 0.95 and read_report(
        f"{output}/progress"
    )
