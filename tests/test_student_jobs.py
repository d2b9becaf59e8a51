import math

import numpy as np
import pandas as pd
import pytest

from sievelab.operators.preparation import Preparation
from sievelab.plans import students
from tests.support import (
    digest,
    to_pandas,
    principal_axes,
    read_report,
    read_stored_table,
    write_files,
)


@pytest.fixture(scope="module")
def table(data) -> pd.DataFrame:
    return read_stored_table(data, "students").set_index("student_id").sort_index()


def z_scores(pdf: pd.DataFrame, columns) -> pd.DataFrame:
    complete_pdf = pdf[list(columns)].dropna()
    return (complete_pdf - complete_pdf.mean()) / complete_pdf.std(ddof=0)


def test_saved_preparation_reproduces_feature_matrix(spark, data, output):
    long_pdf = to_pandas(students.student_feature_matrix(spark, data, output))
    wide_pdf = long_pdf.pivot(
        index="student_id", columns="feature_name", values="feature_value"
    )
    prepared_df = Preparation.load(spark, f"{output}/preparation").transform(
        students.load_students(spark, data)
    )
    np.testing.assert_array_equal(
        to_pandas(prepared_df, "student_id")[wide_pdf.columns], wide_pdf
    )
    actions = {
        row["column_name"]: row["action"] for row in read_report(f"{output}/gaps")
    }
    assert (actions["x14"], actions["professor"]) == ("dropped", "filled")


def test_oversampling_balances_classes(spark, data, table):
    features = z_scores(table, students.CORE_NUMERIC_COLUMNS)
    synthetic_pdf = to_pandas(students.student_oversampling(spark, data))
    class_counts = table.graduated[features.index].value_counts()
    assert (
        len(synthetic_pdf) == class_counts[1] - class_counts[0]
        and not table.graduated[
            [*synthetic_pdf.base_id, *synthetic_pdf.neighbour_id]
        ].any()
    )
    base = features.loc[synthetic_pdf.base_id].to_numpy()
    neighbour = features.loc[synthetic_pdf.neighbour_id].to_numpy()
    np.testing.assert_allclose(
        np.stack(synthetic_pdf.features),
        base + synthetic_pdf[["gap"]].to_numpy() * (neighbour - base),
        atol=1e-9,
    )


def test_component_study_matches_statistics_of_reference_pca_scores(spark, data, table):
    features = z_scores(table, [*students.CORE_NUMERIC_COLUMNS, "x05", "x06", "x07"])
    professors = table.professor[features.index].fillna("prof_unknown")
    expected = {}
    for component_no, axis in enumerate(
        principal_axes(features.corr().to_numpy(), 3).T, 1
    ):
        scores = features @ axis
        expected[component_no, "eigenvalue", "all"] = scores.var(ddof=0)
        expected[component_no, "category", "professor"] = (
            scores.groupby(professors).transform("mean").var() / scores.var()
        )
        expected |= {
            (component_no, "variable", name): r
            for name, r in features.corrwith(scores).items()
        }
        expected |= {
            (component_no, "level", name): mean
            for name, mean in scores.groupby(professors).mean().items()
        }
    actual = {
        row[:3]: row.figure
        for row in students.student_component_study(spark, data).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-9)


def test_kernel_pca_scores_approximate_eigenvectors_of_full_kernel(
    spark, data, table, output
):
    scores = to_pandas(
        students.student_kernel_components(spark, data, output), "student_id"
    ).to_numpy()[:, 1:]
    points = z_scores(table, students.CORE_NUMERIC_COLUMNS).to_numpy()
    squared_norms = (points**2).sum(axis=1)
    kernel = np.exp(
        -0.15 * (squared_norms[:, None] + squared_norms - 2 * points @ points.T)
    )
    basis = points
    for _ in range(15):
        kernel_product = kernel @ basis
        basis = np.linalg.qr(kernel_product - kernel_product.mean(axis=0))[0]
    eigenvalues = np.linalg.eigvalsh(basis.T @ kernel @ basis)[::-1][:2]
    np.testing.assert_allclose(
        scores.T @ scores, np.diag(eigenvalues), rtol=0.02, atol=1e-6
    )
    np.testing.assert_allclose(
        np.diag(scores.T @ kernel @ scores), eigenvalues**2, rtol=0.02
    )
    assert len(read_report(f"{output}/variance_shares")) == 2


def test_load_students_encodes_flags_and_rejects_unknown_codes(spark, tmp_path):
    csv_text = "student_id;graduated;athlete;gpa\n1;Yes;No;3.5\n2;No;;2.0\n"
    students_df = students.load_students(
        spark, write_files(tmp_path / "good", {"students.csv": csv_text})
    )
    assert sorted(map(tuple, students_df.collect())) == [
        (1, 1, 0, 3.5),
        (2, 0, None, 2.0),
    ]
    invalid_source = write_files(
        tmp_path / "bad", {"students.csv": csv_text + "3;Perhaps;No;1"}
    )
    with pytest.raises(Exception, match="Unknown code 'Perhaps'"):
        students.load_students(spark, invalid_source).collect()
