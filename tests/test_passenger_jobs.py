import numpy as np
import pytest

from sievelab.plans import passengers
from tests.support import (
    draw,
    to_pandas,
    mean_log_loss,
    reference_logistic,
    read_report,
    roc_area,
    rows,
    read_stored_table,
    write_files,
    write_table,
)


@pytest.fixture(scope="module")
def table(data):
    return read_stored_table(data, "passengers")


def test_passenger_features_handle_edge_cases_in_quoted_csv(spark, tmp_path):
    # The passenger records are synthetic.
    header = "passenger_id,pclass,full_name,sex,age,sib_sp,parch,fare,cabin,embarked"
    labelled = f'{header},survived\n1,1,"Ash, Miss. ""Bo""",female,15,0,1,0,F G63 B1,C,1\n2,1,Cole,male,30,0,0,9," ",,0'
    unlabelled = f'{header}\n3,1,"DALE, DONA. EVE",female,,1,0,,,Q\n4,2,"Fry, Gus",male,NaN,0,0,0,,S'
    source = write_files(
        tmp_path, {"labelled.csv": labelled, "unlabelled.csv": unlabelled}
    )
    assert rows(passengers.passenger_features(spark, source)) == [
        (1, "child", "miss.", "WithFamily", "B", "BFG", 15.0, 4.5, "C"),
        (2, "male", None, "Alone", "U", "U", 30.0, 9.0, "S"),
        (3, "female", "dona.", "WithFamily", "U", "U", 22.0, 4.5, "Q"),
        (4, "male", None, "Alone", "U", "U", None, None, "S"),
    ]
    assert rows(passengers.passenger_encoding(spark, source))[2] == (
        3,
        0,
        None,
        None,
        [1, 0, 0, 0],
    )


def test_survival_model_scores_holdout_and_writes_predictions_per_threshold(
    spark, data, table, output
):
    scored = to_pandas(passengers.passenger_survival_model(spark, data, output))
    holdout, unlabelled = (
        scored[scored.split_name == name] for name in ("holdout", "unlabelled")
    )
    assert len(scored) == len(table) and scored.probability.between(0, 1).all()
    assert len(unlabelled) == table.survived.isna().sum()
    auc = roc_area(holdout.survived, holdout.probability)
    assert auc > 0.72 and float(
        read_report(f"{output}/holdout_roc")[0]["roc_auc"]
    ) == pytest.approx(auc)
    for name, threshold in passengers.THRESHOLDS.items():
        predictions = {
            int(row["passenger_id"]): row["survived"] == "1"
            for row in read_report(f"{output}/{name}", ",")
        }
        assert predictions == dict(
            zip(unlabelled.passenger_id, unlabelled.probability >= threshold)
        )
    assert "title=mr." in {
        row["feature_name"] for row in read_report(f"{output}/weights")
    }


def test_cross_validation_matches_separate_reference_fits(spark, data, table):
    labelled = table.dropna(subset="survived")
    features = labelled.assign(sex=labelled.sex == "female")[
        passengers.BASIC_FEATURES
    ].astype(float)
    features, labels = (
        features.fillna(features.median()).to_numpy(),
        labelled.survived.to_numpy(),
    )
    folds = (10 * labelled.passenger_id.map(draw)).astype(int).to_numpy()

    def evaluate_fold(log10_c, fold):
        coefficients, _ = reference_logistic(
            features[folds != fold], labels[folds != fold], 10.0**-log10_c
        )
        scores = 1 / (
            1 + np.exp(-coefficients[0] - features[folds == fold] @ coefficients[1:])
        )
        return ((scores >= 0.5) == labels[folds == fold]).mean(), mean_log_loss(
            labels[folds == fold], scores
        )

    expected = np.mean(
        [
            [evaluate_fold(log10_c, fold) for fold in range(10)]
            for log10_c in range(-3, 4)
        ],
        axis=1,
    )
    actual = to_pandas(passengers.passenger_cross_validation(spark, data), "log10_c")
    np.testing.assert_allclose(
        actual[["mean_accuracy", "mean_log_loss"]], expected, rtol=1e-8
    )
    assert np.flatnonzero(actual.is_best).tolist() == [expected[:, 0].argmax()]


def test_backward_selection_drops_one_feature_at_a_time_and_keeps_sex(
    spark, data, table, output
):
    steps = to_pandas(
        passengers.passenger_backward_selection(spark, data, output), "feature_count"
    )
    assert (
        steps.feature_count.tolist() == [2, 3, 4, 5, 6] and "sex" in steps.features[0]
    )
    assert all(
        set(larger[:-1]) == set(smaller)
        for smaller, larger in zip(steps.features, steps.features[1:])
    )
    assert (steps.accuracy > 0.65).all() and (steps.cv_error < 0.35).all()
    assert np.flatnonzero(steps.chosen).tolist() == [steps.accuracy[::-1].idxmax()]
    assert len(read_report(f"{output}/predictions", ",")) == table.survived.isna().sum()
    assert len(read_report(f"{output}/validation_confusion")) == 4


def test_permutation_importance_ranks_sex_first(spark, data):
    actual = to_pandas(
        passengers.passenger_permutation_importance(spark, data), "place"
    )
    assert (
        sorted(actual.feature_name) == sorted(passengers.BASIC_FEATURES)
        and actual.base_accuracy.nunique() == 1
    )
    assert (
        actual.feature_name[0] == "sex"
        and actual.importance[0] > 0.05
        and actual.base_accuracy[0] > 0.65
    )


def test_survival_model_handles_high_cardinality_titles(spark, tmp_path, output):
    # The passenger records are synthetic.
    records = [
        (key, 1, f"A, T{key}. B", "male", 30, 0, 0, 9, None, "S", key % 2)
        for key in range(26_000)
    ]
    source = write_table(
        tmp_path / "in",
        "passengers",
        f"{passengers.PASSENGER_SCHEMA}, survived int",
        records,
    )
    training = to_pandas(
        passengers.passenger_survival_model(spark, source, output, folds=2)
    ).query("split_name == 'train'")
    titles = [
        row
        for row in read_report(f"{output}/weights")
        if row["feature_name"].startswith("title=")
    ]
    assert len(titles) == len(training) > 20_000
    assert (
        training.query("survived == 1").probability.min()
        > training.query("survived == 0").probability.max()
    )


def test_coefficients_match_reference_for_ordinal_and_one_hot_encodings(
    spark, data, table
):
    labelled = (
        to_pandas(passengers.passenger_features(spark, data))
        .merge(table)
        .dropna(subset="survived")
    )
    numeric = {name: labelled[name] for name in passengers.NUMERIC_COLUMNS}
    categorical_cols = ("person", "title", "family_size", "deck", "port_filled")
    codes = {
        name: labelled[name].fillna("").factorize(sort=True)[0]
        for name in categorical_cols
    }
    levels = passengers.INDICATOR_LEVELS | {
        "port_filled": labelled.port_filled.unique()
    }
    indicators = {
        f"{name}={level}": labelled[name] == level
        for name in levels
        for level in levels[name]
    }
    indicators |= {
        f"decks={deck}": labelled.decks.str.contains(deck, regex=False)
        for deck in set("".join(labelled.decks))
    }
    ranking = to_pandas(passengers.passenger_coefficient_ranking(spark, data), "place")
    for encoding, columns in {
        "codes": numeric | codes,
        "indicators": numeric | indicators,
    }.items():
        actual = ranking[ranking.encoding_name == encoding]
        design = np.column_stack(list(columns.values())).astype(float)
        expected = dict(
            zip(
                columns,
                reference_logistic(design, labelled.survived.to_numpy(), 1.0)[0][1:],
            )
        )
        assert dict(zip(actual.feature_name, actual.coefficient)) == pytest.approx(
            expected, abs=1e-6
        )
        assert (
            actual.coefficient.is_monotonic_decreasing
            and actual.cv_accuracy.between(0.65, 0.9).all()
        )


def test_train_validation_gap_narrows_with_more_training_data(spark, data):
    curve = to_pandas(passengers.passenger_learning_curve(spark, data)).pivot(
        index="train_share", columns="part"
    )
    gap = curve.mean_accuracy.train - curve.mean_accuracy.validation
    assert gap[0.25] > gap[1.0] > 0 and curve.mean_accuracy.validation[1.0] > 0.65
