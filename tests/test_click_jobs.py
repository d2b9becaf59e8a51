import numpy as np
import pytest

from sievelab.operators.sparse_logistic import OneHotModel
from sievelab.plans import clicks
from sievelab.runtime import checkpoint
from tests.support import (
    to_pandas,
    mean_log_loss,
    read_report,
    roc_area,
    read_stored_table,
    write_files,
)


def test_one_hot_model_beats_baseline_and_scores_new_lines(
    spark, data, tmp_path, output
):
    scored = to_pandas(clicks.click_model_onehot(spark, data, output), "line_id")
    train, test = (scored[scored.split_name == name] for name in ("train", "test"))
    assert scored.baseline.unique() == pytest.approx([train.clicked.mean()])
    assert mean_log_loss(train.clicked, train.probability) < mean_log_loss(
        train.clicked, train.baseline
    )
    assert roc_area(test.clicked, test.probability) > (
        0.65 if len(scored) >= 10_000 else 0.55
    )
    assert int(read_report(f"{output}/lines")[0]["accepted"]) == len(scored)
    assert len(read_report(f"{output}/log_loss")) == 3 and read_report(
        f"{output}/validation_roc"
    )

    known_line = (
        read_stored_table(data, "ad_log")
        .set_index("line_id")
        .raw_line[scored.line_id[0]]
    )
    source = write_files(
        tmp_path / "new",
        {"log.txt": "\n".join([known_line, "0" + ",never seen" * 39, "cut"])},
    )
    model = OneHotModel.load(spark, f"{output}/model")
    rescored = to_pandas(
        model.transform(clicks.parse_impressions(clicks.load_log(spark, source))),
        "line_id",
    )
    assert rescored.probability.tolist() == [
        scored.probability[0],
        pytest.approx(1 / (1 + np.exp(-model.intercept))),
    ]


def test_hashed_model_selects_l2_strength_by_validation_loss(spark, data, output):
    scored = to_pandas(clicks.click_model_hashed(spark, data, output))
    loss_by_strength = dict(
        map(float, row.values()) for row in read_report(f"{output}/candidates")
    )
    validation, test = (
        scored[scored.split_name == name] for name in ("validation", "test")
    )
    assert set(scored.l2_strength) == {min(loss_by_strength, key=loss_by_strength.get)}
    assert mean_log_loss(validation.clicked, validation.probability) == pytest.approx(
        min(loss_by_strength.values())
    )
    assert roc_area(test.clicked, test.probability) > 0.6
    if len(scored) >= 10_000:
        assert mean_log_loss(test.clicked, test.probability) < mean_log_loss(
            test.clicked, test.baseline
        )


def test_encoders_write_dictionary_and_density(spark, tmp_path, output):
    source = write_files(
        tmp_path / "log",
        {"day1": "".join(f"{n % 2}\t{n % 2}" + "," * 38 + "\n" for n in range(40))},
    )
    clicks.click_feature_dictionary(spark, source, output)
    assert spark.read.parquet(f"{output}/dictionary").count() == 40
    clicks.click_onehot_encode(spark, source, f"{output}/one_hot")
    assert float(read_report(f"{output}/one_hot")[0]["density"]) == 39 / 40
    clicks.click_hash_encode(spark, source, f"{output}/hashed")
    assert float(read_report(f"{output}/hashed")[0]["density"]) == pytest.approx(
        39 / 32_768, rel=0.03
    )


def test_sharding_weights_does_not_change_predictions(spark, data):
    impressions = checkpoint(clicks.split_impressions(clicks.load_log(spark, data)))
    train_df = impressions.where("split_name = 'train'")
    models = (
        OneHotModel.fit(train_df, 1e-6, 50, limit, shard_size=4_096)
        for limit in (2**19, 0)
    )
    np.testing.assert_allclose(
        *(
            to_pandas(model.transform(impressions), "line_id").probability
            for model in models
        ),
        atol=1e-3,
    )
