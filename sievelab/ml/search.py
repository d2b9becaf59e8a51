"""Pipeline hyperparameter tuning that reuses work shared between candidates."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievelab.operators.evaluation import roc_summary
from sievelab.operators.joins import union_all
from sievelab.operators.logistic import LogisticModel, with_margins
from sievelab.runtime import (
    collect_bounded,
    run_concurrently,
    checkpoint_to_parquet,
    create_small_table,
)

FOLD_SCHEMA = (
    "candidate int, fold_no int, roc_auc double, log_loss double, features int"
)
# A feature counts as active only if its absolute coefficient exceeds this threshold.
NEGLIGIBLE_WEIGHT = 1e-6


def _fit_candidate_stages(
    stages: Sequence, df: DataFrame, grid: dict[int, dict]
) -> dict[int, list[Transformer]]:
    """Return each candidate's fitted stages. Candidates share fits until the first stage whose params differ."""
    if not stages:
        return {index: [] for index in grid}
    stage, param_maps, subgrids = stages[0], [], []
    for index, param_map in grid.items():
        stage_params = {
            param: value
            for param, value in param_map.items()
            if param.parent == stage.uid
        }
        if stage_params not in param_maps:
            param_maps.append(stage_params)
            subgrids.append({})
        subgrids[param_maps.index(stage_params)][index] = param_map
    models = (
        stage.fit(df, param_maps)
        if isinstance(stage, Estimator)
        else map(stage.copy, param_maps)
    )
    return {
        index: [model, *chain]
        for model, subgrid in zip(models, subgrids, strict=True)
        for index, chain in _fit_candidate_stages(
            stages[1:], model.transform(df) if stages[1:] else df, subgrid
        ).items()
    }


def _flatten_stages(pipeline: Pipeline) -> list:
    stages = pipeline.getStages()
    return [
        inner
        for stage in stages
        for inner in (
            _flatten_stages(stage) if isinstance(stage, Pipeline) else [stage]
        )
    ]


class SharedStagePipeline(Pipeline):
    """A `Pipeline` that reuses fitted stages across a parameter grid, such as one passed by `CrossValidator`.

    Each stage is fitted once per distinct combination of its own and upstream params.
    """

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, PipelineModel]]:
        fitted_stages = _fit_candidate_stages(
            _flatten_stages(self), dataset, dict(enumerate(paramMaps))
        )
        return iter(
            [
                (index, PipelineModel(fitted_stages[index]))
                for index in range(len(paramMaps))
            ]
        )


def _compute_candidate_margins(
    holdout_df: DataFrame, models: Sequence[PipelineModel], fold: int
) -> DataFrame:
    """Compute each row's `margin` for every `candidate`, applying each shared preprocessing pipeline only once."""
    fits_by_input: dict[tuple, dict] = {}
    for index, model in enumerate(models):
        *prep_stages, classifier = model.stages
        fit = LogisticModel(
            np.array(classifier["coefficients"]), classifier["intercept"]
        )
        fits_by_input.setdefault(
            (classifier.getLabelCol(), classifier.getFeaturesCol(), *prep_stages), {}
        )[fold, index] = fit
    scored_dfs = []
    for (label, features, *prep_stages), fits in fits_by_input.items():
        prepared_df = PipelineModel(prep_stages).transform(holdout_df)
        df = prepared_df.select(
            "fold_no", label, vector_to_array(F.col(features))
        ).toDF("fold_no", "label", "features")
        scored_dfs.append(
            with_margins(
                checkpoint_to_parquet(df),
                fits,
                "fold_no int, candidate int",
                ["fold_no"],
            ).drop("features")
        )
    return union_all(scored_dfs)


def cross_validate_logistic(
    df: DataFrame, pipeline: Pipeline, grid: Sequence[dict], num_folds: int
) -> DataFrame:
    """Return `roc_auc`, `log_loss` and the active `features` count per `candidate` (index in `grid`) and `fold_no`.

    The pipeline must end in a `PenalisedLogistic`. All stages are refitted on the rows outside each held-out fold.
    Unlike `CrossValidator`, this reports multiple metrics, and all candidates share the scoring and ranking passes.
    Folds that lack a class or leave no training data are omitted.
    """
    spark = df.sparkSession
    label = _flatten_stages(pipeline)[-1].getLabelCol()
    by_fold = df.filter(F.col("fold_no").between(0, num_folds - 1)).groupBy("fold_no")
    classes_per_fold = dict(
        collect_bounded(by_fold.agg(F.count_distinct(label)), num_folds, "folds")
    )
    valid_folds = [
        fold
        for fold in sorted(classes_per_fold)
        if classes_per_fold[fold] > 1 and len(classes_per_fold) > 1
    ]
    if not valid_folds:
        return create_small_table(spark, [], FOLD_SCHEMA)

    def fit_and_score_fold(fold: int) -> tuple[DataFrame, list[tuple]]:
        models = pipeline.fit(df.filter(F.col("fold_no") != fold), list(grid))
        counts = [
            sum(
                abs(coef) > NEGLIGIBLE_WEIGHT
                for coef in model.stages[-1]["coefficients"]
            )
            for model in models
        ]
        holdout_df = df.filter(F.col("fold_no") == fold)
        return _compute_candidate_margins(holdout_df, models, fold), [
            (index, fold, count) for index, count in enumerate(counts)
        ]

    margin_dfs, feature_counts = zip(
        *run_concurrently(spark, fit_and_score_fold, valid_folds), strict=True
    )
    keys = ["candidate", "fold_no"]
    scored_df = checkpoint_to_parquet(union_all(margin_dfs))
    log_loss = F.expr(
        "avg(greatest(margin, 0) - label * margin + log1p(exp(-abs(margin)))) AS log_loss"
    )
    counts_df = create_small_table(
        spark,
        [row for rows in feature_counts for row in rows],
        "candidate int, fold_no int, features int",
    )
    auc_df = roc_summary(scored_df, "label", "margin", keys).drop("best_threshold")
    return auc_df.join(scored_df.groupBy(*keys).agg(log_loss), keys).join(
        counts_df, keys
    )
