"""Click-through rate (CTR) prediction from an advertising log.

Each impression is a line with a 0/1 click label and 39 categorical fields, delimited by tabs or commas. `source`
contains the `ad_log` table (`line_id`, `raw_line`) or points to the raw log files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.operators import encoding
from sievelab.operators.evaluation import log_loss, threshold_curves
from sievelab.operators.joins import with_global_summary
from sievelab.operators.sampling import TRAIN_VALIDATION_TEST, random_split, sample_n
from sievelab.operators.sparse_logistic import HashedModel, OneHotModel
from sievelab.operators.wide_components import LOADING_SCHEMA, wide_pca
from sievelab.runtime import checkpoint, run_concurrently, create_small_table
from sievelab.sources.readers import read_numbered_lines, read_table
from sievelab.sources.records import count_parse_results, parse_categorical_points
from sievelab.sources.sinks import write_reports

__all__ = [
    "click_model_onehot",
    "click_model_hashed",
    "click_model_sparse",
    "click_components",
    "click_feature_dictionary",
    "click_onehot_encode",
    "click_hash_encode",
    "click_frequency_buckets",
    "click_fixed_sample",
]

FIELD_COUNT = 39
HASH_WIDTH = 32_768
_TRAIN_FILTER = "split_name = 'train'"


def load_log(spark: SparkSession, source: str) -> DataFrame:
    lines = read_table(
        spark,
        source,
        "ad_log",
        otherwise=lambda: read_numbered_lines(spark, source),
        costly_rows=True,
    )
    return lines.select("line_id", "raw_line")


def parse_impressions(log_df: DataFrame) -> DataFrame:
    """Parse log lines into `line_id`, `label` and `fields`, dropping malformed lines."""
    return (
        parse_categorical_points(log_df, FIELD_COUNT)
        .filter("label IS NOT NULL")
        .select("line_id", "label", "fields")
    )


def split_impressions(log_df: DataFrame) -> DataFrame:
    return parse_impressions(log_df).withColumn(
        "split_name", random_split("line_id", TRAIN_VALIDATION_TEST)
    )


def _with_baseline(scored: DataFrame, impressions: DataFrame) -> DataFrame:
    click_rate = impressions.filter(_TRAIN_FILTER).agg(F.avg("label").alias("baseline"))
    return with_global_summary(scored, click_rate).withColumnRenamed("label", "clicked")


def _losses_per_split(scored: DataFrame) -> DataFrame:
    return scored.groupBy("split_name").agg(
        F.count("*").alias("impressions"),
        F.avg(log_loss("clicked", "probability")).alias("log_loss"),
        F.avg(log_loss("clicked", "baseline")).alias("baseline_log_loss"),
    )


def click_model_onehot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strength: float = 1e-6,
    iterations: int = 50,
) -> DataFrame:
    """Score each impression with logistic regression on one-hot features, alongside the baseline CTR.

    With `output`, saves the feature dictionary and weights for `OneHotModel.load`, and reports rejected line counts,
    log loss per split and the validation ROC curve.
    """
    log_df = load_log(spark, source)
    impressions = checkpoint(split_impressions(log_df))
    model, scored = OneHotModel.fit_transform(
        impressions, _TRAIN_FILTER, strength, iterations
    )
    scored = _with_baseline(scored, impressions)
    if output:
        scored = checkpoint(scored)
        model.save(f"{output}/model")
        roc_curve = threshold_curves(
            scored.filter("split_name = 'validation'"), "clicked", "probability"
        )
        parse_counts = count_parse_results(
            parse_categorical_points(log_df, FIELD_COUNT), "label"
        )
        write_reports(
            output,
            lines=parse_counts,
            log_loss=_losses_per_split(scored),
            validation_roc=roc_curve,
        )
    return scored.select("line_id", "clicked", "split_name", "baseline", "probability")


def click_model_hashed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strengths: Sequence[float] = (1e-6, 1e-3),
    width: int = HASH_WIDTH,
    iterations: int = 100,
) -> DataFrame:
    """Score each impression with logistic regression on hashed features, tuning L2 strength on the validation split.

    With `output`, reports each candidate's validation log loss, and the log loss per split of the best model and
    the baseline.
    """
    hashed = checkpoint(
        encoding.hash_features(split_impressions(load_log(spark, source)), width)
    )
    models = run_concurrently(
        spark,
        lambda l2: HashedModel.fit(hashed.filter(_TRAIN_FILTER), width, l2, iterations),
        strengths,
    )
    loss_exprs = [F.avg(log_loss("label", model.probability())) for model in models]
    losses = hashed.filter("split_name = 'validation'").agg(*loss_exprs).first()
    best_idx = min(range(len(models)), key=lambda i: losses[i] or 0.0)
    scored = hashed.withColumns(
        {
            "l2_strength": F.lit(strengths[best_idx]),
            "probability": models[best_idx].probability(),
        }
    )
    scored = _with_baseline(scored, hashed)
    if output:
        candidates = create_small_table(
            spark,
            zip(strengths, losses),
            "l2_strength double, validation_log_loss double",
        )
        write_reports(output, candidates=candidates, log_loss=_losses_per_split(scored))
    return scored.select(
        "line_id", "clicked", "split_name", "l2_strength", "baseline", "probability"
    )


def click_model_sparse(
    spark: SparkSession, source: str, output: str | None = None, strength: float = 1e-3
) -> DataFrame:
    """Fit a sparse, L1-regularized logistic regression and return every training feature's weight, including zeros.

    The intercept is the row with `field_no` -1. With `output`, saves the non-zero weights for `OneHotModel.load`, and
    reports their count and the model and baseline log loss per split.
    """
    impressions = checkpoint(split_impressions(load_log(spark, source)))
    train_df = impressions.filter(_TRAIN_FILTER)
    model = OneHotModel.fit_sparse(train_df.drop("split_name"), strength)
    if output:
        pruned_model = model.pruned()
        pruned_model.save(f"{output}/model")
        sparsity = model.weights.selectExpr(
            "count(*) AS features", "count_if(weight != 0) AS non_zero_weights"
        )
        losses = _losses_per_split(
            _with_baseline(pruned_model.transform(impressions), impressions)
        )
        write_reports(output, sparsity=sparsity, log_loss=losses)
    weights = model.weights.selectExpr(
        *encoding.FEATURE_KEY, "frequency AS impressions", "weight"
    )
    intercept = train_df.agg(
        F.lit(-1), F.lit(""), F.count("*").alias("impressions"), F.lit(model.intercept)
    )
    return weights.union(intercept.filter("impressions > 0"))


def click_components(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k: int = 3,
    width: int = HASH_WIDTH,
) -> DataFrame:
    """Return loadings of the hashed features' top `k` principal components; optionally write per-impression scores."""
    hashed = encoding.hash_features(parse_impressions(load_log(spark, source)), width)
    components = wide_pca(hashed, "buckets", "bucket_counts", width, k)
    if output and components:
        scores = components.scores("buckets", "bucket_counts").alias("scores")
        hashed.select("line_id", scores).write.parquet(f"{output}/scores")
    loadings = (
        components.loadings(spark)
        if components
        else create_small_table(spark, [], LOADING_SCHEMA)
    )
    return loadings.withColumnRenamed("index", "bucket")


def click_feature_dictionary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign a consecutive index to each distinct feature, and include its frequency and its field's cardinality."""
    dictionary = encoding.one_hot_dictionary(parse_impressions(load_log(spark, source)))
    cardinalities = dictionary.groupBy("field_no").agg(
        F.count("*").alias("field_levels")
    )
    # Safe to broadcast: there is one row per field, regardless of log size.
    dictionary = dictionary.join(
        F.broadcast(cardinalities), "field_no"
    ).withColumnRenamed("frequency", "impressions")
    if output:
        dictionary.write.parquet(f"{output}/dictionary")
    return dictionary


def click_onehot_encode(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """One-hot encode impressions as indices into the training split's feature dictionary; optionally report density."""
    impressions = split_impressions(load_log(spark, source))
    dictionary = encoding.one_hot_dictionary(impressions.filter(_TRAIN_FILTER))
    encoded = encoding.one_hot_encode(impressions, dictionary).withColumnRenamed(
        "label", "clicked"
    )
    if output:
        encoded = checkpoint(encoded)
        write_reports(
            output,
            density=encoding.density(
                encoded.filter(_TRAIN_FILTER), "indices", dictionary.count()
            ),
        )
    return encoded


def click_hash_encode(
    spark: SparkSession, source: str, output: str | None = None, width: int = HASH_WIDTH
) -> DataFrame:
    """Encode impressions as fixed-width sparse count vectors using feature hashing; optionally report density."""
    encoded = encoding.hash_features(parse_impressions(load_log(spark, source)), width)
    if output:
        write_reports(output, density=encoding.density(encoded, "buckets", width))
    return encoded.withColumnRenamed("label", "clicked")


def click_frequency_buckets(spark: SparkSession, source: str) -> DataFrame:
    """Count rare features by power-of-two frequency bucket."""
    return encoding.frequency_buckets(
        encoding.feature_counts(parse_impressions(load_log(spark, source)))
    )


def click_fixed_sample(spark: SparkSession, source: str, n: int = 5_000) -> DataFrame:
    """Return a deterministic sample of exactly `n` log lines, which may include malformed lines."""
    return sample_n(load_log(spark, source), "line_id", n).select(
        "line_id", "place", "raw_line"
    )
