"""Gradient-boosted trees that predict 12-month forward revenue.

Revenue is long-tailed, so the model is trained on ``target = ln(1 + revenue)``. Functions here take
the table built by ``ltv_features``; training and evaluation also require its ``target`` column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_distinct,
    count_if,
    desc,
    expm1,
    expr,
    lit,
    log1p,
    pmod,
    raise_error,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from hemline.concurrency import run_concurrently
from hemline.functions.columns import grand_total, map_lookup
from hemline.functions.numbers import rounded_mean, rounded_sum, round_to
from hemline.operators import boosting, ltv
from hemline.operators.history import aggregate
from hemline.operators.ltv_features import (
    FEATURE_TABLE_COLUMNS,
    FEATURES,
    categories_of,
    category_features,
)
from hemline.operators.skew import iteration_partitions
from hemline.settings import LtvSettings
from hemline.sources.storage import enable_checkpoints, materialise

MAX_SEPARATE_FIT_ROWS_KEY = "spark.hemline.maxSeparateFitRows"
_DEFAULT_SEPARATE_FIT_ROWS = 100_000

_METRIC_DIGITS = 4
_MEAN_DIGITS = 6
_INITIAL_TRIAL_TREES = 50


@dataclass(frozen=True)
class LtvModel:
    """A fitted regressor and its categories. ``prediction`` + ``offset`` estimates the target."""

    regressor: Transformer
    categories: tuple[str, ...]
    offset: float = 0.0

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in feature vector order."""
        return [*FEATURES, *category_features(self.categories)]

    def with_value(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_ltv_12m``. Categories unseen in training are ignored."""
        expects_arrays = isinstance(self.regressor, boosting.BoostedTrees)
        features_col = (_feature_array if expects_arrays else feature_vector)(
            self.categories
        )
        scored = self.regressor.transform(features.withColumn("features", features_col))
        predictions = scored.withColumn(
            "predicted_ltv_12m", expm1(F.col("prediction") + self.offset)
        )
        return predictions.drop("features", "prediction")

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return feature importances, highest first, or zeros if the regressor exposes none."""
        names = self.feature_names
        importance_vector = getattr(self.regressor, "featureImportances", None)
        values = (
            [0.0] * len(names)
            if importance_vector is None
            else importance_vector.toArray().tolist()
        )
        ranked = sorted(zip(names, values), key=lambda pair: (-pair[1], pair[0]))
        rows = [
            (name, value, rank) for rank, (name, value) in enumerate(ranked, start=1)
        ]
        return spark.createDataFrame(
            rows, "feature string, importance double, rank int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the regressor with its feature list, overwriting any model at ``path``."""
        PipelineModel([self.regressor]).write().overwrite().save(f"{path}/regressor")
        spark.range(1, numPartitions=1).select(
            lit(self.feature_names).alias("features"),
            lit(list(self.categories)).cast("array<string>").alias("categories"),
            lit(self.offset).alias("offset"),
        ).write.parquet(f"{path}/features", mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LtvModel:
        """Load a saved model, raising ``ValueError`` if it was trained on different features."""
        metadata = spark.read.parquet(f"{path}/features").first()
        (regressor,) = PipelineModel.load(f"{path}/regressor").stages
        model = cls(regressor, tuple(metadata.categories), metadata.offset)
        if model.feature_names != metadata.features:
            raise ValueError(
                f"the model at {path} expects other features: {metadata.features}"
            )
        return model


@dataclass(frozen=True)
class LtvForecast:
    """A fitted model, its input with ``predicted_ltv_12m`` and ``ltv_tier``, and its metrics."""

    model: LtvModel
    customers: DataFrame
    metrics: dict[str, float | None]


def feature_vector(categories: Sequence[str]) -> Column:
    """Assemble the feature vector: the fixed features, then one share per category."""
    return array_to_vector(array(*FEATURES, *category_features(categories).values()))


def _feature_array(categories: Sequence[str]) -> Column:
    """Build ``feature_vector`` as a plain array. Like a vector, it raises an error on nulls."""
    fixed_features = (
        coalesce(name, raise_error(f"the feature {name} is null")) for name in FEATURES
    )
    return array(
        *(
            col.cast("double")
            for col in (*fixed_features, *category_features(categories).values())
        )
    )


def _customer_hash_bucket(salt: str, seed: int, n_buckets: int) -> Column:
    """Hash each customer to a deterministic bucket in ``[0, n_buckets)``."""
    return pmod(xxhash64("customer_id", lit(f"{salt} {seed}")), n_buckets).cast("int")


def _is_validation_row(settings: LtvSettings) -> Column:
    return (
        _customer_hash_bucket("validation", settings.seed, 1000)
        < settings.validation_share * 1000
    )


def trees_needed(errors: Sequence[float], patience: int, min_gain: float) -> int | None:
    """Return the tree count at which early stopping triggers, or ``None`` if it never does.

    It triggers once the last ``patience`` trees improve the best error by at most ``min_gain``.
    """
    for n_trees in range(patience + 1, len(errors) + 1):
        if min(errors[: n_trees - patience]) - min(errors[:n_trees]) <= min_gain:
            return n_trees
    return None


def _build_regressor(n_trees: int, settings: LtvSettings) -> GBTRegressor:
    return GBTRegressor(
        maxIter=n_trees,
        stepSize=settings.learning_rate,
        maxDepth=boosting.tree_depth(settings),
        minInstancesPerNode=settings.min_leaf_customers,
        subsamplingRate=settings.row_sampling,
        featureSubsetStrategy=str(float(settings.feature_sampling)),
        maxBins=boosting.BINS,
        seed=settings.seed,
    )


def _tune_n_trees(df: DataFrame, settings: LtvSettings) -> int:
    """Choose the number of trees by early stopping on a validation split.

    MLlib supports neither early-stopping patience nor warm starts, so a trial that is still
    improving is refitted with twice as many trees. The refit begins with the same trees.
    """
    if not settings.validation_share:
        return settings.max_trees
    is_validation = _is_validation_row(settings)
    n_splits, variance = df.agg(count_distinct(is_validation), var_pop("label")).first()

    def compute_errors(n_trees: int) -> list[float]:
        if n_splits < 2:
            return [variance] * n_trees
        trial_model = _build_regressor(n_trees, settings).fit(df.where(~is_validation))
        return list(
            trial_model.evaluateEachIteration(df.where(is_validation), "squared")
        )

    n_trial_trees = min(_INITIAL_TRIAL_TREES, settings.max_trees)
    while True:
        stop_iteration = trees_needed(
            compute_errors(n_trial_trees),
            settings.patience,
            settings.min_r2_gain * variance,
        )
        if stop_iteration or n_trial_trees == settings.max_trees:
            return stop_iteration or n_trial_trees
        n_trial_trees = min(2 * n_trial_trees, settings.max_trees)


@dataclass(frozen=True)
class _TrainingSet:
    """Training vectors with their ``target`` and ``fold``, and the folds that can be held out."""

    rows: DataFrame
    categories: tuple[str, ...]
    folds: list[int]
    settings: LtvSettings

    def fit(self, held_out_fold: int | None = None) -> LtvModel:
        """Fit a model to the mean-centred target, excluding ``held_out_fold`` if given."""
        train_df = self.rows.where(~F.col("fold").eqNullSafe(held_out_fold))
        mean = train_df.agg(round_to(avg("target"), _MEAN_DIGITS)).first()[0]
        train_df = train_df.withColumn("label", F.col("target") - mean)
        estimator = _build_regressor(
            _tune_n_trees(train_df, self.settings), self.settings
        )
        return LtvModel(estimator.fit(train_df), self.categories, mean)

    def fit_each(self, held_out_folds: Sequence[int | None]) -> list[LtvModel]:
        """Fit the models concurrently. Boosting is a chain of short jobs, so fits overlap well."""
        return run_concurrently(
            self.rows.sparkSession, [partial(self.fit, k) for k in held_out_folds]
        )

    def held_out(self, models: Sequence[LtvModel]) -> DataFrame:
        """Return the out-of-fold prediction for each customer."""

        def predict_fold(fold: int, model: LtvModel) -> DataFrame:
            scored = model.regressor.transform(self.rows.where(F.col("fold") == fold))
            return scored.withColumn(
                "held_out_prediction", F.col("prediction") + model.offset
            )

        predictions = reduce(
            DataFrame.unionByName, map(predict_fold, self.folds, models)
        )
        return predictions.select(
            "customer_id", "fold", "target", "held_out_prediction"
        )


@dataclass(frozen=True)
class _LargeTrainingSet(_TrainingSet):
    """A training set too large to scan separately for each trial and fold."""

    size: int

    def fit(self, held_out_fold: int | None = None) -> LtvModel:
        return self.fit_each([held_out_fold])[0]

    def fit_each(self, held_out_folds: Sequence[int | None]) -> list[LtvModel]:
        settings = self.settings
        sampling_hash = pmod(
            xxhash64("customer_id", lit(f"lot {settings.seed}")), 2**32
        )
        train_df = self.rows.withColumns(
            {"validates": _is_validation_row(settings), "lot": sampling_hash}
        )

        def summarise_target(held_out_fold: int | None) -> Column:
            target = when(~F.col("fold").eqNullSafe(held_out_fold), F.col("target"))
            n_validation = count(when(F.col("validates"), target))
            return struct(
                round_to(avg(target), _MEAN_DIGITS), var_pop(target), n_validation
            )

        early_stopping = partial(trees_needed, patience=settings.patience)
        target_stats = train_df.agg(*map(summarise_target, held_out_folds)).first()
        fit_specs = [
            boosting.Fit(
                fold,
                mean,
                n_validation,
                partial(early_stopping, min_gain=settings.min_r2_gain * variance),
            )
            for fold, (mean, variance, n_validation) in zip(
                held_out_folds, target_stats
            )
        ]
        regressors = boosting.fit_together(
            train_df.drop("customer_id"), self.size, fit_specs, settings
        )
        return [
            LtvModel(regressor, self.categories, spec.offset)
            for regressor, spec in zip(regressors, fit_specs)
        ]

    def held_out(self, models: Sequence[LtvModel]) -> DataFrame:
        fold_models = dict(zip(self.folds, models))
        raw_prediction = boosting.prediction_by_fold(
            {k: model.regressor for k, model in fold_models.items()}
        )
        offset = map_lookup(
            F.col("fold"), {k: model.offset for k, model in fold_models.items()}
        )
        prediction = (raw_prediction + offset).alias("held_out_prediction")
        return self.rows.select("customer_id", "fold", "target", prediction)


@contextmanager
def _prepare_training_set(
    features: DataFrame, settings: LtvSettings
) -> Iterator[_TrainingSet]:
    """Yield the customers with a target, deterministically partitioned and cached if using MLlib.

    MLlib seeds row sampling per partition, so reproducibility needs fixed partitions and row order.
    """
    enable_checkpoints(features.sparkSession)
    labelled = features.where("target IS NOT NULL").withColumn(
        "fold", _customer_hash_bucket("fold", settings.seed, max(1, settings.folds))
    )
    fold_sizes = dict(labelled.groupBy("fold").count().collect())
    n_rows = sum(fold_sizes.values())
    if not n_rows:
        raise ValueError("there are no customers with a usable label to train on")
    categories = categories_of(features)
    folds = sorted(fold_sizes) if len(fold_sizes) > 1 else []
    conf = features.sparkSession.conf
    is_large = n_rows > int(
        conf.get(MAX_SEPARATE_FIT_ROWS_KEY, str(_DEFAULT_SEPARATE_FIT_ROWS))
    )
    features_col = (_feature_array if is_large else feature_vector)(categories)
    train_df = labelled.select(
        "customer_id", "fold", "target", features_col.alias("features")
    )
    if is_large:
        yield _LargeTrainingSet(train_df, categories, folds, settings, n_rows)
        return
    train_df = (
        train_df.repartition(iteration_partitions(n_rows), "customer_id")
        .sortWithinPartitions("customer_id")
        .persist()
    )
    try:
        yield _TrainingSet(train_df, categories, folds, settings)
    finally:
        train_df.unpersist()


def train(features: DataFrame, settings: LtvSettings = LtvSettings()) -> LtvModel:
    """Fit the model. ``features`` is read more than once, so materialise it first."""
    with _prepare_training_set(features, settings) as training_set:
        return training_set.fit()


def cross_validate(
    features: DataFrame, settings: LtvSettings = LtvSettings()
) -> DataFrame:
    """Return ``fold``, ``target`` and log-scale ``held_out_prediction`` per training customer."""
    with _prepare_training_set(features, settings) as training_set:
        if not training_set.folds:
            raise ValueError("cross-validation needs customers in at least two folds")
        return materialise(
            training_set.held_out(training_set.fit_each(training_set.folds)), "held-out"
        )


def cross_validation_mae(held_out: DataFrame) -> float:
    """Return the log-scale mean absolute error, averaged across folds."""
    mae = avg(F.abs(F.col("target") - F.col("held_out_prediction")))
    per_fold = aggregate(held_out, ["fold"], {"error": mae})
    return per_fold.agg(round_to(avg("error"), _METRIC_DIGITS)).first()[0]


def tier_backtest(
    held_out: DataFrame, settings: LtvSettings = LtvSettings()
) -> DataFrame:
    """Compare predicted and realised revenue for tiers assigned from out-of-fold predictions.

    The model predicts typical revenue, which is below the mean of a long-tailed distribution.
    Use ``avg_realised`` / ``avg_predicted`` as a correction factor when budgeting.
    """
    predictions = held_out.select(
        expm1("held_out_prediction").alias("predicted_ltv_12m"),
        expm1("target").alias("realised"),
    )
    aggs = {
        "customers": count("*"),
        "buying_share": count_if(F.col("realised") > 0) / count("*"),
        "avg_predicted": rounded_mean("predicted_ltv_12m"),
        "avg_realised": rounded_mean("realised"),
        "total_realised": rounded_sum("realised"),
    }
    tiers = aggregate(ltv.with_tiers(predictions, settings), ["ltv_tier"], aggs)
    return tiers.orderBy(desc("avg_predicted"))


def predict(
    model: LtvModel,
    features: DataFrame,
    settings: LtvSettings = LtvSettings(),
    keep_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``predicted_ltv_12m`` and ``ltv_tier`` to every customer.

    The result is materialised, so pass ``keep_cols`` to avoid storing unneeded input columns.
    """
    predictions = model.with_value(features).drop("category_shares")
    if keep_cols is not None:
        predictions = predictions.select(*dict.fromkeys(keep_cols), "predicted_ltv_12m")
    return ltv.with_tiers(materialise(predictions, "values"), settings)


def fit_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row of training metrics on ``target``, with a segment-mean baseline R-squared."""
    target = F.col("target")
    residual = target - log1p("predicted_ltv_12m")
    segment_aggs = {
        "n": count("*"),
        "mean": avg(target),
        "scatter": var_pop(target) * count("*"),
        "lowest": F.min(target),
        "highest": F.max(target),
        "absolute": F.sum(F.abs(residual)),
        "squared": F.sum(residual * residual),
    }
    segments = aggregate(
        predictions.where(target.isNotNull()), ["segment"], segment_aggs
    )
    segments = segments.withColumn(
        "overall", grand_total(expr("n * mean")) / grand_total("n")
    )
    # The total sum of squares is the within-segment plus the between-segment sum of squares.
    total_ss = expr(
        "IF(min(lowest) < max(highest), sum(scatter + n * pow(mean - overall, 2)), 0)"
    )

    def compute_r2(residual_ss_col: str) -> Column:
        return round_to(
            1 - try_divide(F.sum(residual_ss_col), total_ss), _METRIC_DIGITS
        )

    metrics = {
        "n_customers": coalesce(F.sum("n"), lit(0)),
        "train_r2": compute_r2("squared"),
        "train_mae_log": round_to(F.sum("absolute") / F.sum("n"), _METRIC_DIGITS),
        "baseline_r2": compute_r2("scatter"),
    }
    return aggregate(segments, [], metrics)


def forecast(
    features: DataFrame,
    settings: LtvSettings = LtvSettings(),
    keep_cols: Sequence[str] | None = None,
) -> LtvForecast:
    """Train, cross-validate unless ``folds`` is 0, and predict each customer's LTV and tier.

    If ``keep_cols`` is given, only those input columns are kept, plus id, segment and target.
    """
    if keep_cols is not None:
        keep_cols = ["customer_id", "segment", "target", *keep_cols]
        features = features.select(*dict.fromkeys([*keep_cols, *FEATURE_TABLE_COLUMNS]))
    features = materialise(features, "features")
    with _prepare_training_set(features, settings) as training_set:
        model, *fold_models = training_set.fit_each([None, *training_set.folds])
        cv_mae = (
            cross_validation_mae(training_set.held_out(fold_models))
            if fold_models
            else None
        )
    customers = predict(model, features, settings, keep_cols)
    metrics = fit_metrics(customers).drop("n_customers").first().asDict()
    return LtvForecast(model, customers, {"cv_mae_log": cv_mae, **metrics})
