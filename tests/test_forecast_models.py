"""The learned forecasters beat simple ones on unseen days, and never see what they must not."""

import tracemalloc
from dataclasses import asdict, replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, spark_partition_id

from tests.support import assert_same_rows, physical_plan, create_series_df
from tillwise.functions.dates import future_dates
from tillwise.jobs import forecasting
from tillwise.models.per_series import SERIES_PER_BATCH, PerSeriesForecaster
from tillwise.models.pooled import PooledForecaster, walk_forward_predict
from tillwise.models.small_trees import SmallTrees, fit_series_batch
from tillwise.models.training import SALES_BOOSTING
from tillwise.models.versions import load_version
from tillwise.operators import backtests, forecasts
from tillwise.operators.features import drop_warmup, build_series_features
from tillwise.sources.tables import read_table, table_path

SMALL_SALES_BOOSTING = replace(SALES_BOOSTING, trees=10, rate=0.3)
SHALLOW_SALES_BOOSTING = replace(SALES_BOOSTING, trees=2, depth=2)


def compute_mae_ratios(predicted, side):
    """Per series of at least 100 rows: the model's MAE on one side over that of last week's mean."""
    rows = predicted[predicted.groupby("series_id").y.transform("size") >= 100].query(
        "split == @side"
    )
    model, simple = (
        (rows.y - rows[name]).abs().groupby(rows.series_id).mean()
        for name in ("yhat", "roll7_mean")
    )
    assert len(model) >= 10
    return model / simple


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    models = str(tmp_path_factory.mktemp("models"))
    result = forecasting.train_forecaster(
        spark,
        table_path(data_dir, "feature_store"),
        models,
        settings=SMALL_SALES_BOOSTING,
    )
    return result.rows, load_version(spark, models, "xgb_v1")


def test_the_pooled_model_beats_the_weekly_mean_for_large_and_small_series(trained):
    ratios = compute_mae_ratios(trained[0].toPandas(), "valid")
    assert (ratios < 1).mean() > 0.8
    assert ratios["GLOBAL"] < 1


def test_a_reloaded_model_predicts_the_same(trained):
    rows, reloaded = trained
    assert_same_rows(reloaded.predict(rows.drop("yhat")), rows)


def test_recursive_forecasts_keep_the_level_and_the_weekend(spark, data_dir, trained):
    actuals = read_table(spark, data_dir, "feature_store")
    future = forecasts.recursive_forecast(actuals, trained[1]).withColumn(
        "is_weekend", expr("weekday(ds) > 4")
    )
    future = dict(list(future.toPandas().groupby("series_id")))
    holds = []
    for name, past in actuals.toPandas().sort_values("ds").groupby("series_id"):
        if len(past) >= 100:
            seen = past.groupby("is_weekend").y.mean()
            forecast = future[name].groupby("is_weekend").yhat.mean()
            keeps_level = 0.5 < future[name].yhat.mean() / past.y.tail(28).mean() < 1.5
            holds.append(keeps_level and (forecast.idxmax() or not seen.idxmax()))
    assert np.mean(holds) > 0.8


def test_the_model_beats_the_baseline_on_equal_terms(spark, data_dir, trained):
    actuals = read_table(spark, data_dir, "feature_store")
    compared = backtests.compare_on_holdout(actuals, trained[1]).join(
        actuals.groupBy("series_id").count(), "series_id"
    )
    rows = compared.collect()
    for row in rows:
        fold_starts = range(60 if row["count"] > 120 else 30, row["count"] - 13, 14)
        assert row.n_windows == sum(
            start >= int(0.8 * row["count"]) for start in fold_starts
        )
    assert np.mean([row.model_mae < row.baseline_mae for row in rows]) > 0.8


def test_series_of_zeros_and_refunds_get_finite_predictions(spark, trained):
    features = drop_warmup(
        build_series_features(
            create_series_df(
                spark, zero=[0] * 40, mixed=[50, -50] * 20, refunds=[-9] * 40
            )
        )
    )
    assert np.isfinite(trained[1].predict(features).toPandas().yhat).all()


def test_a_reopening_store_does_not_distort_the_others(spark):
    daily = create_series_df(
        spark, steady=[100] * 1_000, reopening=[0.01] * 30 + [5_000]
    )
    features = drop_warmup(build_series_features(daily))
    single_leaf = PooledForecaster.fit(
        features, replace(SALES_BOOSTING, trees=1, depth=0, row_sampling=1)
    )
    assert single_leaf.predict(features).where(
        "series_id = 'steady'"
    ).first().yhat == pytest.approx(100, rel=0.05)


def test_a_target_far_above_its_level_is_learned_as_it_is(spark):
    features = drop_warmup(
        build_series_features(create_series_df(spark, A=[10] * 40))
    ).withColumn("y", lit(5_000.0))
    assert PooledForecaster.fit(features, SHALLOW_SALES_BOOSTING).predict(
        features
    ).first().yhat == pytest.approx(5_000)


def test_the_model_is_the_same_on_any_number_of_cores(spark, monkeypatch, setting):
    draw = np.random.default_rng(1)
    features = drop_warmup(
        build_series_features(
            create_series_df(
                spark, **{f"s{n}": draw.gamma(2, 9, 300) for n in range(30)}
            )
        )
    )
    predictions = []
    for cores in (2, 16):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        setting("spark.sql.shuffle.partitions", cores)
        model = PooledForecaster.fit(
            features.repartition(cores), SHALLOW_SALES_BOOSTING
        )
        predictions.append(sorted(model.predict(features).collect()))
    assert predictions[0] == predictions[1]


def test_training_needs_a_training_row(spark):
    only_validation = backtests.time_split(
        drop_warmup(build_series_features(create_series_df(spark, A=range(8))))
    )
    with pytest.raises(ValueError, match="no feature rows"):
        PooledForecaster.fit(only_validation, SHALLOW_SALES_BOOSTING)


def test_validation_rows_and_row_order_do_not_influence_the_model(
    spark, tiny_dir, folder
):
    original = table_path(tiny_dir, "feature_store")
    tampered = backtests.time_split(spark.read.parquet(original)).withColumn(
        "y", expr("if(split = 'valid', 1e9, y)")
    )
    tampered.drop("split").repartition(3).write.parquet(f"{folder}/tampered")
    results = [
        forecasting.train_forecaster(
            spark, path, f"{folder}/models", settings=SHALLOW_SALES_BOOSTING
        ).rows.drop("y")
        for path in (original, f"{folder}/tampered")
    ]
    assert_same_rows(*results)


def test_walk_forward_models_know_only_the_days_up_to_their_cutoff(spark, tiny_dir):
    features = read_table(spark, tiny_dir, "feature_store")
    cutoff = features.agg(F.max("ds")).first()[0] - timedelta(days=28)
    predicted = walk_forward_predict(
        features, periods=2, horizon=14, settings=SHALLOW_SALES_BOOSTING
    )
    assert predicted.count() == features.where(col("ds") > cutoff).count()
    earliest = predicted.where(col("cutoff") == cutoff).drop("cutoff")
    assert earliest.agg(F.max("ds")).first()[0] == cutoff + timedelta(days=14)
    blind = PooledForecaster.fit(
        features.where(col("ds") <= cutoff), SHALLOW_SALES_BOOSTING
    )
    assert_same_rows(earliest, blind.predict(earliest.drop("yhat")))


@pytest.fixture(scope="module")
def trained_per_series(spark, data_dir, tmp_path_factory):
    features = table_path(data_dir, "feature_store")
    models = str(tmp_path_factory.mktemp("models"))
    settings = replace(SALES_BOOSTING, trees=100)
    result = forecasting.train_forecaster(
        spark, features, models, "own", "per_series", settings
    )
    return result.rows, load_version(spark, models, "own")


def test_per_series_recursion_equals_the_stepwise_loop(
    spark, data_dir, trained_per_series
):
    model = trained_per_series[1]
    actuals = read_table(spark, data_dir, "feature_store").where(
        "series_id != 'GLOBAL'"
    )
    starts = forecasts.collect_recent_history(actuals).withColumn(
        "days", future_dates("last_ds", 3)
    )
    in_task, stepwise = (
        roll(model, starts, 3)
        .selectExpr("series_id", "posexplode(predictions)")
        .dropna()
        .collect()
        for roll in (
            PerSeriesForecaster.roll_forward,
            forecasts.Forecaster.roll_forward,
        )
    )
    assert len(in_task) > 60
    assert_same_rows(in_task, stepwise)


def test_each_series_gets_a_stored_model_of_its_own(trained_per_series):
    predicted, model = trained_per_series
    rows = predicted.withColumn("is_null", isnull("yhat")).toPandas()
    assert (compute_mae_ratios(rows, "train") < 1).all()
    assert (compute_mae_ratios(rows, "valid") < 1.25).mean() > 0.8
    models = model.models.toPandas().set_index("series_id")
    assert (models.train_rows + models.valid_rows).sum() == len(rows)
    assert set(rows[rows.is_null].series_id) == set(
        models[models.train_rows == 0].index
    )
    assert np.isfinite(rows[~rows.is_null].yhat).all()


def test_a_prediction_shuffles_the_rows_but_not_the_saved_models(spark, tmp_path):
    daily = create_series_df(spark, **{f"s{n}": [n] * 12 for n in range(300)})
    features = drop_warmup(build_series_features(daily)).withColumn(
        "split", lit("train")
    )
    features.write.parquet(str(tmp_path / "features"))
    features = spark.read.parquet(str(tmp_path / "features"))
    path = tmp_path / "it's a model"
    PerSeriesForecaster.fit(features.where("y < 3"), SHALLOW_SALES_BOOSTING).save(
        str(path)
    )
    PerSeriesForecaster.fit(features, SHALLOW_SALES_BOOSTING).save(str(path))
    model = PerSeriesForecaster.load(spark, str(path))
    predicted = model.predict(features)
    assert physical_plan(predicted).count("Exchange") == 1
    assert "Bucketed: true" in physical_plan(predicted)
    assert_same_rows(
        predicted.select("series_id", "ds", "yhat"),
        features.select("series_id", "ds", "y"),
    )
    assert len(list(path.glob("trees/*.parquet"))) == model.buckets
    assert not spark.catalog.listTables(pattern="tillwise_*")


def test_very_many_short_series_get_small_bundles_and_small_models(spark):
    daily = create_series_df(spark, **{f"s{n}": range(9) for n in range(2_000)})
    features = drop_warmup(build_series_features(daily)).withColumn(
        "split", lit("train")
    )
    models = PerSeriesForecaster.fit(features, replace(SALES_BOOSTING, trees=20)).models
    tasks = (
        models.groupBy(spark_partition_id())
        .agg(count("*"), F.max(F.length("model")))
        .collect()
    )
    _, counts, sizes = zip(*tasks)
    assert sum(counts) == 2_000
    assert max(counts) < 2 * SERIES_PER_BATCH
    assert max(sizes) < 3_000


def test_a_model_holds_only_the_nodes_that_exist():
    (model,) = fit_series_batch([generate_noisy_series(1, 2)], **asdict(SALES_BOOSTING))
    assert 800 < len(model.splits) <= 3 * 800
    assert len(model.to_bytes()) < 12_000


def generate_noisy_series(seed, length):
    draw = np.random.default_rng(seed)
    inputs = draw.normal(size=(length, 3))
    return inputs, 10 * (inputs[:, 1] > 0) + draw.normal(size=length)


def test_a_series_is_not_influenced_by_its_bundle():
    own = generate_noisy_series(1, 60)
    settings = asdict(replace(SALES_BOOSTING, trees=30))
    (alone,) = fit_series_batch([own], **settings)
    _, accompanied, _ = fit_series_batch(
        [generate_noisy_series(2, 200), own, generate_noisy_series(3, 1)], **settings
    )
    assert np.array_equal(
        alone.predict(own[0]),
        SmallTrees.from_bytes(accompanied.to_bytes()).predict(own[0]),
    )


def test_a_single_stump_equals_the_best_of_all_possible_ones():
    inputs, target = generate_noisy_series(4, 25)
    (model,) = fit_series_batch(
        [(inputs, target)],
        1,
        1,
        rate=1,
        row_sampling=1,
        feature_sampling=1,
        bins=64,
        seed=0,
    )
    residual = target - target.mean()

    def penalised_fit(is_left):
        return sum(
            residual[side].sum() ** 2 / (side.sum() + 1) for side in (is_left, ~is_left)
        )

    best = max(
        (column <= value for column in inputs.T for value in column), key=penalised_fit
    )
    leaves = [residual[side].sum() / (side.sum() + 1) for side in (best, ~best)]
    assert model.predict(inputs) == pytest.approx(
        target.mean() + np.where(best, *leaves), abs=1e-5
    )


def test_every_node_of_a_deep_tree_takes_the_best_of_all_possible_splits():
    inputs, target = generate_noisy_series(5, 40)
    settings = {
        "rate": 1,
        "row_sampling": 1,
        "feature_sampling": 1,
        "bins": 128,
        "seed": 0,
    }
    _, model = fit_series_batch(
        [generate_noisy_series(6, 90), (inputs, target)], 2, 4, **settings
    )

    def leaves(residual, own, depth):
        def fit(sides):
            return sum(residual[side].sum() ** 2 / (side.sum() + 1) for side in sides)

        best = max(
            (
                (own & (column <= cut), own & (column > cut))
                for column in inputs.T
                for cut in column
            ),
            key=fit,
        )
        if depth and fit(best) > fit([own]):
            return sum(leaves(residual, side, depth - 1) for side in best)
        return own * residual[own].sum() / (own.sum() + 1)

    predicted = target.mean()
    for _ in range(2):
        predicted = predicted + leaves(target - predicted, np.ones(40, bool), 4)
    assert model.predict(inputs) == pytest.approx(predicted, abs=1e-5)


def test_predicting_a_long_series_holds_less_than_a_byte_per_row_and_tree():
    (model,) = fit_series_batch([generate_noisy_series(1, 4)], **asdict(SALES_BOOSTING))
    inputs, _ = generate_noisy_series(2, 4_000)
    tracemalloc.start()
    try:
        predicted, (_, peak) = model.predict(inputs), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 4_000 * 800
    assert predicted[::333].tolist() == [
        model.predict(row[None])[0] for row in inputs[::333]
    ]
