"""Evaluate binary classifiers from their scores on held-out data.

Spark's evaluator interpolates the precision-recall curve, which is not average precision, so the
metrics are computed here from cumulative counts per distinct score. ``score_cols`` maps each model name
to its score column, and ``is_positive`` is the ground-truth label.
"""

import math
from collections.abc import Mapping

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    negative,
    percentile_approx,
    when,
)

from tillwise.functions.targeting import percent_to_count
from tillwise.functions.values import record
from tillwise.operators.ranking import KeyRanges, find_cutoffs, running_totals

TOP_PERCENT = 20
ESTIMATE_BINS = 2_048

# For each negative, count the positives with a higher score plus half of those with the same score.
_ROC_AUC_SQL = """sum(
    try_divide(negatives, negatives_total) * try_divide(positives_upto - positives / 2, positives_total)
) AS roc_auc"""
_AVERAGE_PRECISION_SQL = """sum(
    try_divide(positives, positives_total) * positives_upto / (positives_upto + negatives_upto)
) AS average_precision"""
# Pick the first model with the highest average precision. The tolerance stops rounding error from breaking ties.
_BEST_MODEL_SQL = """filter(
    models, model -> coalesce(model.average_precision >= array_max(models.average_precision) - 1e-12, true)
)[0].model_name"""


def compute_threshold_curve(
    df: DataFrame, is_positive: Column, score_cols: Mapping[str, str]
) -> DataFrame:
    """Compute ROC and precision-recall points per model, using each distinct score as an inclusive threshold."""
    return _cumulative_class_counts(
        _unpivot_scores(df, is_positive, score_cols)
    ).selectExpr(
        "model_name",
        "0 - doubt AS threshold",
        "positives_upto AS true_positives",
        "negatives_upto AS false_positives",
        "positives_upto / (positives_upto + negatives_upto) AS precision_rate",
        "try_divide(positives_upto, positives_total) AS recall_rate",
        "try_divide(negatives_upto, negatives_total) AS false_positive_rate",
    )


def compute_auc_metrics(
    df: DataFrame,
    is_positive: Column,
    score_cols: Mapping[str, str],
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Compute each model's exact ``roc_auc`` (null unless both classes occur) and ``average_precision``."""
    counts = _cumulative_class_counts(
        _unpivot_scores(df, is_positive, score_cols), ranges
    )
    return counts.groupBy("model_name").agg(
        expr(_ROC_AUC_SQL), expr(_AVERAGE_PRECISION_SQL)
    )


def evaluate_classifiers(
    df: DataFrame,
    is_positive: Column,
    score_cols: Mapping[str, str],
    key: str,
    top_pct: int = TOP_PERCENT,
) -> DataFrame:
    """Extend ``compute_auc_metrics`` with precision in the top ``top_pct`` percent and a ``chosen`` flag.

    The model with the highest average precision is chosen; ties go to the first one in ``score_cols``.
    """
    unpivoted = _unpivot_scores(df, is_positive, score_cols, key)
    precision_col = f"precision_at_{top_pct}"
    ranges = KeyRanges.sampled(unpivoted, ["doubt", key])
    cutoffs = find_cutoffs(
        unpivoted,
        ranges,
        [col("model_name") == name for name in score_cols],
        lambda totals: [percent_to_count(total, top_pct) for total in totals],
    )
    precision = unpivoted.groupBy("model_name").agg(
        avg(
            coalesce(
                *[when(cutoff.selected, expr("int(is_positive)")) for cutoff in cutoffs]
            )
        ).alias(precision_col)
    )
    auc_metrics = compute_auc_metrics(df, is_positive, score_cols, ranges.prefix(1))
    metrics = auc_metrics.unionByName(precision, allowMissingColumns=True)

    def build_metrics_struct(model: str) -> Column:
        is_model = col("model_name") == model
        aggs = {
            name: F.max(when(is_model, col(name)))
            for name in ("roc_auc", "average_precision", precision_col)
        }
        return record(model_name=lit(model), **aggs)

    models = metrics.agg(array(*map(build_metrics_struct, score_cols)).alias("models"))
    exploded = models.selectExpr("inline(models)", f"{_BEST_MODEL_SQL} AS winner")
    return exploded.withColumn("chosen", expr("model_name = winner")).drop("winner")


def estimate_auc_metrics(
    df: DataFrame,
    is_positive: Column,
    score_cols: Mapping[str, str],
    num_bins: int = ESTIMATE_BINS,
) -> DataFrame:
    """Approximate ``compute_auc_metrics`` from a histogram, without shuffling the input rows.

    The bin edges are quantiles of the positives' scores, and each edge value gets its own bin. Only the
    order within the bins between edges is lost, and each holds about ``1 / num_bins`` of the positives.
    """
    input_cols = list(score_cols.values())
    fractions = expr(
        f"array({', '.join(f'{step / num_bins}D' for step in range(num_bins + 1))})"
    )
    quantiles = df.filter(is_positive).agg(
        *[percentile_approx(name, fractions, 8 * num_bins) for name in input_cols]
    )
    splits = [
        sorted(
            {
                -math.inf,
                0.0,
                math.inf,
                *edges,
                *[math.nextafter(edge, math.inf) for edge in edges],
            }
        )
        for edges in (values or [] for values in quantiles.first())
    ]
    bin_columns = {model: f"_bin_{index}" for index, model in enumerate(score_cols)}
    binned = Bucketizer(
        splitsArray=splits, inputCols=input_cols, outputCols=list(bin_columns.values())
    ).transform(df)

    grouped = _unpivot_scores(binned, is_positive, bin_columns).groupBy(
        "model_name", "doubt"
    )
    window = Window.partitionBy("model_name").orderBy("doubt")
    frames = {
        "upto": window,
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    cumulative_counts = grouped.agg(
        *[count.alias(name) for name, count in _class_counts().items()]
    ).withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(frame)
            for name in _class_counts()
            for suffix, frame in frames.items()
        }
    )
    return cumulative_counts.groupBy("model_name").agg(
        F.sum("positives").alias("positive_count"),
        F.sum("negatives").alias("negative_count"),
        expr(_ROC_AUC_SQL),
        expr(_AVERAGE_PRECISION_SQL),
    )


def compute_calibration(
    df: DataFrame, is_positive: Column, score_cols: Mapping[str, str], bands: int = 10
) -> DataFrame:
    """Compute the mean score, observed rate and Brier score per model and equal-width probability band."""
    band = expr(
        f"int(greatest(1, least({bands}, floor(-doubt * {bands}) + 1))) AS band"
    )
    return (
        _unpivot_scores(df, is_positive, score_cols)
        .groupBy("model_name", band)
        .agg(
            expr("count(*) AS user_count"),
            expr("avg(-doubt) AS mean_score"),
            expr("avg(int(is_positive)) AS observed_rate"),
            expr("avg(pow(int(is_positive) + doubt, 2)) AS brier_score"),
        )
    )


def _unpivot_scores(
    df: DataFrame, is_positive: Column, score_cols: Mapping[str, str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and model. ``doubt`` is the negated score, so high scores sort first."""
    score_structs = [
        record(model_name=lit(model), doubt=negative(name))
        for model, name in score_cols.items()
    ]
    return df.select(
        *id_cols, is_positive.alias("is_positive"), inline(array(*score_structs))
    )


def _class_counts() -> dict[str, Column]:
    return {
        "positives": count_if("is_positive"),
        "negatives": expr("count_if(NOT is_positive)"),
    }


def _cumulative_class_counts(
    unpivoted: DataFrame, ranges: KeyRanges | None = None
) -> DataFrame:
    return running_totals(unpivoted, ["model_name"], ["doubt"], _class_counts(), ranges)
