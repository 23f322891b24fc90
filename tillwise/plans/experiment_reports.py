"""Reports on the offer experiment: covariate balance, lift, samples and train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from tillwise.operators import experiment, profiling, sampling
from tillwise.operators.experiment import EXPOSURE_KEY
from tillwise.plans.inputs import read_exposures
from tillwise.sources.tables import read_table


def experiment_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each treatment and conversion code, to check class balance and detect invalid codes."""
    counts_df = profiling.value_counts(
        read_table(spark, data_dir, "exposures"), ["treatment", "conversion"]
    )
    return counts_df.withColumnRenamed("value", "code")


def experiment_arm_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rates of the treated and control arms, and their difference."""
    return experiment.compute_arm_lift(read_table(spark, data_dir, "exposures"))


def experiment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure covariate balance between the two arms, which random assignment should leave similar in every feature."""
    return experiment.compute_covariate_balance(read_exposures(spark, data_dir))


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate quartiles of every experiment feature in a single pass."""
    exposures_df = read_exposures(spark, data_dir)
    stats_df = profiling.approx_describe(
        exposures_df, experiment.get_feature_names(exposures_df)
    )
    return stats_df.drop("mean", "std").withColumnRenamed("measure", "feature_name")


def exposures_exact_sample(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Draw a reproducible, randomly ordered sample of exposures, sized to match the subscriber count."""
    sample_size = read_table(spark, data_dir, "subscribers").count()
    sample_df = sampling.sample_exact(
        read_table(spark, data_dir, "exposures"), EXPOSURE_KEY, sample_size, seed
    )
    return sample_df.select("draw_no", EXPOSURE_KEY, "treatment", "conversion")


def experiment_stratified_split(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Return an exact, reproducible 80/20 train/test split of the exposures, stratified by conversion."""
    exposures_df = read_table(spark, data_dir, "exposures").select(
        EXPOSURE_KEY, "conversion"
    )
    split = sampling.stratified_split(
        exposures_df, EXPOSURE_KEY, "conversion", experiment.OUTCOMES, seed=seed
    )
    return split.rows.withColumn(
        "stratum_test_size", get(lit(split.test_sizes), "conversion").cast("bigint")
    )
