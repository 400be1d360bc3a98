"""Customer feature jobs: raw features and preprocessing for clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from buyerscope.operators import customers
from buyerscope.operators.customers import CUSTOMER_KEY, RFMS, STATE_COL
from buyerscope.operators.joins import repartition_if_small
from buyerscope.operators.keys import seeded_split
from buyerscope.operators.preprocessing import (
    CategoryEncoder,
    FeatureScaler,
    build_model_matrix,
    get_scaled_names,
)
from buyerscope.plans.inputs import InputSource, read_features, read_history
from buyerscope.sources.storage import OutputFolder, materialize

__all__ = [
    "customer_features",
    "customer_rfms",
    "customer_order_timing",
    "customer_basket_features",
    "customer_review_features",
    "customer_payment_features",
    "scale_rfms",
    "scale_rfms_frozen",
    "encode_customer_state",
    "encode_customer_features",
    "split_customers",
]

Z_RFMS = get_scaled_names(RFMS)
STATE_CODE = "state_code"


def materialize_customer_features(
    spark: SparkSession, input_dir: InputSource, names: Sequence[str]
) -> DataFrame:
    """Materialize the named features in a temporary table, for jobs that scan them repeatedly."""
    return materialize(read_features(spark, input_dir, names))


def read_scaled_customers(
    spark: SparkSession,
    input_dir: InputSource,
    features: Sequence[str] = tuple(RFMS),
    also: Sequence[str] = (),
) -> DataFrame:
    """Return all customers with raw and standardised ``features``, plus ``also`` unscaled."""
    customers_df = materialize_customer_features(spark, input_dir, [*features, *also])
    return FeatureScaler.fit(customers_df, features).transform(customers_df)


def materialize_scaled_customers(
    spark: SparkSession, input_dir: InputSource, also: Sequence[str] = ()
) -> DataFrame:
    """Return scaled customers, materialized and partitioned across all cores for CPU-heavy jobs."""
    features_df = read_features(spark, input_dir, [*RFMS, *also])
    customers_df = materialize(repartition_if_small(features_df))
    return FeatureScaler.fit(customers_df, RFMS).transform(customers_df)


def with_state_code(customers_df: DataFrame) -> DataFrame:
    """Impute missing states and add an ordinal state code column."""
    return CategoryEncoder.fit(customers_df, [STATE_COL]).ordinal(
        customers_df, CUSTOMER_KEY, STATE_COL, STATE_CODE
    )


def customer_features(
    spark: SparkSession, input_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Compute the twenty model features per customer and write them to ``customer_features``."""
    features_df = read_features(spark, input_dir, customers.MODEL_FEATURES)
    return OutputFolder(spark, output_dir).write("customer_features", features_df)


def customer_rfms(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Compute the four RFMS segmentation features: order count, recency, spend and satisfaction."""
    return read_features(spark, input_dir, RFMS)


def customer_order_timing(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Return each customer's purchase timestamps and the mean number of days between orders."""
    return read_features(spark, input_dir, customers.TIMING_FEATURES)


def customer_basket_features(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Compute each customer's item count, per-order averages and preferred product category."""
    return read_features(spark, input_dir, customers.BASKET_FEATURES)


def customer_review_features(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Compute each customer's review rates, mean review score and mean time to review."""
    return read_features(spark, input_dir, customers.REVIEW_FEATURES)


def customer_payment_features(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Compute each customer's preferred payment type and total and mean spend."""
    return read_features(spark, input_dir, customers.PAYMENT_FEATURES)


def scale_rfms(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Impute and standardise the RFMS features so that they contribute equally to distances."""
    return read_scaled_customers(spark, input_dir).select(CUSTOMER_KEY, *Z_RFMS)


def scale_rfms_frozen(
    spark: SparkSession, input_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Fit a scaler at the history midpoint, save it as ``frozen_scaling`` and scale current RFMS."""
    history = read_history(spark, input_dir)
    scaler = FeatureScaler.fit(history.totals("middle"), RFMS)
    scaler_df = OutputFolder(spark, output_dir).write(
        "frozen_scaling", scaler.to_frame(spark)
    )
    return (
        FeatureScaler.from_frame(scaler_df)
        .transform(history.totals())
        .select(CUSTOMER_KEY, *Z_RFMS)
    )


def encode_customer_state(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Return the standardised RFMS features plus the state as an unscaled ordinal code."""
    customers_df = with_state_code(
        read_scaled_customers(spark, input_dir, also=[STATE_COL])
    )
    return customers_df.select(CUSTOMER_KEY, *Z_RFMS, STATE_COL, STATE_CODE)


def encode_customer_features(spark: SparkSession, input_dir: InputSource) -> DataFrame:
    """Encode all twenty features as a sparse matrix: standardised numeric, then one-hot columns."""
    customers_df = materialize_customer_features(
        spark, input_dir, customers.MODEL_FEATURES
    )
    scaler = FeatureScaler.fit(customers_df, customers.NUMERIC_FEATURES)
    encoder = CategoryEncoder.fit(customers_df, customers.CATEGORICAL_FEATURES)
    return build_model_matrix(customers_df, CUSTOMER_KEY, scaler, encoder)


def split_customers(
    spark: SparkSession, input_dir: InputSource, fraction: float = 0.5, seed: int = 0
) -> DataFrame:
    """Split customers into two reproducible random subsets, keeping raw and scaled features."""
    return seeded_split(
        read_scaled_customers(spark, input_dir), CUSTOMER_KEY, fraction, seed
    )
