"""Logistic regression models for the risk that an organization exceeds its cap or has its account locked."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import LAST_CLOSED_DAY
from meterhouse.functions.dates import day_of, timestamp_literal
from meterhouse.functions.scalars import all_not_null, indicator
from meterhouse.models import features
from meterhouse.operators import resources, tenants
from meterhouse.plans import usage
from meterhouse.session import run_concurrently
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize

PREDICTION_HORIZON = timedelta(days=90)
HISTORICAL_CUTOFFS = 3
GROWTH_DAYS = (30, 90, 360)
FOLDS = 4


def fit_logistic_regression(
    training_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit an L2-regularized logistic regression and return the predicted probability as a column expression."""
    labeled_points = training_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        label.cast("double").alias("label"),
    ).persist()
    try:
        total_count, positive_count = labeled_points.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if positive_count in (0, total_count):
            # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
            return F.lit((positive_count + 1) / (total_count + 2))
        model = GeneralizedLinearRegression(
            family="binomial", regParam=0.05, tol=1e-3
        ).fit(labeled_points)
    finally:
        labeled_points.unpersist()
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def cap_overage_risk(
    spark: SparkSession,
    source: Source,
    cut: date = LAST_CLOSED_DAY - PREDICTION_HORIZON,
) -> DataFrame:
    """Predict the risk that each organization within its product cap on the cutoff date exceeds it 90 days later.

    The model is trained on earlier cutoffs whose labels were all known by ``cut``.
    ``went_over`` is the observed outcome and does not leak into the prediction.
    """
    cutoffs = [
        cut - step * PREDICTION_HORIZON for step in range(HISTORICAL_CUTOFFS + 1)
    ]
    examples = materialize(_overage_examples(Tables(spark, source), cutoffs))
    feature_cols = [
        "fill",
        "headroom",
        "scale",
        "age",
        *(f"growth_{days}" for days in GROWTH_DAYS),
    ]
    risk = fit_logistic_regression(
        examples.where(F.col("cut") < cut), feature_cols, F.col("went_over")
    )
    return examples.where(F.col("cut") == cut).select(
        "organization_id",
        "asin_cap",
        "tracked_products",
        "went_over",
        risk.alias("risk"),
    )


def _overage_examples(tables: Tables, cutoffs: Sequence[date]) -> DataFrame:
    """Build one example per cutoff and organization that existed and was within a positive cap on that date."""
    offsets = [
        PREDICTION_HORIZON,
        timedelta(0),
        *(timedelta(days=-days) for days in GROWTH_DAYS),
    ]
    count_cols = {
        day: f"on_{day:%Y%m%d}"
        for day in sorted({cut + offset for cut in cutoffs for offset in offsets})
    }

    def is_tracked(day: date) -> Column:
        return (F.col("created_at") <= timestamp_literal(day)) & ~indicator(
            F.col("inactive_at") <= timestamp_literal(day)
        )

    product_counts = (
        usage.versions(tables)
        .where(all_not_null("product_id"))
        .groupBy("organization_id", "product_id")
        .agg(
            *(
                F.bool_or(is_tracked(day)).alias(name)
                for day, name in count_cols.items()
            )
        )
        .groupBy("organization_id")
        .agg(*(F.count_if(name).alias(name) for name in count_cols.values()))
    )
    cap = F.col("asin_cap").cast("double")

    def build_example(cut: date) -> Column:
        tracked = F.col(count_cols[cut])
        headroom = F.greatest(cap - tracked, F.lit(0)) + 1
        growth = {
            days: (tracked - F.col(count_cols[cut - timedelta(days=days)])) / headroom
            for days in GROWTH_DAYS
        }
        return F.struct(
            F.lit(cut).alias("cut"),
            (
                (F.col("created_date") <= timestamp_literal(cut)) & (tracked <= cap)
            ).alias("within_cap"),
            tracked.alias("tracked_products"),
            (F.col(count_cols[cut + PREDICTION_HORIZON]) > cap).alias("went_over"),
            (tracked / cap).alias("fill"),
            F.log(headroom).alias("headroom"),
            F.log1p(tracked).alias("scale"),
            F.log1p(F.datediff(F.lit(cut), day_of("created_date"))).alias("age"),
            *(F.asinh(ratio).alias(f"growth_{days}") for days, ratio in growth.items()),
        )

    capped_orgs = tenants.build_roster(tables.organizations).where(
        F.col("asin_cap") > 0
    )
    return (
        capped_orgs.join(product_counts, "organization_id", "left")
        .fillna(0, list(count_cols.values()))
        .select(
            "organization_id",
            "asin_cap",
            F.inline(F.array(*map(build_example, cutoffs))),
        )
        .where("within_cap")
    )


def account_lock_risk(
    spark: SparkSession, source: Source, day: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Score how closely each organization's resource counts and recent activity resemble those of locked accounts.

    Scores are out-of-fold predictions: each fold is scored by a model trained on the others. Folds are assigned by
    hashing the counts, so a score depends on neither the organization's ID nor its own label.
    """
    conditions = _activity_conditions(day)
    feature_cols = features.count_names(conditions)
    profiles = materialize(
        features.resource_profile(Tables(spark, source), conditions).select(
            "organization_id",
            "locked",
            F.pmod(F.xxhash64(*feature_cols), F.lit(FOLDS)).cast("int").alias("fold"),
            *(F.log1p(name).alias(name) for name in feature_cols),
        )
    )
    labeled = profiles.where(F.col("locked").isin(0, 1))
    train_sets = [labeled.where(F.col("fold") != fold) for fold in range(FOLDS)]
    scores = run_concurrently(
        spark,
        lambda df: fit_logistic_regression(df, feature_cols, F.col("locked")),
        train_sets,
    )
    return profiles.select(
        "organization_id", "locked", F.get(F.array(*scores), "fold").alias("lock_score")
    )


def _activity_conditions(day: date) -> features.Conditions:
    """Build the conditions for counting all resources, active ones and those updated in the last 30 and 90 days."""

    def build_recency_conditions(name: str, ts_col: str) -> dict[str, Column]:
        return {
            f"{name}_in_{days}_days": F.col(ts_col)
            >= timestamp_literal(day - timedelta(days=days))
            for days in (30, 90)
        }

    activity = {
        "segments": {
            "enabled_segments": F.col("enabled") == 1,
            "demo_segments": F.col("is_demo") == 1,
        },
        "account_integrations": {
            "active_integrations": F.col("active_int") == 1,
            **build_recency_conditions("integrations", "updated_at"),
        },
        "keyword_subscriptions": {
            "enabled_keywords": resources.is_enabled_subscription(),
            **build_recency_conditions("keywords", "updated_date"),
        },
        "org_resources": {
            "enabled_automations": resources.is_enabled_automation(),
            **build_recency_conditions("resources", "updated_at"),
        },
    }
    return {
        table: {**conditions, **activity[table]}
        for table, conditions in features.resource_conditions().items()
    }
