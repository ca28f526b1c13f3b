"""Recommend keywords based on subscriptions within an organization's industry.

Industries aren't in the source data. They are inferred by label propagation on the organization-keyword graph, so the
cost scales with the number of subscriptions rather than with pairs of organizations or keywords.
"""

from datetime import date
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.defaults import LAST_CLOSED_DAY
from meterhouse.functions.dates import timestamp_literal
from meterhouse.functions.scalars import all_not_null, or_zero
from meterhouse.operators import resources
from meterhouse.operators.relational import (
    join_totals,
    join_lookup,
    repartition_by_row_count,
    union_by_name,
)
from meterhouse.operators.running import add_running_totals, get_top_n_per_key
from meterhouse.sources.tables import Source, Tables
from meterhouse.storage import materialize_with_metric, release

ORG_KEYWORD_KEY = ["organization_id", "keyword_id"]
OVERALL_RANKING = "all"
"""Key of the keyword ranking across all organizations. Industry rankings are keyed by industry label."""
RANKS_PER_PAGE = 500
"""Page size for candidate ranks. Paging spreads a very large organization across tasks to avoid skew."""
POPULARITY_WEIGHT = 10
"""Score bonus, in same-industry subscribers, for a keyword that every organization subscribes to."""


def keyword_recommendations(
    spark: SparkSession,
    source: Source,
    known_before: date = LAST_CLOSED_DAY.replace(day=1),
    count: int = 10,
    min_keywords: int = 3,
) -> DataFrame:
    """Return the top-scoring new keywords for each organization, using subscriptions enabled before ``known_before``.

    A keyword's score is its subscriber count in the organization's industry, plus a small overall popularity bonus.
    """
    subscriptions_df = Tables(spark, source).keyword_subscriptions.where(
        resources.is_enabled_subscription()
        & all_not_null(*ORG_KEYWORD_KEY)
        & (F.col("updated_date") < timestamp_literal(known_before))
    )
    pairs_df = subscriptions_df.select(*ORG_KEYWORD_KEY).distinct()
    subscriber_counts_df = pairs_df.groupBy("keyword_id").agg(
        F.count("*").alias("holders")
    )
    org_keywords_df, subscription_count = materialize_with_metric(
        join_totals(pairs_df, subscriber_counts_df, "keyword_id"), F.count("*")
    )
    keyword_counts_df = org_keywords_df.groupBy("organization_id").agg(
        F.count("*").alias("keywords")
    )
    orgs_df, org_count = materialize_with_metric(
        keyword_counts_df.join(
            infer_industries(org_keywords_df), "organization_id", "left"
        ),
        F.count("*"),
    )
    rank_order = [F.desc("score"), "keyword_id"]
    rankings_df = add_running_totals(
        _scores(org_keywords_df, orgs_df, org_count),
        ["chart"],
        rank_order,
        place=F.lit(1),
    )
    max_candidates = 2 * (subscription_count + count * org_count)
    ranks_df = _candidate_ranks(
        orgs_df.where(F.col("keywords") >= min_keywords), count, max_candidates
    )
    # Rankings and subscriptions compress so well that Spark would otherwise assign millions of rows to each task.
    scored_df = repartition_by_row_count(
        ranks_df.join(rankings_df.hint("merge"), ["chart", "place"]),
        max_candidates,
        *ORG_KEYWORD_KEY,
    )
    candidates_df = scored_df.groupBy(*ORG_KEYWORD_KEY).agg(
        F.max("score").alias("score")
    )
    unsubscribed_df = candidates_df.join(
        org_keywords_df.hint("merge"), ORG_KEYWORD_KEY, "left"
    ).where(F.isnull("holders"))
    top_n_df = get_top_n_per_key(
        unsubscribed_df, ["organization_id"], rank_order, count, "recommendation_rank"
    )
    return top_n_df.select(
        "organization_id", "recommendation_rank", "keyword_id", "score"
    )


def infer_industries(org_keywords_df: DataFrame) -> DataFrame:
    """Assign an industry label (``trade``) to each organization that shares a keyword. Labels are organization ids.

    In each iteration, a keyword takes the majority label of its subscribers, then an organization takes that of its
    keywords. Popular keywords are less informative and are down-weighted. Iteration stops when no organization changes
    label, or when the number of changes stops decreasing, which leaves only those oscillating between two labels.
    """
    shared_df = org_keywords_df.where(F.col("holders") > 1)
    # Integer weights sum to the same total in any order, which keeps ties, and therefore the result, deterministic.
    keyword_weight = F.ceil(1_000_000 / F.sqrt("holders"))
    labels_df = shared_df.select(
        "organization_id", F.col("organization_id").alias("trade")
    ).distinct()
    change_count = inf
    while True:
        keyword_labels_df = _weighted_majority_vote(
            join_totals(shared_df, labels_df, "organization_id"), "keyword_id", F.lit(1)
        )
        new_labels_df = _weighted_majority_vote(
            join_totals(shared_df, keyword_labels_df, "keyword_id"),
            "organization_id",
            keyword_weight,
        )
        comparison_df = join_lookup(
            new_labels_df,
            labels_df.selectExpr("organization_id", "trade AS before"),
            ["organization_id"],
        )
        prev_labels_df = labels_df
        prev_change_count = change_count
        labels_df, change_count = materialize_with_metric(
            comparison_df, F.count_if(F.col("trade") != F.col("before"))
        )
        release(prev_labels_df)
        if not 0 < change_count < prev_change_count:
            return labels_df.drop("before")


def _weighted_majority_vote(votes_df: DataFrame, key: str, weight: Column) -> DataFrame:
    totals_df = votes_df.groupBy(key, "trade").agg(F.sum(weight).alias("votes"))
    return totals_df.groupBy(key).agg(
        F.max_by("trade", F.struct("votes", F.xxhash64("trade"))).alias("trade")
    )


def _candidate_ranks(orgs_df: DataFrame, count: int, max_candidates: int) -> DataFrame:
    """Generate the ranks to look up for each organization in its industry ranking and the overall ranking.

    For an organization with n keywords, the top n + ``count`` ranks are enough to cover all its best new keywords.
    """
    max_rank = F.col("keywords") + count
    page_start = F.col("top")
    pages_df = orgs_df.withColumn(
        "chart",
        F.explode(F.array(F.col("trade").cast("string"), F.lit(OVERALL_RANKING))),
    )
    pages_df = pages_df.withColumn(
        "top", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_PAGE)))
    )
    ranks = F.explode(
        F.sequence(page_start, F.least(page_start + RANKS_PER_PAGE - 1, max_rank))
    )
    return repartition_by_row_count(
        pages_df, max_candidates, "organization_id", "top"
    ).withColumn("place", ranks)


def _scores(
    org_keywords_df: DataFrame, orgs_df: DataFrame, org_count: int
) -> DataFrame:
    """Compute each keyword's ``score`` in every ranking (``chart``) it appears in."""
    by_industry_df = (
        org_keywords_df.join(orgs_df.where(all_not_null("trade")), "organization_id")
        .groupBy(F.col("trade").cast("string").alias("chart"), "keyword_id", "holders")
        .agg(F.count("*").alias("peers"))
    )
    overall_df = org_keywords_df.select(
        F.lit(OVERALL_RANKING).alias("chart"), "keyword_id", "holders"
    ).distinct()
    score = or_zero("peers") + F.col("holders") * (
        POPULARITY_WEIGHT / max(org_count, 1)
    )
    return union_by_name([by_industry_df, overall_df]).select(
        "chart", "keyword_id", score.alias("score")
    )
