"""Propensity models: the probability that a user churns or upgrades in the next four weeks.

Both models are logistic regressions on the user's activity in the preceding weeks. They are trained on
historical snapshots whose four-week label windows end by the cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import DAY_MS, floor_div
from playmart.plans.events import filter_signed_in_events
from playmart.session import materialize

PERIOD_DAYS = 28

# Training snapshot offsets, in days relative to the cutoff. None may be later than -PERIOD_DAYS.
# Features look back two periods from each snapshot, so by default the models use the last 112 days.
TRAINING_OFFSET_DAYS = (-28, -42, -56)

_FEATURE_PAGES = ("Upgrade", "Downgrade", "Error", "Help", "Settings")


def churn_scores(
    events: DataFrame,
    cutoff_ms: int,
    training_offsets: Sequence[int] = TRAINING_OFFSET_DAYS,
) -> DataFrame:
    """Return the `churned` label and churn probability for each user active in the period before the cutoff."""
    return _train_and_score(
        _build_feature_snapshots(events, cutoff_ms, training_offsets),
        F.col("later_events") == 0,
        "churned",
    )


def upgrade_scores(
    events: DataFrame,
    cutoff_ms: int,
    training_offsets: Sequence[int] = TRAINING_OFFSET_DAYS,
) -> DataFrame:
    """Return the `upgraded` label and upgrade probability for each free-only user in the period before the cutoff."""
    free_users = _build_feature_snapshots(events, cutoff_ms, training_offsets).filter(
        "free > 0 AND paid = 0"
    )
    return _train_and_score(free_users, F.col("later_paid") > 0, "upgraded")


def _build_feature_snapshots(
    events: DataFrame, cutoff_ms: int, training_offsets: Sequence[int]
) -> DataFrame:
    """Build `features` and next-period counts per snapshot offset (`moment`) and user active in the prior period."""
    if max(training_offsets) > -PERIOD_DAYS:
        raise ValueError(
            f"a moment to learn from lies at least {PERIOD_DAYS} days before the cutoff"
        )
    first_day = min(training_offsets) - 2 * PERIOD_DAYS
    in_time_range = F.col("ts").between(
        cutoff_ms + first_day * DAY_MS, cutoff_ms + PERIOD_DAYS * DAY_MS - 1
    )
    daily_activity = (
        filter_signed_in_events(events.filter(in_time_range))
        .groupBy("user_id", floor_div(F.col("ts") - cutoff_ms, DAY_MS).alias("day"))
        .agg(
            F.count("*").alias("events"),
            *(
                F.count_if(F.col("level") == level).alias(level)
                for level in ("free", "paid")
            ),
            *(F.count_if(F.col("page") == page).alias(page) for page in _FEATURE_PAGES),
        )
    )
    relative_day = F.col("day") - F.col("moment")
    in_prior_period = relative_day.between(-PERIOD_DAYS, -1)
    in_label_period = relative_day.between(0, PERIOD_DAYS - 1)

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    count_features = [
        sum_if("events", in_prior_period),
        sum_if("events", relative_day.between(-7, -1)),
        F.count_if(in_prior_period),
        F.count_if(relative_day.between(-2 * PERIOD_DAYS, -PERIOD_DAYS - 1)),
        *(sum_if(page, in_prior_period) for page in _FEATURE_PAGES),
    ]
    last_active_day = F.max(F.when(in_prior_period, relative_day))
    paid_share = F.try_divide(
        sum_if("paid", in_prior_period), sum_if("events", in_prior_period)
    )
    return (
        daily_activity.withColumn("moment", F.explode(F.lit([0, *training_offsets])))
        .groupBy("user_id", "moment")
        .agg(
            F.array(*map(F.log1p, count_features), last_active_day, paid_share).alias(
                "features"
            ),
            *(
                sum_if(name, in_prior_period).alias(name)
                for name in ("events", "free", "paid")
            ),
            *(
                sum_if(name, in_label_period).alias(f"later_{name}")
                for name in ("events", "paid")
            ),
        )
        .filter("events > 0")
    )


def _train_and_score(snapshots: DataFrame, label: Column, label_name: str) -> DataFrame:
    examples = materialize(
        snapshots.select("user_id", "moment", "features", label.alias(label_name))
    )
    examples = examples.withColumn("features", array_to_vector(F.col("features")))
    examples = examples.withColumn("label", F.col(label_name).cast("double"))
    training_df = examples.filter("moment < 0")
    scoring_df = examples.filter("moment = 0")

    num_examples, num_positives = training_df.agg(
        F.count("*"), F.count_if(label_name)
    ).first()
    if num_positives in (0, num_examples):
        # The training set is empty or has a single class, so fall back to the Laplace-smoothed base rate.
        return scoring_df.select(
            "user_id",
            label_name,
            F.lit((num_positives + 1) / (num_examples + 2)).alias("score"),
        )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df)
    return model.transform(scoring_df).select(
        "user_id", label_name, vector_to_array(F.col("probability"))[1].alias("score")
    )
