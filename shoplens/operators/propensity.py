"""How likely each user is to buy on the next day.

A logistic regression on a user's recent actions, fitted on all users of one
day and applied to the next.  The backtest hides the last full day, so its
scores can be compared with what users then bought.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import BEHAVIORS, wall_clock
from shoplens.schema import DEFAULT_PERIOD, Period

# Actions are counted over all days and over this many last days.
RECENT_DAYS = (1, 3)
REGULARIZATION = 0.001


def user_features(log: DataFrame, day: date) -> DataFrame:
    """Per user, what the log tells before ``day``: ``features``, and ``idle``, the hours since the last action."""
    age = F.date_diff(F.lit(day), F.col("event_date"))
    idle = F.timestamp_diff("SECOND", F.max("event_ts"), wall_clock(f"{day} 00:00:00")) / 3600
    counts = {f"{b}_ever": F.count_if(F.col("behavior") == b) for b in BEHAVIORS}
    counts |= {f"{b}_{n}": F.count_if((F.col("behavior") == b) & (age <= n)) for b in BEHAVIORS for n in RECENT_DAYS}
    counts |= {f"day_{n}": F.count_if(age == n) for n in range(1, 8)}
    users = log.groupBy("customer_id").agg(idle.alias("idle"), *[F.log1p(c).alias(name) for name, c in counts.items()])
    users = users.withColumn("fresh", F.exp(-F.greatest("idle", F.lit(0.0)) / 24))
    return VectorAssembler(inputCols=["fresh", *counts], outputCol="features").transform(users).select("customer_id", "idle", "features")


def with_purchase(users: DataFrame, log: DataFrame, day: date) -> DataFrame:
    """``users`` with ``label``, 1 for those who bought on ``day``."""
    buyers = log.where((F.col("behavior") == "buy") & (F.col("event_date") == F.lit(day))).select("customer_id").distinct()
    marked = users.join(buyers.withColumn("label", F.lit(1.0)), "customer_id", "left")
    return marked.fillna(0.0, ["label"])


def _scored(users: DataFrame, examples: DataFrame) -> DataFrame:
    """``users`` with a ``score`` learnt from ``examples``; one score for all where these show no difference."""
    if examples.select("label").distinct().count() < 2:
        return users.withColumn("score", F.lit(0.0))
    model = LogisticRegression(regParam=REGULARIZATION).fit(examples)
    return model.transform(users).withColumn("score", vector_to_array("probability")[1])


def next_day_scores(log: DataFrame, period: Period = DEFAULT_PERIOD) -> tuple[DataFrame, DataFrame]:
    """Scores of the runs ``backtest`` and ``current``, and the backtest's accuracy.

    The accuracy is the chance that a buyer scores above another user, beside the
    same chance when users are ranked by their last action; both are NULL
    unless there are buyers and others.
    """
    spark = log.sparkSession
    after = date.fromisoformat(period.end[:10])
    last, before_last = after - timedelta(days=1), after - timedelta(days=2)

    def known(day: date) -> DataFrame:
        return user_features(log.where(F.col("event_date") < F.lit(day)), day)

    recent = with_purchase(known(last), log, last).checkpoint()
    backtest = _scored(recent, with_purchase(known(before_last), log, before_last).checkpoint()).checkpoint()
    current = _scored(user_features(log, after), recent)
    accuracy = [None, None]
    if backtest.select("label").distinct().count() == 2:
        ranked = backtest.withColumn("latest", -F.col("idle"))
        # Exact ranks, not binned ones.
        accuracy = [
            BinaryClassificationEvaluator(rawPredictionCol=name, numBins=0).evaluate(ranked) for name in ("score", "latest")
        ]
    scores = [users.select(F.lit(run).alias("run"), "customer_id", "score") for run, users in (("backtest", backtest), ("current", current))]
    report = spark.range(1).select(
        F.lit("backtest").alias("run"), F.lit(accuracy[0]).cast("double").alias("accuracy"),
        F.lit(accuracy[1]).cast("double").alias("accuracy_of_last_action"),
    )
    return scores[0].unionByName(scores[1]), report
