"""Learned scores with Spark ML: automated-traffic devices and next-day return.

Features are per-device or per-visitor-day aggregates computed with native
aggregations; the models are Spark ML random forests, trained and scored
as distributed jobs.  Training sets are the labelled devices (a small
fraction of all devices) or the visitor-days of the training period.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.traffic import event_hour

# Agent text typical of scripts, crawlers and monitors (case-insensitive).
AUTOMATED_AGENT_PATTERN = r"(?i)(bot|spider|crawl|probe|uptime|monitor|curl|wget|python|java/|go-http|headless|scrapy)"

DEVICE_FEATURES = [
    "log_hits",
    "active_days",
    "hits_per_day",
    "targets",
    "target_share",
    "referers",
    "no_referer_share",
    "anonymous_share",
    "accounts",
    "error_share",
    "hours",
    "no_browser_share",
    "agents",
    "agent_length",
    "automated_agent",
]

RETURN_FEATURES = [
    "hits",
    "targets",
    "apps",
    "prior_days",
    "days_since_first",
    "days_since_previous",
    "active_previous_day",
    "active_last_7",
    "hits_so_far",
    "anonymous",
    "active_share",
    "hits_last_7",
    "next_weekday",
]

CV_FOLDS = 5
SEED = 7


def _forest(label: str, features: list[str], trees: int = 60, depth: int = 6) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        labelCol=label, featuresCol="features", numTrees=trees, maxDepth=depth, seed=SEED, probabilityCol="probability"
    )
    return Pipeline(stages=[assembler, forest])


def _logistic(label: str, features: list[str]) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    logistic = LogisticRegression(labelCol=label, featuresCol="features", regParam=0.01, maxIter=100)
    return Pipeline(stages=[assembler, scaler, logistic])


def _positive_probability() -> F.Column:
    return vector_to_array("probability")[1]


def device_features(kept: DataFrame) -> DataFrame:
    """One row of behaviour features per device (``mid``) over kept raw lines."""
    from loglens.functions.text import request_target, strict_int
    from loglens.functions.useragent import browser_struct

    rows = kept.select(
        "mid",
        "user_id",
        "log_date",
        "http_referer",
        "user_agent",
        request_target("request").alias("target"),
        F.coalesce(strict_int("status", "int"), F.lit(-1)).alias("status"),
        F.coalesce(strict_int("time", "bigint"), F.lit(-1).cast("bigint")).alias("timestamp_ms"),
    )
    # Agents are parsed once for each device that has them, not once per line,
    # and only the values that must be told apart are repeated for counting.
    hour = F.when(F.col("timestamp_ms") >= 0, event_hour())
    line_shares = {
        "no_referer_share": F.col("http_referer").isin("", "-"),
        "anonymous_share": F.col("user_id") == "0",
        "error_share": F.col("status") != 200,
    }
    by_agent = rows.withColumn("hour", hour).groupBy("mid", "user_agent").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_or(F.expr("shiftleft(1, hour)")).alias("hours"),
        *(F.count_if(share).alias(name) for name, share in line_shares.items()),
        *(F.count(share).alias(f"{name}_of") for name, share in line_shares.items()),
    )
    no_browser = browser_struct("user_agent").getField("browser_type").isNull()
    known_agent = F.when(F.col("user_agent").isNotNull(), F.col("n"))
    per = by_agent.groupBy("mid").agg(
        F.sum("n").alias("hits"),
        *(F.try_divide(F.sum(name), F.sum(f"{name}_of")).alias(name) for name in line_shares),
        F.coalesce(F.bit_count(F.bit_or("hours")), F.lit(0)).alias("hours"),
        (F.sum(F.when(no_browser, F.col("n")).otherwise(0)) / F.sum("n")).alias("no_browser_share"),
        F.count("user_agent").alias("agents"),
        F.try_divide(F.sum(F.length("user_agent") * F.col("n")), F.sum(known_agent)).alias("agent_length"),
        F.max(F.col("user_agent").rlike(AUTOMATED_AGENT_PATTERN).cast("double")).alias("automated_agent"),
    )
    distinct = rows.groupBy("mid").agg(
        F.count_distinct("log_date").alias("active_days"),
        F.count_distinct("http_referer").alias("referers"),
        F.count_distinct(F.when(F.col("user_id") != "0", F.col("user_id"))).alias("accounts"),
    )
    by_target = rows.groupBy("mid", "target").agg(F.count(F.lit(1)).alias("n")).groupBy("mid").agg(
        F.count("target").alias("targets"), F.max("n").alias("top_target_hits")
    )
    feats = per.join(distinct, "mid").join(by_target, "mid")
    return feats.select(
        "mid",
        F.log1p("hits").alias("log_hits"),
        F.col("active_days").cast("double"),
        (F.col("hits") / F.col("active_days")).alias("hits_per_day"),
        F.col("targets").cast("double"),
        (F.col("top_target_hits") / F.col("hits")).alias("target_share"),
        F.col("referers").cast("double"),
        "no_referer_share",
        "anonymous_share",
        F.col("accounts").cast("double"),
        "error_share",
        F.col("hours").cast("double"),
        "no_browser_share",
        F.col("agents").cast("double"),
        "agent_length",
        "automated_agent",
    )


def held_out_scores(labeled: DataFrame, label: str, features: list[str], folds: int = CV_FOLDS) -> DataFrame:
    """``(label, score)`` of every labelled row, scored by a model that was fitted without its fold.

    Folds are assigned by a hash of the row key, so they do not depend on
    partitioning or order.
    """
    with_fold = labeled.withColumn("_fold", F.pmod(F.xxhash64("mid"), F.lit(folds)))
    held_out = None
    for k in range(folds):
        model = _forest(label, features).fit(with_fold.filter(F.col("_fold") != k))
        scored = model.transform(with_fold.filter(F.col("_fold") == k)).select(
            F.col(label).cast("double").alias("label"), _positive_probability().alias("score")
        )
        held_out = scored if held_out is None else held_out.unionByName(scored)
    return held_out


def cross_validated_auc(labeled: DataFrame, label: str, features: list[str], folds: int = CV_FOLDS) -> float:
    """Area under the ROC curve of held-out scores over ``folds`` folds."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score", metricName="areaUnderROC")
    return float(evaluator.evaluate(held_out_scores(labeled, label, features, folds)))


def train_bot_classifier(kept: DataFrame, labels: DataFrame, model_path: str | None = None) -> tuple[DataFrame, float]:
    """Train on reviewed devices, score every device; returns ``(scores, cross-validated AUC)``.

    ``scores`` is ``(mid, bot_score, is_bot_predicted)``.  With ``model_path``
    the fitted pipeline and the AUC are saved there.
    """
    feats = device_features(kept).checkpoint()
    labeled = feats.join(labels.select("mid", F.col("is_bot").cast("int").alias("is_bot")), "mid")
    auc = cross_validated_auc(labeled, "is_bot", DEVICE_FEATURES)
    model = _forest("is_bot", DEVICE_FEATURES).fit(labeled)
    if model_path is not None:
        model.write().overwrite().save(os.path.join(model_path, "model"))
        _save_metrics(feats, model_path, {"cross_validated_auc": auc})
    scored = model.transform(feats).select("mid", _positive_probability().alias("bot_score"))
    return scored.withColumn("is_bot_predicted", (F.col("bot_score") >= 0.5).cast("int")), auc


def visitor_day_examples(kept: DataFrame) -> DataFrame:
    """One example per visitor and active day, with features from days up to it and the label.

    ``label`` is 1 when the visitor is active the next calendar day.  The
    window per visitor runs over its distinct active days only.
    """
    from loglens.functions.text import request_target

    daily = kept.groupBy("mid", "user_id", "log_date").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct(request_target("request")).alias("targets"),
        F.count_distinct("app_id").alias("apps"),
    )
    day_no = F.datediff("log_date", F.lit(dt.date(1970, 1, 1)))
    v = Window.partitionBy("mid", "user_id").orderBy("log_date")
    v_range = Window.partitionBy("mid", "user_id").orderBy(day_no).rangeBetween(-6, 0)
    ex = daily.select(
        "mid",
        "user_id",
        "log_date",
        F.col("hits").cast("double").alias("hits"),
        F.col("targets").cast("double").alias("targets"),
        F.col("apps").cast("double").alias("apps"),
        (F.row_number().over(v) - 1).cast("double").alias("prior_days"),
        F.datediff("log_date", F.min("log_date").over(v)).cast("double").alias("days_since_first"),
        F.coalesce(F.datediff("log_date", F.lag("log_date").over(v)), F.lit(99)).cast("double").alias("days_since_previous"),
        (F.lag("log_date").over(v) == F.date_sub("log_date", 1)).cast("double").alias("active_previous_day"),
        F.count(F.lit(1)).over(v_range).cast("double").alias("active_last_7"),
        F.sum("hits").over(v).cast("double").alias("hits_so_far"),
        (F.col("user_id") == "0").cast("double").alias("anonymous"),
        F.sum("hits").over(v_range).cast("double").alias("hits_last_7"),
        F.dayofweek(F.date_add("log_date", 1)).cast("double").alias("next_weekday"),
        (F.lead("log_date").over(v) == F.date_add("log_date", 1)).cast("int").alias("label"),
    )
    ex = ex.withColumn("active_share", (F.col("prior_days") + 1) / (F.col("days_since_first") + 1))
    return ex.fillna({"active_previous_day": 0.0, "label": 0})


def train_return_model(
    kept: DataFrame,
    train_until: dt.date,
    score_from: dt.date,
    score_until: dt.date,
    model_path: str | None = None,
) -> tuple[DataFrame, float]:
    """Train on examples up to ``train_until`` and score ``score_from``..``score_until``.

    Returns ``(scores, AUC on the scored days)``; scores are
    ``(mid, user_id, log_date, return_score)``.
    """
    examples = visitor_day_examples(kept).checkpoint()
    train = examples.filter(F.col("log_date") <= F.lit(train_until))
    model = _logistic("label", RETURN_FEATURES).fit(train)
    to_score = examples.filter(F.col("log_date").between(F.lit(score_from), F.lit(score_until)))
    scored = model.transform(to_score).select(
        "mid", "user_id", "log_date", "label", _positive_probability().alias("return_score")
    )
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="return_score", metricName="areaUnderROC")
    auc = float(evaluator.evaluate(scored.withColumn("label", F.col("label").cast("double"))))
    if model_path is not None:
        model.write().overwrite().save(os.path.join(model_path, "model"))
        _save_metrics(examples, model_path, {"scored_days_auc": auc})
    return scored.drop("label"), auc


def _save_metrics(df: DataFrame, model_path: str, metrics: dict) -> None:
    """Store the model's quality figures as a one-line JSON file beside it."""
    spark = df.sparkSession
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(model_path, "metrics")
    )
