"""Write-off risk score for new drawdowns, learned from past ones.

The drawdowns are split in time: those opened before ``split_date`` train the
model, later ones are scored.  Nothing that happened on or after the split is
known to the model: a training drawdown counts as written off only if its
write-off is dated before the split.  Each drawdown is described by

* its company's write-off rate, by folded company code;
* the log of its amount;
* its borrower's drawdowns, write-offs and write-off rate.

All of these look only at drawdowns opened and write-offs dated before both the
split and the day on which the drawdown itself was opened.  Rates are smoothed
towards the overall rate of that time (``prior_weight`` pseudo-drawdowns).

Histories are running totals over the days of a company or borrower.  Rows are
first added up per key and day, so one that holds a third of all drawdowns has
no more rows than there are days.  The model is Spark ML's logistic regression,
trained on the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartera.functions.dates import parse_dmy
from cartera.functions.predicates import written_off_by_amount
from cartera.functions.text import fold
from cartera.sources.workspace import run_dir

LOAN_COLUMNS = ["group_code", "person_id", "opened_date", "amount", "writeoff_amount"]
FEATURES = ["company_rate", "log_amount", "prior_loans", "prior_writeoffs", "prior_rate"]


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows``, worked out once and kept by columns in the shared folder, so that each later pass reads only what it needs."""
    path = f"{run_dir(rows.sparkSession, purpose)}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _labelled(loans: DataFrame) -> DataFrame:
    return loans.select(
        fold("group_code").alias("company_key"),
        "person_id",
        "group_code",
        "amount",
        "writeoff_amount",
        parse_dmy("opened_raw").alias("opened_date"),
        parse_dmy("writeoff_raw").alias("writeoff_date"),
        written_off_by_amount().cast("int").alias("written_off"),
    )


def default_split_date(loans: DataFrame, train_share: float = 0.8) -> dt.date | None:
    """The opening date below which ``train_share`` of the dated drawdowns lie; None if there are none."""
    return _split_date(_labelled(loans), train_share)


def _split_date(labelled: DataFrame, train_share: float = 0.8) -> dt.date | None:
    days = labelled.select(F.datediff("opened_date", F.lit(dt.date(1970, 1, 1))).alias("d"))
    q = days.agg(F.percentile_approx("d", train_share, 10000).alias("q")).first()["q"]
    return None if q is None else dt.date(1970, 1, 1) + dt.timedelta(days=int(q))


def _history(events: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per ``key`` and day, the drawdowns and write-offs of all earlier days."""
    days = events.groupBy(key, "day").agg(F.sum("opened").alias("opened"), F.sum("lost").alias("lost"))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        F.col(key).alias(f"{prefix}_key"),
        F.col("day").alias(f"{prefix}_day"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("double").alias(f"{prefix}_{c}") for c in ("opened", "lost")],
    )


def risk_features(loans: DataFrame, split_date: dt.date, prior_weight: float = 20.0) -> DataFrame:
    """Dated drawdowns with features, ``is_train`` (opened before ``split_date``) and, for those, ``label``."""
    # Every history reads the rows again; the texts of their dates are parsed once.
    return _features(_stored(_labelled(loans), "risk-dates"), split_date, prior_weight)


def _features(labelled: DataFrame, split_date: dt.date, prior_weight: float = 20.0) -> DataFrame:
    rows = labelled.where(F.col("opened_date").isNotNull()).withColumn("everyone", F.lit(0))
    split = F.lit(split_date)
    # A write-off dated before its own drawdown is taken to be of the same day.
    lost_day = F.when(F.col("written_off") == 1, F.greatest("writeoff_date", "opened_date"))
    lost_day = F.when(F.col("writeoff_date").isNotNull(), lost_day)
    rows = rows.withColumn("lost_day", F.when(lost_day < split, lost_day))
    keys = ["everyone", "company_key", "person_id"]
    opened = rows.select(
        *keys, F.col("opened_date").alias("day"), (F.col("opened_date") < split).cast("int").alias("opened"), F.lit(0).alias("lost")
    )
    lost = rows.where(F.col("lost_day").isNotNull()).select(
        *keys, F.col("lost_day").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("lost")
    )
    events, joined = opened.unionByName(lost), rows
    for key, prefix in zip(keys, ("all", "company", "person")):
        history = _history(events.where(F.col(key).isNotNull()), key, prefix)
        same = (joined[key] == history[f"{prefix}_key"]) & (joined["opened_date"] == history[f"{prefix}_day"])
        # Histories of companies and persons grow with the drawdowns, however small their stored columns look.
        joined = joined.join(history if prefix == "all" else history.hint("merge"), same, "left")
    total = lambda name: F.coalesce(F.col(name), F.lit(0.0))
    overall = total("all_lost") / F.greatest(total("all_opened"), F.lit(1.0))
    rate = lambda prefix: (total(f"{prefix}_lost") + prior_weight * overall) / (total(f"{prefix}_opened") + prior_weight)
    is_train = F.col("opened_date") < split
    return joined.select(
        *LOAN_COLUMNS,
        "written_off",
        F.when(is_train, F.col("lost_day").isNotNull().cast("double")).alias("label"),
        is_train.alias("is_train"),
        rate("company").alias("company_rate"),
        F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
        total("person_opened").alias("prior_loans"),
        total("person_lost").alias("prior_writeoffs"),
        rate("person").alias("prior_rate"),
    )


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, tol=1e-5, regParam=0.01),
        ]
    )


def writeoff_risk_score(loans: DataFrame, split_date: dt.date | None = None) -> DataFrame:
    """Drawdowns opened on or after ``split_date`` with features, outcome and ``risk_score``.

    Drawdowns without a valid opening date come too, with NULL features and score.  If no drawdown was
    opened before ``split_date`` there is nothing to learn from, and all scores are NULL.
    """
    # The split, the features and the undated rows all need the dates; their texts are parsed once for all.
    labelled = _stored(_labelled(loans), "risk-dates")
    undated = labelled.where(F.col("opened_date").isNull()).select(*LOAN_COLUMNS, "written_off")
    split = split_date or _split_date(labelled)
    if split is None:
        return undated.select("*", *[F.lit(None).cast("double").alias(c) for c in (*FEATURES, "risk_score")])
    # Fitting makes several passes, and none of them should redo the joins.
    data = _stored(_features(labelled, split), "risk-features")
    train, later = data.where("is_train"), data.where(~F.col("is_train"))
    if train.isEmpty():
        scored, score = later, F.lit(None).cast("double")
    else:
        scored, score = _pipeline().fit(train).transform(later), vector_to_array("probability").getItem(1)
    scored = scored.select(*LOAN_COLUMNS, "written_off", *FEATURES, score.alias("risk_score"))
    return scored.unionByName(undated, allowMissingColumns=True)


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``risk_score`` against the held-out outcomes."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="written_off")
    return evaluator.evaluate(scored.where("risk_score IS NOT NULL").withColumn("written_off", F.col("written_off").cast("double")))
