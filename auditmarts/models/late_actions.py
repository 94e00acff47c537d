"""Predict the risk that an action misses its due date, training on actions with known outcomes."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.models.registry import record_model_quality, save_model
from auditmarts.operators.joins import lookup_join
from auditmarts.plans.actions import closed_by, dated_actions
from auditmarts.plans.workflow import with_audit_type
from auditmarts.settings import LEARNING_CUTOFF, REPORTING_DAY
from auditmarts.sources.inputs import InputFolder, TableProvider, literal_rows
from auditmarts.sources.storage import materialized
from auditmarts.sources.warehouse import Warehouse

PREDICTORS = ("priority", "severity", "audit_type", "time_allowed", "budget")


def build_action_features(
    sources: TableProvider, day: date = REPORTING_DAY
) -> DataFrame:
    """Return each action with its categorical ``PREDICTORS`` and a ``late`` label, null unless it is due by ``day``.

    All predictors are known when the action is agreed.
    """
    findings = with_audit_type(sources["issue"], sources["auditing"]).select(
        F.col("id").alias("issue_id"),
        F.lower("severity").alias("severity"),
        "audit_type",
    )
    due_date = F.col("due_date")
    return lookup_join(
        dated_actions(sources["suggestion"]), findings, "issue_id"
    ).select(
        "suggestion_id",
        due_date,
        F.when(due_date <= F.lit(day), ~closed_by(due_date)).alias("late"),
        F.col("priority").cast("string"),
        "severity",
        "audit_type",
        _log2_bucket(F.datediff(due_date, F.col("metatime").cast("date"))).alias(
            "time_allowed"
        ),
        _log2_bucket(F.col("budget").cast("double")).alias("budget"),
    )


def fit_risk_model(labeled_actions: DataFrame) -> PipelineModel:
    """Fit a logistic regression to actions with a known outcome.

    Actions are counted per combination of predictors in one pass, so the optimizer iterates only over
    those weighted combinations. One late and one on-time example with null predictors act as a
    prior, so a model can be fitted even when the training set is empty.
    """
    counts = (
        labeled_actions.dropna(subset="late")
        .groupBy(*PREDICTORS, F.col("late").cast("double").alias("label"))
        .count()
    )
    prior = literal_rows(
        labeled_actions.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    stages = [
        FeatureHasher(
            inputCols=list(PREDICTORS), outputCol="features", numFeatures=2**13
        ),
        LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4, maxIter=50),
    ]
    with materialized(
        counts.unionByName(prior, allowMissingColumns=True), "risk-cells"
    ) as training_data:
        return Pipeline(stages=stages).fit(training_data)


def score_risk(model: PipelineModel, actions: DataFrame) -> DataFrame:
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(actions).select(
        "suggestion_id", "due_date", "late", risk.alias("risk")
    )


def area_under_roc(predictions: DataFrame) -> tuple[float | None, int]:
    """Return the ROC AUC of ``risk`` and the labeled row count. The AUC is ``None`` unless both classes occur."""
    labeled = predictions.dropna(subset="late").select(
        F.col("late").cast("double").alias("label"), "risk"
    )
    row_count, late_count = labeled.agg(
        F.count("label"), F.count_if(F.col("label") == 1)
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labeled)
        if 0 < late_count < row_count
        else None
    )
    return auc, row_count


def _log2_bucket(amount: Column) -> Column:
    """Bucket values on a log2 scale, since duration and budget have strongly nonlinear effects."""
    return (
        F.when(amount < 1, -1)
        .otherwise(F.round(F.log2(amount)).cast("int"))
        .cast("string")
    )


def late_action_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = REPORTING_DAY,
    cutoff: date = LEARNING_CUTOFF,
) -> DataFrame:
    """Train on actions due before ``cutoff``, and return the risk of being late for those due on or after it."""
    warehouse = Warehouse(spark, output_dir)
    actions = build_action_features(InputFolder(spark, data_dir), day)
    is_training = F.col("due_date") < F.lit(cutoff)
    path = save_model(
        fit_risk_model(actions.where(is_training)), warehouse, "late_action_risk"
    )
    table = warehouse.mart.table("late_action_risk")
    table.replace(score_risk(PipelineModel.load(path), actions.where(~is_training)))
    record_model_quality(
        warehouse,
        "late_action_risk",
        path,
        "area under ROC",
        *area_under_roc(table.read())
    )
    return table.read()
