"""Suggest a finding's severity with a classifier trained on the titles of previously rated findings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.models.registry import new_model_path, record_model_quality
from auditmarts.operators.joins import lookup_join
from auditmarts.settings import LEARNING_CUTOFF
from auditmarts.sources.inputs import InputFolder, literal_rows
from auditmarts.sources.storage import materialize
from auditmarts.sources.warehouse import Warehouse

SEVERITIES = ("low", "medium", "high", "critical")

# Log probabilities are summed as fixed-point integers (millionths), so summation order can't affect ties.
_SCALE = 1_000_000
_PRIOR_TERM = ""


def label_findings(issue: DataFrame) -> DataFrame:
    """Add a ``label`` column holding the lowercased severity, or null if the severity is unrecognized."""
    severity = F.lower("severity")
    return issue.withColumnRenamed("id", "issue_id").withColumn(
        "label", F.when(severity.isin(*SEVERITIES), severity)
    )


def fit_severity_model(labeled_findings: DataFrame) -> DataFrame:
    """Fit a naive Bayes model, returned as one row per title ``term`` with its log probability for each severity.

    The vocabulary is never capped or collected to the driver. Every title includes the empty term, whose row holds
    the class priors, so the model covers all four severities even when the training set is empty.
    """
    terms = labeled_findings.select(
        "label", F.explode(_extract_terms(F.col("finding_title"))).alias("term")
    )
    terms = terms.union(
        literal_rows(
            labeled_findings.sparkSession,
            [(None, _PRIOR_TERM)],
            "label string, term string",
        )
    )
    label_counts = [
        F.count_if(F.col("label") == name).alias(name) for name in SEVERITIES
    ]
    counts = materialize(terms.groupBy("term").agg(*label_counts), "term-counts")
    is_prior = F.col("term") == _PRIOR_TERM
    totals = (
        counts.where(~is_prior)
        .agg(*(F.sum(F.col(name) + 1) for name in SEVERITIES))
        .first()
    )
    weights = {
        name: (
            F.log((F.col(name) + 1) / F.when(is_prior, 1).otherwise(total or 1))
            * _SCALE
        ).cast("long")
        for name, total in zip(SEVERITIES, totals)
    }
    return counts.withColumns(weights)


def suggest_severity(model: DataFrame, findings: DataFrame) -> DataFrame:
    """Predict each finding's severity, ignoring out-of-vocabulary terms. Ties resolve to the lower severity."""
    terms = findings.select(
        "issue_id",
        "label",
        F.explode(_extract_terms(F.col("finding_title"))).alias("term"),
    )
    by_finding = lookup_join(terms, model, "term", "inner").groupBy("issue_id", "label")
    scored = by_finding.agg(F.array(*map(F.sum, SEVERITIES)).alias("scores"))
    best_position = F.array_position("scores", F.array_max("scores")).cast("int")
    return scored.select(
        "issue_id",
        "label",
        F.element_at(F.lit(list(SEVERITIES)), best_position).alias("predicted"),
    )


def _extract_terms(title: Column) -> Column:
    """Return a title's distinct words plus a tagged first-word token, since titles start with their assessment."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(title, F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    return F.array_union(
        words,
        F.array(F.concat_ws(" ", F.lit("^"), F.get(words, 0)), F.lit(_PRIOR_TERM)),
    )


def finding_severity_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = LEARNING_CUTOFF,
) -> DataFrame:
    """Train on labeled findings entered before ``cutoff``, and suggest a severity for all others."""
    warehouse = Warehouse(spark, output_dir)
    findings = label_findings(InputFolder(spark, data_dir)["issue"])
    is_before_cutoff = F.coalesce(
        F.col("metatime").cast("date") < F.lit(cutoff), F.lit(False)
    )
    is_training = F.col("label").isNotNull() & is_before_cutoff
    path = new_model_path(warehouse, "finding_severity")
    fit_severity_model(findings.where(is_training)).write.parquet(path)
    table = warehouse.mart.table("suggested_severity")
    table.replace(
        suggest_severity(spark.read.parquet(path), findings.where(~is_training))
    )
    is_correct = (F.col("predicted") == F.col("label")).cast("int")
    accuracy, evaluated_count = (
        table.read().agg(F.avg(is_correct), F.count(is_correct)).first()
    )
    record_model_quality(
        warehouse, "finding_severity", path, "accuracy", accuracy, evaluated_count
    )
    return table.read()
