"""Document scoring that combines a text classifier with host and path priors, using hierarchical empirical Bayes.

A classifier assigns each text a probability. Each host's mean probability is shrunk towards the corpus mean, and
each path's mean towards its host's posterior. Shrinkage strength is estimated from the variance between hosts and
between the paths of a host. The path's posterior then replaces the classifier's prior for each of its documents.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditmarts.llm.runtime import Workspace
from auditmarts.llm.text_classifier import fit_text_classifier
from auditmarts.operators.joins import lookup_join

LABEL_COLUMNS = "quality", "toxic"

# Bounds on the prior strength, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6

_LARGE_GROUP_SIZE = 100


def classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: str = "host",
    path: str = "path",
    sample_size: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``keep``, ``is_toxic`` and the underlying scores for each row of ``docs``.

    ``labels`` has ``doc_id`` and the 0/1 columns ``quality`` and ``toxic``. The classifier is trained on at most
    ``sample_size`` labelled documents; the priors use all of ``docs``. For each label, ``*_text`` is the classifier's
    probability, ``*_host`` and ``*_path`` are the leave-one-out posterior rates, and ``*_score`` is the final
    probability. ``keep`` is true if ``quality_score >= 0.5`` and ``toxic_score <= 0.5``.

    ``host`` and ``path`` name the site columns, in which null forms its own group. Null text is treated as empty,
    and rows are not deduplicated. Without labels all scores are 0.5. Other columns are ignored.
    """
    classifier = fit_text_classifier(docs, labels, LABEL_COLUMNS, sample_size)
    inputs = docs.select(
        "doc_id", docs[host].alias("host"), docs[path].alias("path"), "text"
    )
    logits_df = inputs.withColumn("odds", classifier.log_odds(F.col("text"))).select(
        "doc_id", "host", "path", "odds.*"
    )
    scored = apply_site_priors(logits_df, dict(zip(LABEL_COLUMNS, classifier.priors)))
    is_toxic = F.col("toxic_score") > 0.5
    keep = (F.col("quality_score") >= 0.5) & ~is_toxic
    score_columns = [
        f"{label}_{suffix}"
        for label in LABEL_COLUMNS
        for suffix in ("score", "text", "host", "path")
    ]
    return scored.select(
        "doc_id", keep.alias("keep"), is_toxic.alias("is_toxic"), *score_columns
    )


def apply_site_priors(logits_df: DataFrame, priors: Mapping[str, float]) -> DataFrame:
    """Add each label's four score columns to a DataFrame with ``host``, ``path`` and a log-odds column per label.

    ``priors`` maps each label to the base rate that its log odds assume.
    """
    with Workspace(logits_df.sparkSession, "quality") as workspace:
        logits_df = workspace.result(logits_df).withColumns(
            {f"{label}_text": _sigmoid(F.col(label)) for label in priors}
        )
        sums = [F.sum(f"{label}_text").alias(f"{label}_path_sum") for label in priors]
        paths = workspace.table(
            logits_df.groupBy("host", "path").agg(
                F.count("*").alias("path_docs"), *sums
            )
        )
        sums = [
            F.sum(f"{label}_path_sum").alias(f"{label}_host_sum") for label in priors
        ]
        hosts = paths.groupBy("host").agg(F.sum("path_docs").alias("host_docs"), *sums)
        sites = workspace.result(lookup_join(paths, hosts, "host", nulls_match=True))
        scored = lookup_join(logits_df, sites, ["host", "path"], nulls_match=True)
        for label, prior in priors.items():
            scored = _add_posteriors(scored, logits_df, hosts, sites, label, prior)
    return scored.drop(*set(sites.columns) - {"host", "path"})


def _add_posteriors(
    scored: DataFrame,
    logits_df: DataFrame,
    hosts: DataFrame,
    sites: DataFrame,
    label: str,
    prior: float,
) -> DataFrame:
    text_prob, host_sum, path_sum = (
        F.col(f"{label}_{suffix}") for suffix in ("text", "host_sum", "path_sum")
    )
    host_docs = F.col("host_docs")
    path_docs = F.col("path_docs")
    smoothed_mean = (F.zeroifnull(F.sum(text_prob)) + 1) / (F.count(text_prob) + 2)
    corpus_rate, variance = logits_df.agg(
        smoothed_mean, F.zeroifnull(F.var_pop(text_prob))
    ).first()
    host_strength = _estimate_prior_strength(
        hosts, host_sum, host_docs, F.lit(corpus_rate), variance
    )
    path_prior = _smoothed_rate(
        host_sum - path_sum, host_docs - path_docs, F.lit(corpus_rate), host_strength
    )
    path_strength = _estimate_prior_strength(
        sites, path_sum, path_docs, path_prior, variance
    )
    path_rate = _smoothed_rate(
        path_sum - text_prob, path_docs - 1, path_prior, path_strength
    )
    logit_shift = F.log(path_rate / (1 - path_rate)) - math.log(prior / (1 - prior))
    return scored.withColumns(
        {
            f"{label}_host": _smoothed_rate(
                host_sum - text_prob, host_docs - 1, F.lit(corpus_rate), host_strength
            ),
            f"{label}_path": path_rate,
            f"{label}_score": _sigmoid(F.col(label) + logit_shift),
        }
    )


def _estimate_prior_strength(
    groups: DataFrame, total: Column, count: Column, prior: Column, variance: float
) -> float:
    """Estimate the prior strength, as a pseudo-count of documents, by the method of moments.

    Given per-document ``variance`` and intraclass correlation ``c``, the sum of ``n`` documents in a group has variance
    ``variance * (n + c * n * (n - 1))``, and the optimal prior strength for the group's rate is ``1 / c - 1``.
    Small groups are noisy and down-weighted; large ones get similar weights so that one huge site can't dominate.
    """
    excess_var = ((total - count * prior) ** 2 - count * variance) / count / (count - 1)
    weight = (count / (count + _LARGE_GROUP_SIZE)) ** 2
    (between_var,) = (
        groups.where(count > 1)
        .agg(F.zeroifnull(F.sum(weight * excess_var) / F.sum(weight)))
        .first()
    )
    return (
        min(max(variance / between_var - 1, MIN_STRENGTH), MAX_STRENGTH)
        if between_var > 0
        else MAX_STRENGTH
    )


def _smoothed_rate(
    total: Column, count: Column, prior: Column, strength: float
) -> Column:
    return F.least(
        F.greatest((total + strength * prior) / (count + strength), F.lit(1e-6)),
        F.lit(1 - 1e-6),
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2
