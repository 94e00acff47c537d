import random
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from auditmarts.definitions import with_dependencies
from auditmarts.models.late_actions import late_action_risk
from auditmarts.models.severity import (
    SEVERITIES,
    finding_severity_model,
    fit_severity_model,
    suggest_severity,
)
from auditmarts.models.time_to_close import expected_days
from auditmarts.models.unusual_histories import rank_histories, unusual_audit_histories
from auditmarts.sources.inputs import literal_rows
from tests.support import assert_matches_sql, read_records, rows_of, table, write_tables

SCORED_ACTIONS = with_dependencies("""-- uses: dated_actions
    SELECT suggestion_id, due_date,
           if(due_date <= DATE '2024-06-30', NOT coalesce(closed_date <= due_date, false), NULL) AS late
    FROM dated_actions WHERE due_date >= DATE '2024-01-01'""")
SCORED_FINDINGS = f"""
    SELECT id AS issue_id, if(lower(severity) IN {SEVERITIES}, lower(severity), NULL) AS label
    FROM issue WHERE (label IS NOT NULL AND metatime < DATE '2024-01-01') IS NOT TRUE"""


def test_scores_risk_for_all_recent_actions(spark, data_dir):
    scored = late_action_risk(spark, data_dir)
    assert_matches_sql(scored.drop("risk"), SCORED_ACTIONS, data_dir)
    assert all(0 <= risk <= 1 for (risk,) in rows_of(scored, "risk"))


def test_risk_model_meets_holdout_auc_threshold(spark, sample_dir, warehouse):
    scored = rows_of(
        late_action_risk(spark, sample_dir, warehouse.root), "late", "risk"
    )
    late, on_time = (
        [risk for outcome, risk in scored if outcome is label]
        for label in (True, False)
    )
    auc = (
        sum((a > b) + (a == b) / 2 for a in late for b in on_time)
        / len(late)
        / len(on_time)
    )
    assert auc >= 0.7
    assert warehouse.control["model_quality"].first().value == pytest.approx(auc)


def test_predicts_severity_for_all_findings_outside_training_set(spark, data_dir):
    scored = finding_severity_model(spark, data_dir)
    assert_matches_sql(scored.drop("predicted"), SCORED_FINDINGS, data_dir)
    titles = {
        row["id"]: row["finding_title"] for row in read_records(data_dir, "issue")
    }
    by_title = {
        (titles[issue_id], predicted)
        for issue_id, predicted in rows_of(scored, "issue_id", "predicted")
    }
    assert len(by_title) == len(dict(by_title))
    assert {predicted for _, predicted in by_title} <= set(SEVERITIES)


def test_severity_model_meets_holdout_accuracy_threshold(spark, sample_dir, warehouse):
    scored = rows_of(
        finding_severity_model(spark, sample_dir, warehouse.root).dropna(),
        "label",
        "predicted",
    )
    accuracy = sum(label == predicted for label, predicted in scored) / len(scored)
    assert accuracy >= 0.7
    assert warehouse.control["model_quality"].first().value == pytest.approx(accuracy)


def test_models_return_defaults_without_training_data(spark, small_dir):
    early_cutoff = date(1900, 1, 1)
    assert set(
        rows_of(late_action_risk(spark, small_dir, cutoff=early_cutoff), "risk")
    ) == {(0.5,)}
    assert set(
        rows_of(
            finding_severity_model(spark, small_dir, cutoff=early_cutoff), "predicted"
        )
    ) == {("low",)}


def test_no_label_leakage_from_scored_rows(spark, small_dir, tmp_path):
    tables = {
        name: read_records(small_dir, name)
        for name in ("auditing", "issue", "suggestion")
    }
    for model, name, outcome_col, columns in [
        (late_action_risk, "suggestion", "closed_when", ("suggestion_id", "risk")),
        (finding_severity_model, "issue", "severity", ("issue_id", "predicted")),
    ]:
        baseline = dict(rows_of(model(spark, small_dir), *columns))
        masked_rows = [
            row | {outcome_col: None} if row["id"] in baseline else row
            for row in tables[name]
        ]
        folder = write_tables(tmp_path / name, **tables | {name: masked_rows})
        assert dict(rows_of(model(spark, folder), *columns)) == pytest.approx(baseline)


@pytest.mark.parametrize("max_in_row", [100, 0], ids=["in one row", "with joins"])
def test_expected_days_accounts_for_rework_cycles(spark, max_in_row):
    transitions = [
        (None, "Draft", None, 1.0, 4.0),
        (None, None, "Draft", 0.5, 2.0),
        (None, None, "Closed", 0.5, 6.0),
        (None, "Closed", "Draft", 1.0, 99.0),
        ("it", "Draft", "Lost", 1.0, 7.0),
    ]
    schema = "audit_type string, status string, next_status string, share double, mean_days double"
    draft_days = review_days = 0.0
    for _ in range(7):
        draft_days, review_days = 4 + review_days, 0.5 * (2 + draft_days) + 0.5 * 6
    result = expected_days(
        literal_rows(spark, transitions, schema), steps=7, max_in_row=max_in_row
    )
    assert rows_of(result) == [
        (None, None, review_days),
        (None, "Draft", draft_days),
        ("it", "Draft", 7.0),
    ]


def test_injected_anomalies_rank_above_long_normal_history(spark):
    rng, log = random.Random(4), []

    def add_history(
        audit_id,
        statuses=("Planned", "Draft", "Review", "Closed"),
        stall_days=0,
        backdated_days=0,
    ):
        day = date(2023, 1, 1)
        for status in statuses:
            log.append(
                (
                    len(log),
                    audit_id,
                    status,
                    day,
                    datetime.combine(day + timedelta(backdated_days), time(9)),
                )
            )
            day += timedelta(
                rng.randint(5, 9) + (stall_days if status == "Draft" else 0)
            )

    add_history(1, statuses=("Planned", "Closed"))
    add_history(2, stall_days=300)
    add_history(3, backdated_days=60)
    add_history(4, statuses=("Draft", "Review") * 100)
    for audit_id in range(5, 300):
        add_history(audit_id)
    columns = "id, auditing_id, to_status, change_date, metatime"
    sources = {
        "wal_state_log": table(spark, "wal_state_log", columns, *log),
        "auditing": table(spark, "auditing"),
    }
    ranked = rank_histories(sources)
    top = dict(rows_of(ranked.where("rank <= 3"), "auditing_id", "reason"))
    assert {audit_id: reason.split()[0] for audit_id, reason in top.items()} == {
        1: "moved",
        2: "stayed",
        3: "dated",
    }
    assert ranked.where("auditing_id = 4").first().score < 0.01


def test_histories_are_ranked_by_anomaly_score_descending(spark, data_dir):
    ranked = unusual_audit_histories(spark, data_dir).collect()
    scores = [row.score for row in ranked]
    assert scores == sorted(scores, reverse=True) and all(
        0 <= score < 50 for score in scores
    )
    assert [row.rank for row in ranked] == [scores.index(score) + 1 for score in scores]
    assert len({row.auditing_id for row in ranked}) == len(ranked)


def test_severity_model_uses_all_predictive_words_in_large_vocabulary(spark):
    word = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij").alias(
        "finding_title"
    )
    label = F.get(F.lit(list(SEVERITIES)), (F.col("id") % 4).cast("int")).alias("label")
    train_df = spark.range(100_000).select(F.col("id").alias("issue_id"), word, label)
    assert (
        suggest_severity(fit_severity_model(train_df), train_df)
        .where("predicted = label")
        .count()
        == 100_000
    )
