"""Tests that check the ML models against NumPy reference results, model invariants or held-out labels."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from phrasewatch.models.alerts import classify_lines, train_alert_model
from phrasewatch.models.anomalies import rank_anomalous_minutes
from phrasewatch.models.regimes import cluster_minutes
from phrasewatch.models.templates import assign_templates
from phrasewatch.plans import learning
from phrasewatch.plans.inputs_sql import LINES_CTE
from phrasewatch.sources.tables import read_table
from tests import brute_force
from tests.support import (
    EPOCH,
    timestamp_at,
    make_df,
    make_message_rows,
    normalize_rows,
    rows,
)

MICROS_PER_MINUTE = 60_000_000


def get_lines_by_id(tables):
    return dict(tables.rows(f"WITH {LINES_CTE} SELECT message_id, log FROM lines"))


def pivot_rollups_by_minute(tables, condition="true"):
    """Pivot occurrence sums to one row per minute (epoch microseconds) and one column per pattern; NaN if missing."""
    sums = tables.query(f"""
        SELECT epoch_us(date_trunc('minute', rollup_time)) AS minute, pattern, sum(occurrence)::DOUBLE AS occurrence
        FROM pattern_rollups WHERE pattern IS NOT NULL AND occurrence IS NOT NULL AND {condition} GROUP BY 1, 2
    """)
    return sums.to_pandas().pivot(
        index="minute", columns="pattern", values="occurrence"
    )


class TestTemplates:
    def test_wildcards_appear_exactly_where_template_lines_differ(self, spark, tables):
        assignments = rows(learning.learn_line_templates(spark, tables.folder))

        words_by_id = {
            message_id: brute_force.words(log)
            for message_id, log in get_lines_by_id(tables).items()
            if log.strip(" ")
        }
        assert [row[:2] for row in assignments] == sorted(
            (message_id, len(words)) for message_id, words in words_by_id.items()
        )
        lines_by_template = defaultdict(list)
        for message_id, _, template, template_lines in assignments:
            lines_by_template[template, template_lines].append(words_by_id[message_id])
        for (template, template_lines), lines in lines_by_template.items():
            assert template_lines == len(lines)
            assert template == " ".join(
                tokens[0] if len(set(tokens)) == 1 else "<*>" for tokens in zip(*lines)
            )
        assert len(
            {(tuple(words_by_id[row[0]]), row[2]) for row in assignments}
        ) == len(set(map(tuple, words_by_id.values())))

        literal_word_count = sum(
            word != "<*>" for row in assignments for word in row[2].split(" ")
        )
        assert len(lines_by_template) <= 0.06 * len(assignments)
        assert literal_word_count >= 0.7 * sum(map(len, words_by_id.values()))

    def test_variable_words_without_digits_become_wildcards(self, spark):
        logs = [f"user {name} logged in" for name in ("ann", "bo", "cy", "di")] + [
            "disk is quite full",
            "",
            None,
        ]

        templates_df = assign_templates(
            make_df(spark, "message_id bigint, log string", enumerate(logs))
        )

        assert set(rows(templates_df, "template", "template_lines")) == {
            ("user <*> logged in", 4),
            ("disk is quite full", 1),
        }


class TestAlerts:
    def test_detects_held_out_alerts(self, spark, tables):
        scored_pdf = (
            learning.alert_line_classifier(spark, tables.folder)
            .toPandas()
            .set_index("message_id")
        )

        logs = pd.Series(get_lines_by_id(tables))
        consistent_labels_sql = "SELECT message_id, min(is_alert) FROM alert_labels GROUP BY 1 HAVING min(is_alert) = max(is_alert)"
        assert sorted(scored_pdf.index) == sorted(logs.index)
        assert scored_pdf.known_label.dropna().to_dict() == {
            n: label for n, label in tables.rows(consistent_labels_sql) if n in logs
        }
        assert (scored_pdf.held_out == (scored_pdf.index % 5 == 0)).all()
        assert (
            scored_pdf.predicted_alert == (scored_pdf.alert_probability >= 0.5)
        ).all()
        assert scored_pdf.alert_probability.between(0, 1).all()
        assert scored_pdf.alert_probability.groupby(logs).nunique().max() == 1
        held_out_pdf = (
            scored_pdf[scored_pdf.held_out].dropna().astype({"known_label": bool})
        )
        true_positives = (held_out_pdf.known_label & held_out_pdf.predicted_alert).sum()
        assert (
            2
            * true_positives
            / (held_out_pdf.known_label.sum() + held_out_pdf.predicted_alert.sum())
            >= 0.9
        )

    def test_held_out_labels_affect_metrics_but_not_model(self, spark, awkward_tables):
        messages_df, labels_df = (
            read_table(spark, awkward_tables.folder, name)
            for name in ("log_messages", "alert_labels")
        )
        flipped_labels_df = labels_df.withColumn(
            "is_alert", F.col("is_alert") != (F.col("message_id") % 5 == 0)
        )

        model, metrics = train_alert_model(messages_df, labels_df)
        flipped_model, flipped_metrics = train_alert_model(
            messages_df, flipped_labels_df
        )

        weights = [
            fitted.regression.coefficients.toArray()
            for fitted in (model, flipped_model)
        ]
        assert np.abs(weights[0] - weights[1]).max() < 2.0**-20
        assert (
            min(metrics.precision, metrics.recall, metrics.f1)
            > 0.95
            > 0.05
            > flipped_metrics.f1
        )

    def test_distinguishes_words_with_digits_and_long_words(self, spark):
        label_by_log = {
            "status=500": True,
            "status=200": False,
            "x" * 200 + "a": True,
            "x" * 200 + "b": False,
        }
        logs = list(label_by_log) * 10
        messages_df = make_df(spark, "log_messages", make_message_rows(enumerate(logs)))
        labels_df = make_df(
            spark,
            "alert_labels",
            [(message_id, label_by_log[log]) for message_id, log in enumerate(logs, 1)],
        )

        model, metrics = train_alert_model(messages_df, labels_df)

        signals = dict(
            rows(model.phrase_signals(make_df(spark, "log string", zip(label_by_log))))
        )
        assert {
            phrase: round(signals[phrase], 1) for phrase in label_by_log
        } == label_by_log
        assert metrics.f1 == 1

    @pytest.mark.parametrize(
        ("labels", "predicted"),
        [([], False), ([(1, True)], True), ([(1, False)], False)],
    )
    def test_empty_or_single_class_labels_give_constant_prediction(
        self, spark, labels, predicted
    ):
        messages_df = make_df(
            spark, "log_messages", make_message_rows([(0, "a"), (1, ""), (2, None)])
        )
        labels = make_df(spark, "alert_labels", labels)

        model, metrics = train_alert_model(messages_df, labels)

        assert (
            rows(classify_lines(messages_df, labels, model), "predicted_alert")
            == [(predicted,)] * 2
        )
        assert metrics.f1 is None


def test_forecasts_match_ridge_regression_on_zero_filled_series(spark, tables):
    forecasts = normalize_rows(
        learning.pattern_rate_forecast(spark, tables.folder).toArrow()
    )

    sums = pivot_rollups_by_minute(tables)
    train_mask = sums.index < learning.FORECAST_START.timestamp() * 1e6
    lagged = [
        sums.reindex(sums.index - lag * MICROS_PER_MINUTE).fillna(0) for lag in range(4)
    ]
    expected = {}
    for pattern in sums.columns[sums[train_mask].count() >= 10]:
        actual, *lag_features = (table[pattern].to_numpy() for table in lagged)
        features = np.column_stack([np.ones(len(sums)), *lag_features])
        train_features = features[train_mask]
        predicted = features @ np.linalg.solve(
            train_features.T @ train_features + np.eye(4),
            train_features.T @ actual[train_mask],
        )
        for minute, occurrence, forecast in zip(
            sums.index[~train_mask], actual[~train_mask], predicted[~train_mask]
        ):
            expected[pattern, minute] = (
                occurrence,
                pytest.approx(forecast, rel=1e-8, abs=1e-9),
            )
    assert len(forecasts) == len(expected) > 0
    assert {row[:2]: row[2:] for row in forecasts} == expected


class TestRegimes:
    def test_minutes_are_assigned_to_nearest_centroid(self, spark, tables):
        minutes, totals, regimes, distances = map(
            np.array,
            zip(
                *sorted(
                    normalize_rows(
                        learning.minute_regime_clusters(spark, tables.folder).toArrow()
                    )
                )
            ),
        )

        sums = pivot_rollups_by_minute(tables, "occurrence > 0").fillna(0)
        assert (list(minutes), list(totals)) == (
            list(sums.index),
            list(sums.sum(axis=1)),
        )
        assert set(regimes) == {0, 1, 2, 3}
        shares = sums.to_numpy() / totals[:, None]
        centroid_distances = np.array(
            [
                np.linalg.norm(shares - shares[regimes == n].mean(axis=0), axis=1)
                for n in range(4)
            ]
        )
        assert distances == pytest.approx(
            np.choose(regimes, centroid_distances), abs=1e-9
        )
        assert np.mean(distances <= centroid_distances.min(axis=0) + 1e-9) >= 0.98

    @pytest.mark.parametrize("kinds", [1, 3, 4])
    def test_assigns_one_regime_per_distinct_distribution(self, spark, kinds):
        rollups = [
            (timestamp_at(60 * minute), f"kind {min(minute, kinds - 1)}", minute + 1)
            for minute in range(12)
        ]

        assignments = rows(cluster_minutes(make_df(spark, "pattern_rollups", rollups)))

        regimes = [row[2] for row in assignments]
        assert len(set(regimes)) == len(set(regimes[:kinds])) == kinds
        assert [row[3] for row in assignments] == [0] * 12

    def test_separates_distributions_despite_hash_collisions(self, spark, monkeypatch):
        monkeypatch.setattr("phrasewatch.models.regimes._HASHED_DIMENSIONS", 1)
        rollups = [
            (timestamp_at(60 * minute), f"kind {minute % 2}", 50 + minute)
            for minute in range(8)
        ]
        rollups += [(timestamp_at(60 * minute), "background", 1) for minute in range(8)]

        assignments = rows(
            cluster_minutes(make_df(spark, "pattern_rollups", rollups), regimes=2)
        )

        assert [row[2] for row in assignments] in ([0, 1] * 4, [1, 0] * 4)


class TestUnusualMinutes:
    def test_flags_spike_and_missing_pattern_but_not_proportional_increase(self, spark):
        counts_by_minute = {
            minute: {"ok": 600 + minute % 7, "slow": 300, "retry": 100 - minute % 5}
            for minute in range(200)
        }
        counts_by_minute[50]["disk full"] = 900
        del counts_by_minute[120]["slow"]
        counts_by_minute[160] = {
            pattern: 50 * count for pattern, count in counts_by_minute[160].items()
        }
        rollups = [
            (timestamp_at(60 * minute), *entry)
            for minute, counts in counts_by_minute.items()
            for entry in counts.items()
        ]
        rollups += [
            (EPOCH, "unknown time", 5),
            (timestamp_at(0), None, 900),
            (timestamp_at(0), "ok", None),
        ]

        ranked_df = rank_anomalous_minutes(make_df(spark, "pattern_rollups", rollups))

        anomalies = rows(
            ranked_df,
            "minute_start",
            "deviations",
            "pattern",
            "observed_share",
            "normal_share",
        )
        spike, drop = {
            minute: (minute, *top_contributor)
            for minute, _, *top_contributor in anomalies
        }.values()
        assert spike[:2] == (timestamp_at(50 * 60), "disk full") and spike[2] > spike[3]
        assert drop[:2] == (timestamp_at(120 * 60), "slow") and drop[2] == 0 < drop[3]

    def test_reports_all_contributing_patterns_for_each_anomalous_minute(self, spark):
        incidents = [
            (timestamp_at(600 * i), f"fault {i}.{part}")
            for i in range(60)
            for part in range(5)
        ]
        rollups = [(timestamp_at(60 * minute), "ok", 1000) for minute in range(600)] + [
            (*fault, 20) for fault in incidents
        ]

        ranked_df = rank_anomalous_minutes(make_df(spark, "pattern_rollups", rollups))

        assert rows(ranked_df, "minute_start", "pattern") == incidents

    def test_ranks_minutes_by_descending_anomaly_score(self, spark, sample_tables):
        ranked_scores = sorted(
            set(
                rows(
                    learning.unusual_minutes(spark, sample_tables.folder),
                    "place",
                    "departure",
                )
            )
        )

        ranks, scores = zip(*ranked_scores)
        assert ranks == tuple(range(1, len(ranked_scores) + 1))
        assert list(scores) == sorted(scores, reverse=True)
