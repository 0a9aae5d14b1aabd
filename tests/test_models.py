"""Learned scores: shape, ranges and held-out quality."""

from __future__ import annotations

import datetime as dt

from loglens.operators.models import DEVICE_FEATURES, device_features, held_out_scores, train_bot_classifier, train_return_model
from loglens.plans import catalog
from loglens.tables import TableFolder

PROBE = "5e0b7d2c-91aa-4c3e-8f00-0000a11ce0de"


def test_bot_classifier_scores_every_device(spark, tables_medium, tmp_path):
    kept = catalog._kept(spark, tables_medium)
    scores, auc = train_bot_classifier(kept, TableFolder(spark, tables_medium).table("device_labels"), str(tmp_path / "m"))
    rows = scores.collect()
    assert len(rows) == kept.select("mid").distinct().count() == len({r.mid for r in rows})
    assert all(0.0 <= r.bot_score <= 1.0 and r.is_bot_predicted == int(r.bot_score >= 0.5) for r in rows)
    assert [r.is_bot_predicted for r in rows if r.mid == PROBE] == [1]
    assert 0.0 <= auc <= 1.0
    assert (tmp_path / "m" / "model").exists() and (tmp_path / "m" / "metrics").exists()


def test_highest_bot_scores_are_bots(spark, tables_large):
    labels = TableFolder(spark, tables_large).table("device_labels").select("mid", "is_bot")
    labeled = device_features(catalog._kept(spark, tables_large)).join(labels, "mid").persist()
    scores = sorted((r.score, r.label) for r in held_out_scores(labeled, "is_bot", DEVICE_FEATURES).collect())
    third = int(sum(label for _, label in scores)) // 3
    # About half of the reviewed bots behave like people, so only the clearest third is asked for.
    assert third >= 10 and sum(label for _, label in scores[-third:]) >= 0.7 * third


def test_return_model_beats_chance_on_later_days(spark, tables_medium):
    kept = catalog._kept(spark, tables_medium)
    scores, auc = train_return_model(kept, dt.date(2024, 3, 20), dt.date(2024, 3, 21), dt.date(2024, 3, 27))
    rows = scores.collect()
    assert rows and all(dt.date(2024, 3, 21) <= r.log_date <= dt.date(2024, 3, 27) for r in rows)
    assert all(0.0 <= r.return_score <= 1.0 for r in rows)
    assert auc >= 0.65
