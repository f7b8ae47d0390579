from __future__ import annotations

from pathlib import Path

import pytest

from hemline.cli import load_settings
from hemline.settings import Campaign, CostRates, SegmentRule, Settings


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.yaml"
    path.write_text("""
        rfm:
          buckets: 4
          segments:
            - {name: big, m: [4, 4]}
        playbook:
          INVEST: {quadrant_action: Grow, objective: Margin, tactics: [Call]}
        """)
    settings = load_settings(path)
    assert (settings.rfm.buckets, settings.rfm.window_days) == (4, 90)
    assert settings.rfm.segments == (SegmentRule("big", m=(4, 4)),)
    assert settings.playbook == {"INVEST": Campaign("Grow", "Margin", ("Call",))}
    assert settings.costs == CostRates()


def test_example_file_matches_defaults():
    assert (
        load_settings(Path(__file__).parents[1] / "examples" / "settings.yaml")
        == Settings()
    )


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ({"rfm": {"window": 30}}, "no setting window"),
        ({"rfm": {"buckets": 1}}, "buckets"),
        ({"ltv": {"tier_cuts": [0.9, 0.7, 0.4]}}, "ascending"),
        ({"ltv": {"folds": 1}}, "folds"),
        ({"seasons": {"SS": [13]}}, "months"),
        ({"recommender": {"algorithm": "magic"}}, "algorithm"),
        ({"recommender": {"boosts": {"INVEST": {"drop": 2}}}}, "four quadrants"),
    ],
)
def test_rejects_invalid_settings(values, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings.from_mapping(values)
