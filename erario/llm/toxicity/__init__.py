"""Toxicity scoring with a convolutional text classifier and thresholds calibrated per language."""

from erario.llm.toxicity.filtering import (
    calibrate_thresholds,
    drop_toxic,
    judge_toxicity,
    score_toxicity,
    train_toxicity_model,
)

__all__ = [
    "calibrate_thresholds",
    "drop_toxic",
    "judge_toxicity",
    "score_toxicity",
    "train_toxicity_model",
]
