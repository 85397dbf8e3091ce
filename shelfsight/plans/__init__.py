"""Composed jobs: the feature table, model training, evaluation and scoring."""
