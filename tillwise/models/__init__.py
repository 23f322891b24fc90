"""Trainable models with their hyperparameters, scoring and persistence."""
