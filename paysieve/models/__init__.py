"""Preprocessing, classifiers and model persistence."""
