"""Fraud scoring for card payments on Apache Spark: prepare, train, score, evaluate and monitor."""

__version__ = "0.1.0"
