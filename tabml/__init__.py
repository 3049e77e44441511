"""Spark pipelines for cleaning tabular files, training classifiers and scoring tables."""

__version__ = "0.1.0"
