"""Toxic text detection on Spark: prepare labelled corpora, train a classifier and score message streams."""

__version__ = "0.1.0"
