"""Classifier scoring, training, persistence, selection and explainability."""
