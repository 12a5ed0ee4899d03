"""Classifiers trained on features derived by the operators."""
