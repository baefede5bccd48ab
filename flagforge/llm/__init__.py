"""Operators for preparing text corpora as training data, and the jobs that apply them to whole tables."""
