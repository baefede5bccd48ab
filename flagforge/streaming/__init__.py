"""Structured Streaming jobs: warning summaries and contract labels kept up to date as the
DQ log arrives, and scoring of contract rows as they land in the current layer."""
