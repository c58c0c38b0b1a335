"""Batch jobs that read sources, apply operators and update stored tables. All are safe to rerun."""
