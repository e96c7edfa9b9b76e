"""Batch jobs that read sources, apply operators and publish outputs. All are safe to rerun."""
