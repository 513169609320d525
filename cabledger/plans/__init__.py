"""Batch jobs for transforming files, loading months, building marts and maintaining tables."""
