"""Spark pipeline for monthly taxi trip files: cleaning, loading, marts, checks, reports and models."""
