"""Approximate aggregations from sketches and samples, each with a known error bound."""
