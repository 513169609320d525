"""Data quality audits of landed files and the trips table: issues, frequency and impact."""
