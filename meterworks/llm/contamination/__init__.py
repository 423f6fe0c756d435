"""Detect benchmark contamination in training documents using only Spark SQL."""
