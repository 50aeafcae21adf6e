"""Composite jobs of the daily news warehouse, built from the operators."""
