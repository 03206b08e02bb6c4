"""Metric tables kept current over feeds read as streams."""
