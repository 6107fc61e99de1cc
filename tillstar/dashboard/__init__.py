"""Datasets and filtered widget metrics for the interactive dashboard."""
