"""Multi-step jobs that persist their results: extract, transform, load, analysis and reporting."""
