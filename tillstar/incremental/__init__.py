"""Incremental batch jobs that merge nightly deliveries into stored tables."""
