"""Distributed operators that Spark lacks, composed from DataFrame operations."""
