"""Tests for the tillstar package."""
