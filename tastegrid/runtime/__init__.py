"""Spark runtime utilities shared by all jobs: session setup, size limits and scratch space."""
