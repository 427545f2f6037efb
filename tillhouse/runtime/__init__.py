"""Spark runtime utilities for jobs: session management, shared file system access and scratch storage."""
