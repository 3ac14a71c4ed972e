"""Cluster utilities for shared scratch storage, file system access and parallelism."""
