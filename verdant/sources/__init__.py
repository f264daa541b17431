"""Declared schemas, validated readers and writers of the input tables."""
