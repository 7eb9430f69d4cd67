"""Readers: the input tables with explicit schemas, captures, dataset lines,
messages and saved models."""
