"""Readers, declared schemas, validating loaders and merges into keyed tables."""
