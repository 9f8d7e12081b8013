"""Reusable operators: dictionaries and encoders, profiles, metrics, models, tuning, sketches."""
