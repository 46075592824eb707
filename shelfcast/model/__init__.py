"""Fitting, scoring, storing and publishing demand models."""
