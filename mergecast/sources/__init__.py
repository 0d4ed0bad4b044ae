"""Readers for the raw tables and storage for reports, models and keyed tables."""
