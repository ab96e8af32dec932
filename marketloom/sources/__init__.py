"""Readers for raw exports and storage for result tables."""
