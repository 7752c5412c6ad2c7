"""Readers for the raw marketplace tables."""
