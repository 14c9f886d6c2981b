"""Reusable table operators; they know nothing about the marketplace and take column names."""
