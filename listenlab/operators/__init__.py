"""Reusable, chainable DataFrame transformations."""
