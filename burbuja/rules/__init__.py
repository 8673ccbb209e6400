"""Warehouse business rules, implemented as DataFrame transformations."""
