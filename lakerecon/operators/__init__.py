"""Reconciliation rules, implemented as DataFrame transformations."""
