"""Sync a lakehouse catalog's tables and governance tags with their sources using Spark."""
