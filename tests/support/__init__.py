"""Helpers that build test inputs and read results."""
