"""Readers, writers and stores that persist job state between runs."""
