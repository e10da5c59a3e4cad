"""Weak radio signal detection from raw measurements."""
