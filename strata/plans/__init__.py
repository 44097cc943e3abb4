"""Curriculum warehouse jobs composed from the generic operators."""
