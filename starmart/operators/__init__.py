"""Reusable DataFrame operators: merges, key assignment, hierarchy walks, sketches."""
