"""Reusable DataFrame transforms; each takes and returns DataFrames."""
