"""Compositions of the operators: the layered model, rebuilds and incremental upserts."""
