"""Whole jobs: each reads its input tables and composes operators."""
