"""Shared test utilities: sample tables, comparison helpers and reference implementations of the rules."""
