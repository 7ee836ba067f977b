"""Reusable DataFrame operators: first row per key, dense ids, connected components, audits."""
