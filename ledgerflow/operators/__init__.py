"""Reusable DataFrame operators: data-quality rules, change capture, graph components."""
