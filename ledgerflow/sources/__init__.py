"""Readers for change feeds and landed JSON change files."""
