"""Column-level helpers: text normalisation, UTC calendar parts, exact money arithmetic."""
