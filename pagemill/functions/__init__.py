"""Column expressions for cleaning text and numbers, plus the per-page HTML reader."""
