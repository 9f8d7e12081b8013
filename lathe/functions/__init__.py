"""Column expressions: filters, labels, groupings, ratios and the reproducible split."""
