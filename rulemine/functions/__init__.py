"""Column-level building blocks: parsing, tree walks, labels and pattern text."""
