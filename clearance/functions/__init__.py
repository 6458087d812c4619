"""Column-level functions: geometry wrappers, rule classifiers and text formatting."""
