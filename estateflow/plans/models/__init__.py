"""Models trained on historical listings and applied to newer or incomplete ones."""
