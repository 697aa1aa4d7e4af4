"""Models trained on dependency history, and their evaluation."""
