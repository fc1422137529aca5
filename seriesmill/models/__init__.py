"""Models trained on the store and its log."""
