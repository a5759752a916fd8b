"""Per-window features and labels, and the logic that combines them into one dataset."""
