"""Models trained on log lines and match counts."""
