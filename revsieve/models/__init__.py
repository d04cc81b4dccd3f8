"""Models trained on the curated output."""
