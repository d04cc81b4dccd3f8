"""Structured Streaming jobs driven by export files landing in a folder."""
