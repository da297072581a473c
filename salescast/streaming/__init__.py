"""Structured Streaming jobs over the sales feed."""
