"""Structured Streaming jobs that incrementally update predictions, models and monitors."""
