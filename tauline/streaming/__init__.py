"""Structured Streaming jobs that clean, score and refit as data arrives."""
