"""Structured Streaming jobs: scoring workers, monitors and continuous retraining."""
