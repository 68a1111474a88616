"""Structured Streaming jobs: producers, consumers and live tables built from the message log."""
