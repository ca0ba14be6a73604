"""Structured Streaming jobs: continuous curation, hourly readings and the message feed."""
