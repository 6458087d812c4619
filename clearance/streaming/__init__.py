"""Structured Streaming jobs: keeping the current road table and the road obligations up to date."""
