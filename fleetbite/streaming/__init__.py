"""Structured Streaming jobs over the order feed, which arrives as export files."""
