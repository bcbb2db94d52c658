"""Structured Streaming forms of the profile: file streams merged into stored run state."""
