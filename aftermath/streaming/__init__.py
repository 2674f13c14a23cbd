"""Streaming entry points. Each resumes from its checkpoint when restarted with the same output."""
