"""Structured Streaming jobs: typed bronze, decoded registry events, current stages,
prediction appends and slice accuracy, each exactly once across restarts."""
