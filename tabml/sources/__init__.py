"""Readers and writers: raw extracts, typed bronze, feature and prediction tables."""
