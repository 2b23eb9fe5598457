"""Staging steps that transform raw source text into Bronze, Silver and rejected records."""
