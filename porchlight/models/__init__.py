"""Pluggable text encoders and question-answering models."""
