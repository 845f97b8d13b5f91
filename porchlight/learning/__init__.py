"""Spark ML models trained on logged answers and stored embeddings."""
