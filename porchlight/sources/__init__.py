"""Readers and writers for input tables, catalog tables, job state and object stores."""
