"""Semantic cache that reuses a model's answer for texts sufficiently similar to one already answered.

``store`` serves requests and persists results, ``lookup`` provides read-only access, ``upkeep`` audits and
prunes entries, and ``tuning`` helps choose similarity thresholds. ``inputs`` holds their shared input validation.
"""
