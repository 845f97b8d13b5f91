"""Prepare a text corpus for training language models: archive, extract, filter, deduplicate, encode and pack.

Operators read ``doc_id`` and ``text`` (or ``page_id``, ``url`` and ``html``). Additional input columns never cause
name collisions. The rest of the library does not depend on this package.
"""
