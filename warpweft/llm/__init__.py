"""Operators that turn raw documents into training data for language models.

Unless stated otherwise, documents are rows with ``doc_id`` and ``text`` columns. Null text is treated as
empty, invalid UTF-8 bytes are decoded as U+FFFD, and text is never truncated.
Per-document operators return a ``Column``, which avoids name collisions with a table's existing columns.
The rest of the library does not depend on this package.
"""
