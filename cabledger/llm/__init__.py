"""Text corpus preparation for language model training. See README.md in this package.

Unless documented otherwise, operators read only the ``doc_id`` and ``text`` columns, so other
columns may have any name. Null text is treated as an empty string.
"""
