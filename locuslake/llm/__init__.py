"""Text preprocessing for language model training. Nothing else in the library depends on this.

Document operators read the `doc_id` and `text` columns and ignore all others, regardless of name.
Each has its own output schema; the `drop_*` and `remove_*` filters preserve the input schema.
"""
