"""Readers of the input tables and streams."""

from postwave.sources.tables import (
    read_feed_messages, read_lexicon, read_post_store, read_statuses, read_training_texts,
    table_path,
)

__all__ = [
    "read_feed_messages", "read_lexicon", "read_post_store", "read_statuses",
    "read_training_texts", "table_path",
]
