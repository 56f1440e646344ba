"""Column expressions shared by the operators (all built-in, JVM-side)."""

from tagtally.functions.tags import clean_tag_line, line_words, tags_as_text
from tagtally.functions.guards import has_blank, rejection_reason

__all__ = ["clean_tag_line", "line_words", "tags_as_text", "has_blank", "rejection_reason"]
