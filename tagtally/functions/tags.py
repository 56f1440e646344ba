"""Tag lines and words.

The word counts work on a game's tags rendered as one text line, cleaned of
document markup, then cut at single spaces.  Cutting at single spaces keeps
leading and inner empty pieces (two spaces in a row give an empty word) while
trailing spaces are trimmed first, so no trailing empty piece appears.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text deleted from a tag line, in this order: document markup left by the
# rendering of a catalog document, then the field label of the tags.
MARKUP_WORDS = ("Document", "tags=")
# Punctuation deleted from a tag line, also inside tag values.
MARKUP_CHARS = ",[]{}"
# How a null tag element is rendered in a tag line.
NULL_TAG_TEXT = "null"


def tags_as_text(tags: Column | str) -> Column:
    """Tag elements joined with single spaces; a null element becomes ``null``.

    A null array yields null.
    """
    return F.array_join(tags, " ", NULL_TAG_TEXT)


def clean_tag_line(tags: Column | str) -> Column:
    """The cleaned tag line of a tags array (null for a null array).

    Deletes every ``Document``, then every ``tags=``, then every character of
    ``,[]{}``, then trailing spaces.  Leading and inner spaces stay.
    """
    line = tags_as_text(tags)
    for word in MARKUP_WORDS:
        line = F.replace(line, F.lit(word), F.lit(""))
    line = F.translate(line, MARKUP_CHARS, "")
    return F.rtrim(line)


def line_words(line: Column | str) -> Column:
    """The pieces of a cleaned line cut at every single space."""
    return F.split(line, " ", -1)
