"""Guards the pair counts apply before expanding a game.

Both pair counts skip a game that lists a blank developer (the drop always
looks at ``developer``, also when publishers are counted).  A game that the
expansion cannot handle -- a missing entity list, missing tags beside a
non-empty entity list, or a null entity name that would form a pair -- is set
aside with a reason instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_blank(names: Column | str) -> Column:
    """True when the array holds an element exactly equal to ``""``.

    Never null: a null array, or null elements without a blank, give False.
    """
    return F.coalesce(F.array_contains(_col(names), F.lit("")), F.lit(False))


def rejection_reason(entity: str, tags: str = "tags") -> Column:
    """Why a game cannot be expanded into (entity, tag) pairs, or null.

    Reasons, checked in order: ``missing_<entity>`` when the entity array is
    null; ``missing_tags`` when the entity array is non-empty and tags is
    null; ``null_<entity>`` when both arrays are non-empty and the entity
    array holds a null element.  Empty arrays are not defects.
    """
    names = F.col(entity)
    tag_list = F.col(tags)
    has_names = F.size(names) > 0
    return (
        F.when(names.isNull(), F.lit(f"missing_{entity}"))
        .when(has_names & tag_list.isNull(), F.lit("missing_tags"))
        .when(
            has_names & (F.size(tag_list) > 0) & F.exists(names, lambda x: x.isNull()),
            F.lit(f"null_{entity}"),
        )
    )
