"""Name normalisation used to link meter feeds to the building register."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column) -> Column:
    """Normalised join key of a free-text building or site name.

    In order: trim spaces, lower-case, turn ``&`` into `` and ``, turn every
    character other than a-z, 0-9 and space into a space, then collapse runs of
    white space into one space. There is no final trim, so ``"Hall."`` keys as
    ``"hall "`` and does not meet ``"Hall"``; this keeps the register's own
    matching rule. Null stays null.
    """
    key = F.lower(F.trim(name))
    key = F.regexp_replace(key, "&", " and ")
    key = F.regexp_replace(key, "[^a-z0-9 ]", " ")
    return F.regexp_replace(key, "\\s+", " ")


def strict_name_key(name: Column) -> Column:
    """``name_key`` trimmed once more, with an empty key turned into null.

    Matches ``"North Hall."`` with ``"North Hall"`` and stops blank names from
    matching each other.
    """
    key = F.trim(name_key(name))
    return F.when(key != "", key)
