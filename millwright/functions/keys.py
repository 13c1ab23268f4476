"""Normal forms of grouping keys, to find spellings that split one key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: Java's \s plus the no-break and other Unicode spaces.
_SPACE = r"[\s\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


def normal_form(value: Column) -> Column:
    """Trim Unicode white space, fold inner runs to one space, lower-case."""
    trimmed = F.regexp_replace(value, f"^{_SPACE}+|{_SPACE}+$", "")
    return F.lower(F.regexp_replace(trimmed, f"{_SPACE}+", " "))
