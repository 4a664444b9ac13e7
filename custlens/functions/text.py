"""Text cleaning rules for hand-typed names.

All rules are built-in Column expressions, so they run inside whole-stage
code generation.  There is deliberately no width folding: full-width letters
stay distinct from their ASCII look-alikes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two space characters typists put inside names: ASCII space and the
# ideographic space U+3000.
SPACES = " 　"


def remove_spaces(c: Column | str) -> Column:
    """Remove every ASCII and ideographic space, inner ones included."""
    return F.translate(_col(c), SPACES, "")


def clean_item_name(c: Column | str) -> Column:
    """Upper-case a product name, then remove every space; nulls stay null."""
    return remove_spaces(F.upper(_col(c)))


def is_ascii_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits (full-width digits do not count)."""
    return _col(c).rlike(r"^[0-9]+\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
