"""Behavior codes and their normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four behavior codes: view, favorite, add to cart, purchase.
BEHAVIORS = ("pv", "fav", "cart", "buy")

# ASCII white space removed around a behavior: space, tab, CR and LF.
_ASCII_SPACE = " \t\r\n"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def normalize_behavior(col: Column | str) -> Column:
    """Trim ASCII white space and lower-case ASCII letters only.

    Other characters (no-break spaces, full-width letters) are left alone, so
    such spellings stay invalid instead of being folded into a known code.
    """
    c = F.col(col) if isinstance(col, str) else col
    folded = F.translate(F.btrim(c, F.lit(_ASCII_SPACE)), _ASCII_UPPER, _ASCII_LOWER)
    # Most rows already hold a clean code; skip the string work for them.
    return F.when(c.isin(*BEHAVIORS), c).otherwise(folded)


def is_behavior(col: Column | str) -> Column:
    """True when an already normalized behavior is one of the four codes."""
    return (F.col(col) if isinstance(col, str) else col).isin(*BEHAVIORS)
