"""Label normalisation: raw class text to a benign and an attack class.

Sensors and analysts spell the benign class in many ways.  After removing
surrounding white space and upper-casing, these spellings mean benign
traffic; every other value, including empty text and null, is an attack.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Upper-cased spellings of the benign class.
BENIGN_SPELLINGS = ("BENIGN", "NORMAL", "BENIGNO")

NEGATIVE = "BENIGN"
ATTACK = "ATTACK"
MALICIOUS = "MALICIOUS"

# Spaces, tabs, carriage returns, newlines, vertical tabs and form feeds.
_SPACE_CHARS = " \t\r\n\x0b\f"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove surrounding white space (all of ``_SPACE_CHARS``, not only spaces)."""
    return F.trim(_col(c), F.lit(_SPACE_CHARS))


def canonical_label(c) -> Column:
    """Stripped and upper-cased label text; null stays null."""
    return F.upper(strip_space(c))


def is_benign_text(c) -> Column:
    """True when the canonical text is a benign spelling; null for null input."""
    return canonical_label(c).isin(*BENIGN_SPELLINGS)


def normalized_label(c, negative: str = NEGATIVE, positive: str = ATTACK) -> Column:
    """The negative label for benign spellings, else the positive label (nulls too)."""
    return F.when(is_benign_text(c), F.lit(negative)).otherwise(F.lit(positive))


def attack_flag(c) -> Column:
    """1 for rows whose label normalises to the attack class, else 0."""
    return F.when(is_benign_text(c), F.lit(0)).otherwise(F.lit(1))


def attack_type(c) -> Column:
    """Canonical attack name, or null for benign, empty and null labels."""
    canon = canonical_label(c)
    return F.when(canon.isin(*BENIGN_SPELLINGS) | (canon == ""), F.lit(None).cast("string")) \
        .otherwise(canon)
