"""Text tidying: the one rule every job uses to compare city, carrier, mode and status names.

A tidy value is Unicode NFC, has no outer white space, has single spaces inside, and every
word is capitalised with the rest in lower case. Case, padding and composed-versus-decomposed
accents therefore never decide whether two names match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tardy.functions.util import as_col


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of a string column; NULL stays NULL.

    Spark has no built-in normaliser, so this calls ICU4J's static composer, which ships with
    Spark for collation support, through the JVM-side ``reflect`` function. It stays in the
    JVM (no Python worker round trip). ASCII text, with as many bytes as characters, is in NFC
    already and is passed on without a call.
    """
    c = as_col(c)
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))
    return F.when(F.octet_length(c) > F.char_length(c), composed).otherwise(c)


def tidy(c: Column | str) -> Column:
    """The tidy form of a text column (NFC, trimmed, single-spaced, each word capitalised)."""
    c = as_col(c)
    squeezed = F.trim(F.regexp_replace(nfc(c), r"\s+", " "))
    return F.initcap(squeezed)


def is_untidy(c: Column | str) -> Column:
    """True for a non-NULL value that tidying would change."""
    c = as_col(c)
    return c.isNotNull() & (tidy(c) != c)
