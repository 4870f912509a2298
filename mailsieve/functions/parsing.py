"""Line grammars of the raw inputs, as Spark column expressions.

Every parse is guarded: a line that does not fit its grammar yields NULLs and
a reason instead of failing the job, so bad lines can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# In text without empty fields, what keeps a field from being an integer: another
# character, a sign without a digit after it, or one inside a field.
NOT_INTEGERS_PATTERN = r"[^0-9 +-]|[+-](?![0-9])|[0-9+-][+-]"

# A decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Java's text forms of special doubles, as stored model files write them.
NAN_TEXT = "NaN"


def rtrim_spaces(line: Column) -> Column:
    """Drop trailing space characters only (tabs and carriage returns stay)."""
    return F.rtrim(line)


def is_blank(line: Column) -> Column:
    """Empty or only spaces."""
    return rtrim_spaces(line) == ""


def count_line_reason(raw: Column, text: Column, valid: Column) -> Column:
    """Why a non-blank count line is invalid, or NULL when it is ``valid``."""
    return F.when(
        ~valid,
        F.when(raw.contains("\r"), F.lit("carriage return"))
        .when(raw.contains("\t"), F.lit("tab separator"))
        .when(text.startswith(" "), F.lit("leading space"))
        .when(text.contains("  "), F.lit("doubled space"))
        .when(text.rlike(NOT_INTEGERS_PATTERN), F.lit("field is not an integer"))
        .otherwise(F.lit("integer out of 32-bit range")),
    )


def decimal_field(text: Column) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else NULL."""
    t = trim_white(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def trim_white(text: Column) -> Column:
    """Strip spaces, tabs and carriage returns from both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def java_double(text: Column) -> Column:
    """Parse a double written by the JVM; NaN becomes NULL, infinities stay."""
    t = F.trim(text)
    return F.when(t == NAN_TEXT, F.lit(None).cast("double")).otherwise(t.try_cast("double"))
