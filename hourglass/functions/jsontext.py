"""Checks on raw JSON text lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\x0b\f\r"


def strip_space(line) -> Column:
    """Remove surrounding white space (spaces, tabs, CR, LF and other controls).

    Trimming looks at the ends only, where a pattern would search the whole line.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_blank(line) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return ~c.rlike(r"\S")


def is_json_object(line) -> Column:
    """True when the text, trimmed, is one complete JSON object and nothing else.

    Placed in brackets, the text must be an array of one element, which rejects
    cut text and anything before or after the object.  The second parse accepts
    no quotes but double ones.
    """
    t = strip_space(line)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    strict = F.from_json(t, "bad string", {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "bad"})
    return F.coalesce(t.startswith("{") & alone & strict["bad"].isNull(), F.lit(False))
