"""String helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(text: Column) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter; lower the rest.

    ``O'DWYER tea-tree (dc)`` becomes ``O'Dwyer Tea-Tree (Dc)``.  Spark's
    ``initcap`` only capitalises after white space, so the rule is applied
    per character with array higher-order functions (still JVM-side).
    """
    chars = F.split(F.lower(text), "")
    titled = F.transform(
        chars,
        lambda c, i: F.when(
            (i == 0) | ~F.coalesce(F.get(chars, i - 1).rlike(r"\A\p{L}\z"), F.lit(False)),
            F.upper(c),
        ).otherwise(c),
    )
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(titled, ""))


def literal_contains(haystack: Column, needle: str) -> Column:
    """Case-insensitive literal substring test; null text counts as empty."""
    return F.lower(F.coalesce(haystack, F.lit(""))).contains(needle.lower())
