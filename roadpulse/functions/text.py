"""Text normalisation of incident fields, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_CORRIDOR = "Non-corridor"
OTHERS = "others"

# Display labels that differ from the generic title-case fallback, by cleaned cause key.
CAUSE_LABELS = {
    "others": "Other",
    "pot_holes": "Pothole",
    "water_logging": "Water-logging",
    "vip_movement": "VIP Movement",
    "test_demo": "Test / Demo",
}


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    return F.coalesce(c.rlike(r"^\s*$"), F.lit(True))


def clean_cause(c: Column) -> Column:
    """Null becomes 'others'; strip white space; any casing of 'debris' becomes 'debris'."""
    stripped = strip_ws(c)
    return (
        F.when(c.isNull(), F.lit(OTHERS))
        .when(F.lower(stripped) == F.lit("debris"), F.lit("debris"))
        .otherwise(stripped)
    )


def clean_corridor(c: Column) -> Column:
    """Null or empty becomes the 'Non-corridor' sentinel; no trimming."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit(NON_CORRIDOR)).otherwise(c)


def title_fallback(c: Column) -> Column:
    """Underscores to spaces, then a letter is upper case when it starts the text
    or follows a non-letter, else lower case."""
    chars = F.split(F.regexp_replace(c, "_", " "), "")
    titled = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.element_at(chars, i).rlike(r"^\p{L}$"), F.upper(ch)
        ).otherwise(F.lower(ch)),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(titled, ""))


def cause_label(c: Column) -> Column:
    """Display label of a cleaned cause: the fixed list, else the title-case fallback."""
    expr = None
    for key, label in CAUSE_LABELS.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(key), F.lit(label))
    return expr.otherwise(title_fallback(c))


def short_address(c: Column) -> Column:
    """First two comma-separated parts, each stripped, joined by ', '."""
    parts = F.slice(F.split(c, ","), 1, 2)
    return F.array_join(F.transform(parts, strip_ws), ", ")
