"""Text expressions: case folding, slugs and message templates."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit, lower, translate, when

_LATIN1_CAPITALS = "".join(
    letter for letter in map(chr, range(256)) if letter != letter.lower()
)


def lower_case(column: str) -> Column:
    """Convert Unicode text to lowercase.

    Latin-1 text goes through ``translate``, because the first call to Spark's ``lower`` in a JVM
    spends seconds loading case-mapping tables that most codes and names never need.
    """
    latin1_lower = translate(column, _LATIN1_CAPITALS, _LATIN1_CAPITALS.lower())
    return when(col(column).rlike(r"[^\x00-\xff]"), lower(column)).otherwise(
        latin1_lower
    )


def slug(column: str) -> Column:
    """Slugify text by lowercasing it, replacing spaces with hyphens and removing apostrophes."""
    return translate(lower_case(column), " '", "-")


def render_template(template: str) -> Column:
    """Replace each ``{column}`` placeholder with that column's value; return null if any value is null."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if column:
            parts.append(expr(f"cast({column} as string)"))
    return concat(*parts)


def render_first_match(rules: dict[str, str]) -> Column:
    """Render the template of the first rule whose SQL condition is true, or return null if none matches."""
    (template, condition), *remaining_rules = rules.items()
    case_expr = when(expr(condition), render_template(template))
    for template, condition in remaining_rules:
        case_expr = case_expr.when(expr(condition), render_template(template))
    return case_expr
