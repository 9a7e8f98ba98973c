"""Request texts for the text-generation service, built from a title line's raw fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request templates; {T} title, {Y} start year, {R} runtime, all as raw text.
PLOT_TEMPLATE = "Give me a roughly 100 words plot of the {T} from {Y} that has a duration of {R} minutes"
AWARDS_TEMPLATE = (
    "Did the movie {T} from {Y} with a runtime of {R} win any awards? "
    "Please only answer with Yes if it won any awards or with No if it did not."
)


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("None"))


def _fill(template: str, values: dict[str, Column]) -> Column:
    parts: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            parts.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            parts.append(F.lit(rest[:start]))
        parts.append(values[rest[start + 1 : end]])
        rest = rest[end + 1 :]
    return F.concat(*parts)


def plot_prompt(title="primaryTitle", year="startYear", runtime="runtimeMinutes") -> Column:
    """The plot request; NULL values are written as None."""
    return _fill(PLOT_TEMPLATE, {"T": _text(title), "Y": _text(year), "R": _text(runtime)})


def awards_prompt(title="primaryTitle", original="originalTitle", year="startYear", runtime="runtimeMinutes") -> Column:
    """The awards question; the original title stands in for a NULL primary title."""
    t = F.coalesce(F.col(title) if isinstance(title, str) else title, F.col(original) if isinstance(original, str) else original)
    return _fill(AWARDS_TEMPLATE, {"T": _text(t), "Y": _text(year), "R": _text(runtime)})
