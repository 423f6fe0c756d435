"""Validation and parsing of comma-separated lines from the streaming input directory.

Each line has twelve fields: a timestamp string, seven measures and four calendar columns. Fields
are mapped by position, not by header, and extra fields are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions import parsing
from meterworks.schema import CALENDAR_COLUMNS, FEATURES, MEASURES, MODEL_COLUMNS, POWER

_POSITIONS = {
    name: position for position, name in enumerate(("ts_text", *MODEL_COLUMNS), start=1)
}

# Fast path: nearly all lines match, and a match is valid. Only the rest need per-field validation.
_WELL_FORMED_LINE_PATTERN = "[^,]*,[^,]*" + r",-?\d\d?\d?\.\d+" * 6 + r",\d\d?" * 4


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``bad_position``, the 1-based position of the first unparseable feature, or null.

    ``source_file`` is retained only for invalid lines because it is longer than the line itself.
    """
    bad_position = F.when(
        parsing.matches(F.col("line_text"), _WELL_FORMED_LINE_PATTERN), None
    )
    for name in FEATURES:
        field = F.split_part("line_text", F.lit(","), F.lit(_POSITIONS[name]))
        is_valid = (
            parsing.is_integer(field)
            if name in CALENDAR_COLUMNS
            else parsing.is_decimal(field, " ")
        )
        bad_position = bad_position.when(~is_valid, _POSITIONS[name])
    return lines_df.withColumn("bad_position", bad_position).withColumn(
        "source_file", F.when(F.isnotnull("bad_position"), F.col("source_file"))
    )


def parse_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Parse lines whose features are all valid into twelve columns. Power may still be null."""

    def get_field(name: str) -> Column:
        return F.get("cells", _POSITIONS[name] - 1)

    return _split_fields(validated_df.filter(F.isnull("bad_position"))).select(
        F.nullif(get_field("ts_text"), F.lit("")).alias("ts_text"),
        parsing.parse_decimal(get_field(POWER), " ").alias(POWER),
        *(get_field(name).try_cast("double").alias(name) for name in MEASURES[1:]),
        *(get_field(name).try_cast("int").alias(name) for name in CALENDAR_COLUMNS),
    )


def get_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return invalid lines, each with a ``reason``: 'short_line', 'empty' or 'malformed'."""
    field = F.get("cells", F.col("bad_position") - 1)
    reason = (
        F.when(field.isNull(), "short_line")
        .when(F.trim(field) == "", "empty")
        .otherwise("malformed")
    )
    invalid_df = _split_fields(validated_df.filter(F.isnotnull("bad_position")))
    return invalid_df.withColumn("reason", reason).drop("cells")


def _split_fields(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("cells", F.split("line_text", ",", len(_POSITIONS) + 1))
