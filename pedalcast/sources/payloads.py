"""Parsing of raw JSON bodies: weather payloads and reviewer replies.

Bodies are parsed with Spark's JSON reader in strict mode: single quotes,
code fences, prose and trailing text are rejected, as a standard JSON parser
would. A body that is not a JSON object keeps its text in a corrupt-record
field, so "not an object" and "an object without the key" stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
STRICT_JSON = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}

# Arrays of the 'daily' object of a weather payload, in their order of use.
DAILY_ARRAYS = (
    "time",
    "temperature_2m_mean",
    "precipitation_sum",
    "rain_sum",
    "snowfall_sum",
    "weather_code",
)
_DAILY_TYPES = {
    "time": "array<string>",
    "temperature_2m_mean": "array<double>",
    "precipitation_sum": "array<double>",
    "rain_sum": "array<double>",
    "snowfall_sum": "array<double>",
    "weather_code": "array<double>",  # some bodies write codes as 3.0
}
DAILY_SCHEMA = (
    "daily struct<" + ", ".join(f"{k}: {v}" for k, v in _DAILY_TYPES.items()) + f">, {CORRUPT} string"
)


def looks_like_object(body: Column) -> Column:
    """The whole text, blanks and line ends aside, is one brace-delimited value."""
    t = F.btrim(body, F.lit(" \t\r\n"))
    return t.startswith("{") & t.endswith("}")


def parse_strict(body: Column, schema: str) -> Column:
    """The one JSON value of a text, NULL if there is none, more than one or anything behind it.

    Spark's reader stops after the first value, so the text is read as the
    only element of a list.
    """
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<struct<{schema}>>", STRICT_JSON)
    return F.when(F.size(values) == 1, values[0])


def is_json_object(parsed: Column, body: Column) -> Column:
    return parsed.isNotNull() & parsed[CORRUPT].isNull() & looks_like_object(body)


def parse_weather(payloads: DataFrame) -> DataFrame:
    """Payload rows with the parsed 'daily' object and the rule each breaks.

    ``problem`` is NULL for a valid payload, else one of 'not_json_object',
    'no_daily_object', 'missing_array' or 'unequal_lengths'.
    """
    j = parse_strict(F.col("body"), DAILY_SCHEMA)
    parsed = payloads.withColumn("_j", j)
    daily = F.col("_j.daily")
    arrays = [daily[a] for a in DAILY_ARRAYS]
    any_missing = None
    for a in arrays:
        any_missing = a.isNull() if any_missing is None else (any_missing | a.isNull())
    sizes = [F.size(a) for a in arrays]
    unequal = F.greatest(*sizes) != F.least(*sizes)
    problem = (
        F.when(~is_json_object(F.col("_j"), F.col("body")), "not_json_object")
        .when(daily.isNull(), "no_daily_object")
        .when(any_missing, "missing_array")
        .when(unequal, "unequal_lengths")
    )
    return parsed.withColumn("problem", problem).withColumn("daily", daily).drop("_j")


def flatten_daily(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array index of valid payloads: ``keep`` columns, date and measures."""
    zipped = F.arrays_zip(*[F.col("daily")[a].alias(a) for a in DAILY_ARRAYS])
    return (
        parsed.where(F.col("problem").isNull())
        .select(*keep, F.inline(zipped))
        .withColumn("weather_date", F.to_date("time"))
        .withColumn("weather_code", F.col("weather_code").cast("int"))
        .drop("time")
    )


REPLY_SCHEMA = f"decision string, reason string, {CORRUPT} string"
REPLY_BOOL_SCHEMA = f"decision boolean, reason boolean, {CORRUPT} string"
