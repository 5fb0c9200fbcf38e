"""Column expressions that turn feed text into typed values.

All of these are built-in Spark expressions and run on the executors.
``parse_text_columns`` puts the measures of a line into one array and applies
the same few expressions to each of its cells. Written out for every measure,
they would make one generated method that is too long for Java to compile, and
an interpreted line takes many times as long.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens import presets

# White space removed from both ends of text.
SPACE_CHARS = " \t\n\r\x0b\x0c"
# After commas are removed: one optional leading '$', a decimal or exponent
# number (group 1), and an optional trailing '%' (group 2).
NUMBER_TEXT_PATTERN = r"^\$?([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(%?)$"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(c, F.lit(SPACE_CHARS))


def is_missing_token(trimmed: Column) -> Column:
    """True when trimmed text is empty or a 'no value' token (any case)."""
    return F.lower(trimmed).isin(*presets.MISSING_TOKENS)


def _bare_number(trimmed: Column) -> Column:
    """Trimmed measure text without commas and without one leading '$'."""
    no_commas = F.replace(trimmed, F.lit(","), F.lit(""))
    return F.when(no_commas.startswith("$"), no_commas.substr(F.lit(2), F.length(no_commas))).otherwise(no_commas)


def _number_value(bare: Column) -> Column:
    """The value of bare number text; a trailing '%' divides by 100.

    Only digits, '.', signs and exponent letters get to the cast, which rejects any malformed arrangement of them.
    Together they accept exactly what ``NUMBER_TEXT_PATTERN`` accepts.
    """
    def number(text: Column) -> Column:
        return F.when(text.rlike(r"^[0-9.eE+-]*[0-9.]\z"), text.try_cast("double"))

    return F.when(bare.endswith("%"), number(bare.substr(F.lit(1), F.length(bare) - 1)) / F.lit(100.0)) \
        .otherwise(number(bare))


def _integral(value: Column) -> Column:
    return F.when((value % F.lit(1.0)) == F.lit(0.0), value.try_cast("long"))


def parse_number(c: Column) -> Column:
    """Parse measure text to a double, or null when it is not a number.

    Trims white space; missing tokens give null; one leading '$' and every
    comma are dropped; a trailing '%' divides by 100; then only a decimal or
    exponent number is accepted.
    """
    return _number_value(_bare_number(trim_space(c)))


def parse_count(c: Column) -> Column:
    """Parse measure text to a whole count (long); null unless the number is integral."""
    return _integral(parse_number(c))


def parse_measure(name: str, c: Column | None = None) -> Column:
    """Parse one of the 25 measures by its declared type."""
    c = F.col(name) if c is None else c
    return parse_count(c) if name in presets.COUNT_MEASURES else parse_number(c)


def clean_category(c: Column) -> Column:
    """Trim a category; empty becomes null and case is kept."""
    t = trim_space(c)
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def parse_text_columns(df: DataFrame, measures: list[str], categories: list[str],
                       keep: list[Column], bad_col: str | None = "bad_cells") -> DataFrame:
    """Parse measure and category text columns of ``df``, the measures as one array.

    ``keep`` are extra columns carried through unchanged (they must be plain
    column references or cheap expressions). With ``bad_col`` set, adds the
    number of measure cells whose text is neither missing nor parsable.
    """
    trimmed = df.select(*keep, *[clean_category(F.col(c)).alias(c) for c in categories],
                        F.transform(F.array(*measures), trim_space).alias("__texts"))
    values = trimmed.withColumn("__values", F.transform(F.transform("__texts", _bare_number), _number_value))
    typed = []
    for i, m in enumerate(measures):
        value = F.col("__values")[i]
        typed.append((_integral(value) if m in presets.COUNT_MEASURES else value).alias(m))
    if bad_col:
        # A count that isn't whole has no value either.
        whole = F.array(*[F.lit(m in presets.COUNT_MEASURES) for m in measures])
        cells = F.arrays_zip(F.col("__texts").alias("text"), F.col("__values").alias("value"), whole.alias("whole"))
        bad = F.filter(cells, lambda c: (c["value"].isNull() | (c["whole"] & _integral(c["value"]).isNull()))
                       & c["text"].isNotNull() & ~is_missing_token(c["text"]))
        typed.append(F.size(bad).alias(bad_col))
    return values.select(*[c for c in trimmed.columns if c != "__texts"], *typed)


def standard_column_name(c: Column) -> Column:
    """Standardise a header: lower-case, spaces to '_', then keep only [a-z0-9_]."""
    return F.regexp_replace(F.replace(F.lower(c), F.lit(" "), F.lit("_")), r"[^a-z0-9_]", "")


def standardize_name(text: str) -> str:
    """The same standardisation for a Python string (used to rename DataFrame columns)."""
    return re.sub(r"[^a-z0-9_]", "", text.lower().replace(" ", "_"))
