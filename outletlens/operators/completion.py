"""Fill missing measures, so that no outlet drops out of the feature matrix."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens import presets
from outletlens.functions.quantiles import exact_quantile_values, exact_quantiles
from outletlens.operators.harmonize import rate_as_fraction
from outletlens.session import cut_lineage

KEY = presets.KEY
SOURCES = ["from_history", "from_segment", "from_all"]


def last_known_measures(months: DataFrame) -> DataFrame:
    """Each outlet's latest non-null value of every measure, rates as fractions; ``months`` has one row per outlet and month."""
    values = {m: rate_as_fraction(F.col(m)) if m in presets.RATE_COLUMNS else F.col(m) for m in presets.MEASURES}
    return months.groupBy(KEY).agg(*[F.max_by(v, F.when(v.isNotNull(), F.col("as_of"))).alias(f"last_{m}") for m, v in values.items()])


def _as_sent_type(measure: str, value: Column) -> Column:
    """Order counts stay whole numbers: halves go to the even neighbour."""
    return F.rint(value).cast("long") if measure in presets.COUNT_MEASURES else value


def complete_measures(table: DataFrame, months: DataFrame) -> DataFrame:
    """``table`` with every null measure filled, and how many values came from each source.

    A null takes the outlet's value of its latest earlier month that has one, else the median of its segment, else the
    median of all outlets; without any value it stays null. Medians cover the values of ``table`` only.
    ``months`` holds one row per outlet and month; the latest one is the row in ``table``, so it fills nothing.
    """
    specs = [(f"segment_{m}", m, 0.5) for m in presets.MEASURES]
    segments = cut_lineage(exact_quantiles(table.where("segment is not null"), specs, ["segment"]))
    overall = exact_quantile_values(table, [(m, m, 0.5) for m in presets.MEASURES])
    joined = table.join(last_known_measures(months), KEY, "left").join(segments, "segment", "left")
    filled, origins = {}, {source: [] for source in SOURCES}
    for m in presets.MEASURES:
        choices = [F.col(m), F.col(f"last_{m}"), _as_sent_type(m, F.col(f"segment_{m}")),
                   _as_sent_type(m, F.lit(overall[m]).cast("double"))]
        filled[m] = F.coalesce(*choices)
        for i, source in enumerate(SOURCES, 1):
            first = reduce(Column.__and__, [c.isNull() for c in choices[:i]]) & choices[i].isNotNull()
            origins[source].append(first.cast("int"))
    return joined.select(*[filled.get(c, F.col(c)).alias(c) for c in table.columns],
                         *[reduce(Column.__add__, counts).alias(source) for source, counts in origins.items()])
