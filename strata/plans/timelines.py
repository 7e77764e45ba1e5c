"""Indicator values in time: what was known at a moment, and what held together.

Deliveries revise earlier ones, so every value has a time from which on it was
the delivered one. These plans join feeds on those times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans import audits, health

DOCUMENT = ("landing_file", "landed_at")

# Development indicators whose versions are compared with those of life expectancy.
COMPARED_INDICATORS = ("NY.GDP.PCAP.CD", "BX.TRF.PWKR.CD.DT", "EN.ATM.CO2E.LF.ZS", "GFDD.OI.02", "SE.TER.GRAD.HL.ZS")


def deaths_panel_as_known(gho: DataFrame, wdi: DataFrame, docs: DataFrame) -> DataFrame:
    """Deaths of each landed document with the indicator values in force at that moment.

    An indicator's value for a country and year is the average of the rows of its
    newest delivery that landed at or before the document, NULL when none had.
    Deliveries and documents of a country-year are put in one order of arrival, and
    the last value of each indicator is carried forward along it: one shuffle, and
    no pairs of deliveries and documents are ever built.
    """
    clean = [health.clean_who(gho, keep=("landed_at",)), health.clean_world_bank(wdi, keep=("landed_at",))]
    rows = clean[0].unionByName(clean[1]).where("Country is not null")
    names = [name for _, name in health.GOLD_NAMES]
    means = [F.avg(F.when(F.col("Indicator") == code, F.col("Value").cast("double"))).alias(name) for code, name in health.GOLD_NAMES]
    rows = rows.where(F.col("Indicator").isin([code for code, _ in health.GOLD_NAMES]))
    values = rows.groupBy(F.col("Country").alias("Country_Code"), "Year", "landed_at").agg(*means)
    deaths = health.clean_overdoses(docs, keep=DOCUMENT)
    both = deaths.withColumn("asks", F.lit(True)).unionByName(values.withColumn("asks", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("Country_Code", "Year").orderBy("landed_at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    known = both.withColumns({name: F.last(name, ignorenulls=True).over(so_far) for name in names})
    return known.where("asks").select(*deaths.columns, *names)


def value_versions_in_force_together(gho: DataFrame, wdi: DataFrame) -> DataFrame:
    """Periods in which a version of life expectancy and one of a development indicator of a country-year both held.

    Versions hold from their first delivery up to the next state's; those that only
    touch, or last no time, do not meet.
    """
    history = audits.indicator_observation_history(gho, wdi).where("published")
    side = lambda name: F.struct("valid_from", "valid_to", F.col("values")).alias(name)
    life = history.where((F.col("feed") == "who") & (F.col("Indicator") == health.LIFE_EXPECTANCY))
    life = life.where(F.col("SEX_CODE").isNull() | (F.col("SEX_CODE") == health.BOTH_SEXES)).select("Country", "Year_text", side("life"))
    other = history.where((F.col("feed") == "wdi") & F.col("Indicator").isin(*COMPARED_INDICATORS))
    both = life.join(other.select("Country", "Year_text", "Indicator", side("other")), ["Country", "Year_text"])
    both = both.select(
        "Country", "Year_text", "Indicator", F.col("life.values").alias("life_expectancy_values"),
        F.col("other.values").alias("indicator_values"), F.greatest("life.valid_from", "other.valid_from").alias("held_from"),
        F.least("life.valid_to", "other.valid_to").alias("held_to"),
    )
    return both.where("held_to is null or held_from < held_to")
