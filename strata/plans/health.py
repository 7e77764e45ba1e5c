"""Cleaning rules and panels for the country-by-year health indicators.

Three feeds arrive: rows of an indicator export (``who``), per-country rows of
development indicators (``wdi``) and JSON documents of deaths by cause
(``overdoses``). The functions here turn their raw (bronze) rows into the long
panel ``(Indicator, Country, Year, Value)``, the deaths table by country and
year, and the two gold panels. None of them shuffles except where a key must
be brought together (distinct, pivot, latest revision, join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.payloads import ENTITY_MAP, VARIABLE_MAP, parse_json_map
from strata.functions.values import (
    contains_any,
    ends_with_any,
    lenient_float,
    lenient_int,
    lenient_long,
    starts_with_any,
    year_span,
    year_tokens,
)
from strata.operators.filters import (
    drop_tag_rows,
    exclude_patterns,
    exclude_value,
    filter_in,
    filter_not_null,
    filter_range,
    keep_null_or_value,
    keep_value,
)
from strata.operators.nested import explode_map, zip_explode
from strata.operators.relational import latest_per_key, pivot_avg

# Years kept in the silver panels, inclusive.
YEAR_MIN, YEAR_MAX = 2000, 2018

# Indicator export rules: the status kept, the sex code kept besides NULL, and
# the one indicator dropped.
PUBLISHED = "PUBLISHED"
BOTH_SEXES = "BTSX"
WHO_DROPPED_CODE = "WHOSIS_000015"

# Development-indicator exclusion rules, first match wins: (rule, prefixes, suffixes, substrings).
WDI_EXCLUSION_RULES = (
    ("close_to_target", ("SP.DYN.LE", "SP.DYN.AMRT", "SP.DYN.TO"), (), ()),
    ("split_by_sex", (), (".FE", ".MA"), (".FE.", ".MA.")),
    ("local_currency", ("PA.", "PX."), (".CN", ".KN"), ()),
)

# Deaths datasets carried into silver, with their column names, in output order.
DEATH_COLUMNS = (
    ("Cocaine use disorders", "Cocaine_Deaths"),
    ("Drug use disorders", "Illicit_Drug_Deaths"),
    ("Opioid use disorders", "Opioids_Deaths"),
    ("Alcohol use disorders", "Alcohol_Deaths"),
    ("Other drug use disorders", "Other_Illicit_Deaths"),
    ("Amphetamine use disorders", "Amphetamine_Deaths"),
)

# Indicators selected for the gold panels, and their readable names in the
# joined gold table (WHS9_93 is pivoted but not carried into the join).
SELECTED_INDICATORS = (
    "WHOSIS_000001",
    "WHOSIS_000004",
    "WHS7_156",
    "WHS9_93",
    "NY.GDP.PCAP.CD",
    "BX.TRF.PWKR.CD.DT",
    "EN.ATM.CO2E.LF.ZS",
    "GFDD.OI.02",
    "HWF_0001",
    "SE.TER.GRAD.HL.ZS",
)
GOLD_NAMES = (
    ("WHOSIS_000001", "Life_Expectancy"),
    ("WHOSIS_000004", "Adult_Mortality_Rate"),
    ("WHS7_156", "Health_Expenditure"),
    ("NY.GDP.PCAP.CD", "GDP_Capita"),
    ("BX.TRF.PWKR.CD.DT", "Remittances"),
    ("EN.ATM.CO2E.LF.ZS", "Emissions_Fuel"),
    ("GFDD.OI.02", "Bank_Deposit"),
    ("HWF_0001", "Medical_Doctors"),
    ("SE.TER.GRAD.HL.ZS", "University_Graduates"),
)
LIFE_EXPECTANCY = "WHOSIS_000001"

# Columns of the export that identify one observation (besides its value).
WHO_NATURAL_KEY = (
    "GHO_CODE",
    "COUNTRY_CODE",
    "YEAR_CODE",
    "SEX_CODE",
    "AGEGROUP_CODE",
    "GHECAUSES_CODE",
    "CHILDCAUSE_CODE",
    "GBDCHILDCAUSES_CODE",
    "WORLDBANKINCOMEGROUP_CODE",
    "REGION_CODE",
)

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("Indicator", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Value", T.FloatType()),
    ]
)
PANEL_COLUMNS = tuple(f.name for f in PANEL_SCHEMA.fields)
PANEL_KEYS = ("Indicator", "Year", "Country")

DESCRIPTION_SCHEMA = T.StructType(
    [T.StructField("Indicator", T.StringType()), T.StructField("Description", T.StringType())]
)

DEATHS_SCHEMA = T.StructType(
    [
        T.StructField("Country_Name", T.StringType()),
        T.StructField("Country_Code", T.StringType()),
        T.StructField("Year", T.IntegerType()),
    ]
    + [T.StructField(c, T.FloatType()) for _, c in DEATH_COLUMNS]
)
DEATHS_KEYS = ("Year", "Country_Code")

WIDE_CODES = tuple(sorted(SELECTED_INDICATORS))
WIDE_SCHEMA = T.StructType(
    [T.StructField("Country", T.StringType()), T.StructField("Year", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in WIDE_CODES]
)

GOLD_SCHEMA = T.StructType(
    [T.StructField("Country", T.StringType()), T.StructField("Year", T.IntegerType())]
    + [T.StructField(n, T.DoubleType()) for _, n in GOLD_NAMES]
    + [T.StructField(c, T.FloatType()) for _, c in DEATH_COLUMNS]
)
GOLD_KEYS = ("Year", "Country")
GOLD_MEASURES = tuple(n for _, n in GOLD_NAMES) + tuple(c for _, c in DEATH_COLUMNS)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def zero_if_null(c: Column) -> Column:
    """A missing or NaN measure becomes 0, as the zero fill of the panels does."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0).cast(T.FloatType())).otherwise(c)


# --------------------------------------------------------------------------- who


def who_kept_rows(bronze: DataFrame) -> DataFrame:
    """Export rows that reach the panel: no tag row, not the dropped code, published, both sexes or none."""
    df = drop_tag_rows(bronze, "GHO_CODE")
    df = exclude_value(df, "GHO_CODE", WHO_DROPPED_CODE)
    df = keep_value(df, "PUBLISHSTATE_CODE", PUBLISHED, drop=False)
    return keep_null_or_value(df, "SEX_CODE", BOTH_SEXES, drop=False)


def who_value(display_fallback: bool = False) -> Column:
    """The measure of an export row: ``Numeric`` as a float, optionally falling back to the displayed text."""
    numeric = lenient_float("Numeric")
    if not display_fallback:
        return numeric
    return F.when(F.col("Numeric").isNotNull(), numeric).otherwise(lenient_float("Display_Value"))


def clean_who(
    bronze: DataFrame, fill_years: bool = False, display_fallback: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Export rows to the long panel with descriptions.

    Returns ``Indicator, Description, Country, Year, Value``. A year range yields
    its two ends (every covered year with ``fill_years``); the year bound applies
    after the range is split, so ``1998-2001`` yields 2001 only. A missing or
    malformed value becomes 0. Nothing is deduplicated. ``keep`` names further
    columns of the input to carry along, in front.
    """
    years = year_span("YEAR_CODE", YEAR_MIN, YEAR_MAX) if fill_years else year_tokens("YEAR_CODE")
    df = who_kept_rows(bronze).select(
        *keep,
        F.col("GHO_CODE").alias("Indicator"),
        F.col("GHO_DISPLAY").alias("Description"),
        F.col("COUNTRY_CODE").alias("Country"),
        F.explode(years).alias("Year"),
        who_value(display_fallback).alias("Value"),
    )
    df = filter_range(df, "Year", YEAR_MIN, YEAR_MAX)
    return df.withColumn("Value", zero_if_null(F.col("Value")))


# --------------------------------------------------------------------------- wdi


def wdi_rule(code: Column | str) -> Column:
    """Name of the first exclusion rule the code matches, NULL when none does."""
    c = F.col(code) if isinstance(code, str) else code
    out = None
    for name, prefixes, suffixes, infixes in WDI_EXCLUSION_RULES:
        hit = starts_with_any(c, prefixes) | ends_with_any(c, suffixes) | contains_any(c, infixes)
        out = F.when(hit, F.lit(name)) if out is None else out.when(hit, F.lit(name))
    return out


def wdi_kept_rows(bronze: DataFrame) -> DataFrame:
    """Development-indicator rows that reach the panel, with ``Year`` already an integer."""
    df = drop_tag_rows(bronze, "Indicator_Code").withColumn("Year", lenient_int("Year"))
    df = filter_range(df, "Year", YEAR_MIN, YEAR_MAX)
    prefixes = [p for _, ps, _, _ in WDI_EXCLUSION_RULES for p in ps]
    suffixes = [s for _, _, ss, _ in WDI_EXCLUSION_RULES for s in ss]
    infixes = [i for _, _, _, is_ in WDI_EXCLUSION_RULES for i in is_]
    return exclude_patterns(df, "Indicator_Code", prefixes, suffixes, infixes)


def clean_world_bank(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Development-indicator rows to the long panel with descriptions.

    Returns ``Indicator, Description, Country, Year, Value``; excluded indicator
    families are dropped, a missing or malformed value becomes 0, and nothing is
    deduplicated. ``keep`` names further columns of the input to carry along, in front.
    """
    return wdi_kept_rows(bronze).select(
        *keep,
        F.col("Indicator_Code").alias("Indicator"),
        F.col("Indicator_Name").alias("Description"),
        F.col("Country_ISO3").alias("Country"),
        F.col("Year"),
        zero_if_null(lenient_float("Value")).alias("Value"),
    )


def panel_rows(clean: DataFrame) -> DataFrame:
    """The four panel columns of a cleaned feed."""
    return clean.select(*PANEL_COLUMNS)


def indicator_descriptions(clean: DataFrame) -> DataFrame:
    """Distinct ``(Indicator, Description)`` pairs of a cleaned feed; text compares exactly."""
    return clean.select("Indicator", "Description").distinct()


# --------------------------------------------------------------------- overdoses


def decode_entities(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Entity dictionary of the documents: distinct ``(entityKey long, name, code)``.

    Invalid JSON yields nothing. An id spelled two ways gives two rows.
    """
    parsed = bronze.select(*keep, parse_json_map("entityKey", ENTITY_MAP).alias("_entities"))
    rows = explode_map(parsed, "_entities", key_name="_id", keep=keep)
    out = rows.select(*keep, lenient_long("_id").alias("entityKey"), "name", "code")
    return out if keep else out.distinct()


def death_cells(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per array position of every series record in the documents.

    Returns ``datasetName, updatedAt, entity_id, year, value`` (plus ``keep``
    columns). Shorter arrays give NULL past their end; invalid documents give
    nothing.
    """
    parsed = bronze.select(*keep, parse_json_map("variables", VARIABLE_MAP).alias("_vars"))
    records = explode_map(parsed, "_vars", key_name="_variable", keep=keep)
    cells = zip_explode(records, "entities", "years", "values", keep=(*keep, "datasetName", "updatedAt"))
    return cells.select(
        *keep,
        "datasetName",
        "updatedAt",
        F.col("entities").alias("entity_id"),
        F.col("years").alias("year"),
        F.col("values").alias("value"),
    )


def latest_cells(cells: DataFrame) -> DataFrame:
    """The winning cell per ``(datasetName, entity_id, year)``.

    Newest ``updatedAt`` wins (NULL oldest); on a tie a non-NULL value beats
    NULL, then the larger value wins.
    """
    best = latest_per_key(
        cells.select("datasetName", "entity_id", "year", "updatedAt", "value"),
        keys=["datasetName", "entity_id", "year"],
        order=["updatedAt", "value"],
        payload=[],
    )
    return best.select("datasetName", "entity_id", "year", "value", F.col("updatedAt").alias("updated_at"))


def _cell_rank(cells_value: Column, updated: Column) -> Column:
    return F.struct(
        updated.isNotNull().alias("_has_time"),
        F.coalesce(updated, F.lit("0001-01-01").cast("timestamp")).alias("_time"),
        cells_value.isNotNull().alias("_has_value"),
        F.coalesce(cells_value, F.lit(0).cast("float")).alias("_value"),
        cells_value.alias("value"),
    )


def deaths_by_entity_year(cells: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Latest revision per dataset, pivoted to one row per ``(entity_id, year)``.

    The winner of each dataset's cell is chosen and pivoted in one aggregation
    (a conditional arg-max per dataset), so the cells are shuffled once. Every
    ``(entity_id, year)`` with a cell of any dataset gets a row; datasets that
    are not carried only create such rows.
    """
    aggs = [
        F.max(F.when(F.col("datasetName") == F.lit(ds), _cell_rank(F.col("value"), F.col("updatedAt"))))
        .getField("value")
        .alias(col)
        for ds, col in DEATH_COLUMNS
    ]
    return cells.groupBy(*keep, "entity_id", "year").agg(*aggs)


def clean_overdoses(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents to deaths by country and year for six causes.

    Newest revision per cell, entities joined on id (unknown ids vanish, an id
    with two spellings gives two rows), years 2000–2018, entities with a code
    only, missing deaths 0. Documents that differ in a ``keep`` column are decoded
    apart from each other, and the column is carried along, in front.
    """
    wide = deaths_by_entity_year(death_cells(bronze, keep), keep)
    entities = decode_entities(bronze, keep).distinct().withColumnRenamed("entityKey", "entity_id")
    joined = wide.join(entities, [*keep, "entity_id"], "inner")
    out = joined.select(
        *keep,
        F.col("name").alias("Country_Name"),
        F.col("code").alias("Country_Code"),
        lenient_int("year").alias("Year"),
        *[zero_if_null(F.col(c)).alias(c) for _, c in DEATH_COLUMNS],
    )
    out = filter_range(out, "Year", YEAR_MIN, YEAR_MAX)
    return filter_not_null(out, "Country_Code")


# -------------------------------------------------------------------------- gold


def gold_health_indicators(panel: DataFrame) -> DataFrame:
    """Wide panel of the selected indicators: one row per ``(Country, Year)`` holding any of them.

    Values of a cell are averaged (zeros included); a cell without rows is 0.
    The code columns come in sorted order.
    """
    selected = filter_in(panel, "Indicator", SELECTED_INDICATORS)
    wide = pivot_avg(selected, ["Country", "Year"], "Indicator", "Value", values=WIDE_CODES)
    return wide.select(
        "Country", "Year", *[F.coalesce(_q(c), F.lit(0.0)).alias(c) for c in WIDE_CODES]
    )


def gold_all_indicators(wide: DataFrame, deaths: DataFrame) -> DataFrame:
    """Selected indicators joined with deaths by cause per country and year, with readable names.

    Inner join on year and country code (NULLs never match); ``Country`` becomes
    the country's name.
    """
    w, d = wide.alias("w"), deaths.alias("d")
    joined = w.join(d, (F.col("w.Year") == F.col("d.Year")) & (F.col("w.Country") == F.col("d.Country_Code")), "inner")
    return joined.select(
        F.col("d.Country_Name").alias("Country"),
        F.col("d.Year").alias("Year"),
        *[F.col(f"w.`{code}`").alias(name) for code, name in GOLD_NAMES],
        *[F.col(f"d.{c}").alias(c) for _, c in DEATH_COLUMNS],
    )


def report_descriptions(descriptions: DataFrame) -> DataFrame:
    """Descriptions of the selected indicators except life expectancy."""
    return filter_in(descriptions, "Indicator", [c for c in SELECTED_INDICATORS if c != LIFE_EXPECTANCY])


def report_trend(gold: DataFrame, max_year: int = 2016) -> DataFrame:
    """All gold rows up to ``max_year``, ordered by year."""
    return filter_range(gold, "Year", hi=max_year).orderBy("Year")


def report_doctors(gold: DataFrame, max_year: int = 2016) -> DataFrame:
    """``Country, Medical_Doctors`` of gold rows up to ``max_year``, ordered by year."""
    return filter_range(gold, "Year", hi=max_year).orderBy("Year").select("Country", "Medical_Doctors")


def gold_first_rows(gold: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` gold rows by country then year, NULL first."""
    return gold.orderBy(F.col("Country").asc_nulls_first(), F.col("Year").asc_nulls_first()).limit(k)
