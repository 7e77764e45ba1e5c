"""Ready-to-run jobs, one per named result.

Each job takes a Spark session and the folder holding the landing tables
(``gho_rows``, ``wdi_rows``, ``overdose_documents``, ``health_indicators_prior``
as Parquet), and returns a DataFrame. Jobs that write tables do so in a fresh
lakehouse under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is shared storage, and register them in a fresh database.

The landing tables stand for the landing folders: each row carries the file
it came in (``landing_file``) and that file's arrival time (``landed_at``).
Streaming loads read them through Structured Streaming's file source.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.merge import DuplicateSourceKeys, merge_rows
from strata.operators.relational import panel_join, sql_over_views
from strata.plans import analytics, audits, health, timelines
from strata.plans.lakehouse import (
    Layout,
    indicators_to_silver,
    landing_to_bronze,
    overdoses_to_silver,
    refresh_all,
    sync_series,
    table_row_counts,
)
from strata.sources.files import landing_stream
from strata.streaming import monitors
from strata.tables import TableSpec, read_table, register_table, replace_table, upsert

# Landing table of each feed.
LANDING_TABLES = {"who": "gho_rows", "wdi": "wdi_rows", "overdoses": "overdose_documents"}
PRIOR_TABLE = "health_indicators_prior"
LATER_DOCUMENTS = "overdose_documents_later"


# ----------------------------------------------------------------- plumbing


def work_area(spark: SparkSession, label: str) -> str:
    """A new folder for one run, under the session's checkpoint folder."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return f"{base.rstrip('/')}/strata/{label}-{uuid.uuid4().hex[:12]}"


def new_layout(spark: SparkSession, label: str) -> Layout:
    """A fresh lakehouse: its own base folder and its own database."""
    return Layout(work_area(spark, label), f"health_{uuid.uuid4().hex[:10]}")


def landing_table(spark: SparkSession, data_dir: str, feed_or_table: str) -> DataFrame:
    """Batch read of a landing table."""
    name = LANDING_TABLES.get(feed_or_table, feed_or_table)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def landing_opener(data_dir: str, feed: str, max_files_per_trigger: int | None = None, table: str | None = None):
    """A function opening the feed's landing table, or another ``table`` of its form, as a stream.

    The table may be one Parquet file or a folder of them.
    """
    name = table or LANDING_TABLES[feed]

    def open_stream(spark: SparkSession) -> DataFrame:
        schema = landing_table(spark, data_dir, name).schema
        # A stream takes a single file only by a pattern; this one matches just the table, file or folder.
        return landing_stream(spark, f"{data_dir}/{name}.parque[t]", schema, max_files_per_trigger=max_files_per_trigger)

    return open_stream


def landing_openers(data_dir: str) -> dict:
    return {feed: landing_opener(data_dir, feed) for feed in LANDING_TABLES}


def median_arrival(frames: list[DataFrame]):
    """The lower median ``landed_at`` over all rows of the frames, exactly.

    Rows are first counted per distinct arrival time (one value per landing
    file), so only that short list is ordered to find the middle row.
    """
    arrivals = None
    for t in frames:
        a = t.select("landed_at")
        arrivals = a if arrivals is None else arrivals.unionByName(a)
    per_time = arrivals.groupBy("landed_at").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_time.withColumn("upto", F.sum("n").over(w)).withColumn("total", F.sum("n").over(Window.partitionBy()))
    middle = (F.floor((F.col("total") - 1) / 2) + 1).cast("long")
    return ranked.where(F.col("upto") >= middle).agg(F.min("landed_at")).first()[0]


# ------------------------------------------------- batch forms of the layers


def who_silver_rows(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Rows the export feed contributes to the silver panel."""
    return health.panel_rows(health.clean_who(landing_table(spark, data_dir, "who"), **rules))


def wdi_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the development feed contributes to the silver panel."""
    return health.panel_rows(health.clean_world_bank(landing_table(spark, data_dir, "wdi")))


def _both_feeds(first: DataFrame, second: DataFrame) -> DataFrame:
    """The first feed's panel rows with the second's upserted on the panel key.

    Where the second feed can't be merged, as a stored row would match several
    of its rows, the panel stays as the first feed left it.
    """
    try:
        return merge_rows(first, second, health.PANEL_KEYS)
    except DuplicateSourceKeys:
        return first


def silver_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver panel: the export feed's rows, then the development feed's rows upserted on the panel key."""
    return _both_feeds(who_silver_rows(spark, data_dir), wdi_silver_rows(spark, data_dir))


def silver_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deaths silver table, decoded from all documents in one batch."""
    return health.clean_overdoses(landing_table(spark, data_dir, "overdoses"))


def wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide gold panel of the selected indicators."""
    return health.gold_health_indicators(silver_panel(spark, data_dir))


def gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the joined gold table."""
    return health.gold_all_indicators(wide_panel(spark, data_dir), silver_deaths(spark, data_dir))


def _store(spark: SparkSession, spec: TableSpec, database: str, rows: DataFrame) -> DataFrame:
    upsert(spark, spec, rows)
    register_table(spark, database, spec)
    return read_table(spark, spec)


# ------------------------------------------------------------ bronze loads


def _bronze_job(spark: SparkSession, data_dir: str, feed: str, run_date=None) -> DataFrame:
    layout = new_layout(spark, f"{feed}-bronze")
    stream = landing_opener(data_dir, feed)(spark)
    landing_to_bronze(spark, layout, feed, stream, run_date)
    return read_table(spark, layout.bronze(feed, stream.schema))


def who_to_bronze(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Export rows loaded unfiltered into bronze with an ingestion date; returns the bronze table."""
    return _bronze_job(spark, data_dir, "who", run_date)


def wdi_to_bronze(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Development rows loaded unfiltered into bronze with an ingestion date; returns the bronze table."""
    return _bronze_job(spark, data_dir, "wdi", run_date)


def overdoses_to_bronze(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Documents loaded into bronze as unparsed JSON text with an ingestion date; returns the bronze table."""
    return _bronze_job(spark, data_dir, "overdoses", run_date)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the export bronze table, as shown after each load."""
    return who_to_bronze(spark, data_dir).limit(5)


# ------------------------------------------------------------ silver loads


def _silver_job(
    spark: SparkSession, data_dir: str, feeds: tuple[str, ...], layout: Layout | None = None, table: str | None = None
) -> Layout:
    layout = layout or new_layout(spark, "-".join(feeds) + "-silver")
    for feed in feeds:
        stream = landing_opener(data_dir, feed, table=table)(spark)
        landing_to_bronze(spark, layout, feed, stream)
        schema = layout.bronze(feed, stream.schema).schema
        if feed == "overdoses":
            overdoses_to_silver(spark, layout, schema)
        else:
            indicators_to_silver(spark, layout, feed, schema)
    return layout


def who_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export feed: landing to bronze to the silver panel; returns the silver table."""
    layout = _silver_job(spark, data_dir, ("who",))
    return read_table(spark, layout.health_indicators)


def wdi_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development feed: landing to bronze to the silver panel; returns the silver table."""
    layout = _silver_job(spark, data_dir, ("wdi",))
    return read_table(spark, layout.health_indicators)


def health_indicators_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both indicator feeds, each through its own stream, upserted into one silver panel."""
    layout = _silver_job(spark, data_dir, ("who",))
    try:
        _silver_job(spark, data_dir, ("wdi",), layout)
    except StreamingQueryException as failure:
        # A refused second load leaves the table as the first wrote it.
        if DuplicateSourceKeys.__name__ not in str(failure):
            raise
    return read_table(spark, layout.health_indicators)


def indicator_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-to-description table built from both cleaned indicator feeds."""
    layout = new_layout(spark, "descriptions")
    spec = layout.descriptions
    upsert(spark, spec, health.indicator_descriptions(health.clean_who(landing_table(spark, data_dir, "who"))))
    try:
        upsert(spark, spec, health.indicator_descriptions(health.clean_world_bank(landing_table(spark, data_dir, "wdi"))))
    except DuplicateSourceKeys:
        # The failed run leaves the table as the first run wrote it.
        pass
    register_table(spark, layout.database, spec)
    return read_table(spark, spec)


DESCRIBED_PANEL_QUERY = """
    SELECT p.Indicator, d.Description, p.Country, p.Year, p.mean_value
    FROM (SELECT Indicator, Country, Year, avg(CAST(Value AS DOUBLE)) AS mean_value
          FROM indicators GROUP BY Indicator, Country, Year) p
    LEFT JOIN descriptions d ON d.Indicator = p.Indicator"""


def silver_sql_described_panel(spark: SparkSession, data_dir: str, query: str = DESCRIBED_PANEL_QUERY) -> DataFrame:
    """A SQL query over the silver tables ``indicators`` and ``descriptions``: by default, the averaged panel with descriptions."""
    tables = {
        "indicators": health_indicators_silver(spark, data_dir),
        "descriptions": indicator_descriptions(spark, data_dir),
    }
    return sql_over_views(spark, tables, query)


def overdoses_to_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths feed: landing to bronze to the deaths silver table; returns the silver table."""
    layout = _silver_job(spark, data_dir, ("overdoses",))
    return read_table(spark, layout.overdoses)


def overdoses_silver_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths silver table after a second load, which reads only the later documents and updates their country-years."""
    layout = _silver_job(spark, data_dir, ("overdoses",))
    try:
        _silver_job(spark, data_dir, ("overdoses",), layout, table=LATER_DOCUMENTS)
    except StreamingQueryException as failure:
        # A refused second load leaves the table as the first wrote it.
        if DuplicateSourceKeys.__name__ not in str(failure):
            raise
    return read_table(spark, layout.overdoses)


# ------------------------------------------------------------------- gold


def gold_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: selected indicators joined with deaths by cause, upserted into the gold table."""
    layout = new_layout(spark, "gold")
    return _store(spark, layout.gold_all_indicators, layout.database, gold_rows(spark, data_dir))


def wide_panel_with_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country-year of the wide panel with its deaths by cause, NULL where no deaths were reported."""
    deaths = silver_deaths(spark, data_dir).withColumnRenamed("Year", "Deaths_Year")
    joined = panel_join(wide_panel(spark, data_dir), deaths, [("Country", "Country_Code"), ("Year", "Deaths_Year")])
    return joined.drop("Country_Code", "Country_Name", "Deaths_Year")


def refresh_all_job(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    """All three feeds from landing to both gold tables in one run; returns the joined gold table."""
    layout = new_layout(spark, "refresh")
    return refresh_all(spark, layout, landing_openers(data_dir), run_date)


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held by every table a full refresh writes."""
    layout = new_layout(spark, "counts")
    refresh_all(spark, layout, landing_openers(data_dir))
    schemas = {f: landing_table(spark, data_dir, f).schema for f in LANDING_TABLES}
    return table_row_counts(spark, layout, schemas)


def report_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions of the selected indicators except life expectancy."""
    return health.report_descriptions(indicator_descriptions(spark, data_dir))


def report_trend(spark: SparkSession, data_dir: str, max_year: int = 2016) -> DataFrame:
    """Gold rows up to a year, ordered by year."""
    return health.report_trend(gold_all_indicators(spark, data_dir), max_year)


def report_doctors(spark: SparkSession, data_dir: str, max_year: int = 2016) -> DataFrame:
    """Medical doctors per country up to a year, ordered by year."""
    return health.report_doctors(gold_all_indicators(spark, data_dir), max_year)


def gold_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten gold rows by country and year."""
    return health.gold_first_rows(gold_all_indicators(spark, data_dir))


# --------------------------------------------------------------- analyses


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of each indicator in the silver panel."""
    return analytics.indicator_coverage(silver_panel(spark, data_dir))


def country_year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected indicators present per country-year of the wide panel."""
    return analytics.country_year_completeness(wide_panel(spark, data_dir))


def indicator_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of each indicator across countries per year."""
    return analytics.indicator_year_summary(silver_panel(spark, data_dir))


def indicator_year_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of each indicator per year."""
    return analytics.indicator_year_median_approx(silver_panel(spark, data_dir))


def indicator_country_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of countries reporting each indicator."""
    return analytics.indicator_country_distinct_approx(silver_panel(spark, data_dir))


def life_expectancy_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by life expectancy within each year of the gold table."""
    return analytics.life_expectancy_rank(gold_rows(spark, data_dir))


def indicator_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each indicator per country against its previous reported year."""
    return analytics.indicator_year_over_year(silver_panel(spark, data_dir))


def indicator_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-year trailing average of each indicator per country."""
    return analytics.indicator_rolling_mean(silver_panel(spark, data_dir))


def indicator_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual series per indicator and country with inner gaps interpolated."""
    return analytics.indicator_gap_fill(silver_panel(spark, data_dir))


def who_sex_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female minus male life expectancy per country and year."""
    return analytics.who_sex_gap(landing_table(spark, data_dir, "who"))


def who_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cause within cause-broken-down indicators."""
    return analytics.who_cause_shares(landing_table(spark, data_dir, "who"))


def regional_life_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average life expectancy per region and year, countries weighted equally."""
    return analytics.regional_life_expectancy(landing_table(spark, data_dir, "who"))


def indicator_pivot_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide panel with one averaged column per indicator code in silver."""
    return analytics.indicator_pivot_all(silver_panel(spark, data_dir))


def life_expectancy_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every gold measure with life expectancy."""
    return analytics.life_expectancy_correlations(gold_rows(spark, data_dir))


def life_expectancy_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model of life expectancy on the other gold measures."""
    return analytics.life_expectancy_regression(gold_rows(spark, data_dir))


def life_expectancy_prediction(spark: SparkSession, data_dir: str, last_training_year: int = 2014) -> DataFrame:
    """Life expectancy predicted for every gold row by a model of the years up to ``last_training_year``."""
    return analytics.life_expectancy_prediction(gold_all_indicators(spark, data_dir), last_training_year)


def country_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries grouped by similar indicator profiles."""
    return analytics.country_clusters(gold_rows(spark, data_dir))


# ----------------------------------------------------------------- deaths


def overdose_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity dictionary of the deaths documents."""
    return health.decode_entities(landing_table(spark, data_dir, "overdoses"))


def overdose_latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest revision of every deaths cell, all datasets and years."""
    return health.latest_cells(health.death_cells(landing_table(spark, data_dir, "overdoses")))


def overdose_deaths_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total deaths per cause and year across all countries."""
    deaths = silver_deaths(spark, data_dir)
    return deaths.groupBy("Year").agg(
        F.countDistinct("Country_Code").alias("countries"),
        *[F.sum(F.col(c).cast("double")).alias(c) for _, c in health.DEATH_COLUMNS],
    )


def overdose_top_countries(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top countries per cause of death and year."""
    deaths = silver_deaths(spark, data_dir)
    long = deaths.select(
        "Year",
        "Country_Code",
        "Country_Name",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("cause"), F.col(c).alias("deaths")) for _, c in health.DEATH_COLUMNS])
        ).alias("_c"),
    ).select("_c.cause", "Year", "Country_Code", "Country_Name", "_c.deaths")
    w = Window.partitionBy("cause", "Year").orderBy(
        F.col("deaths").desc_nulls_last(), F.col("Country_Code").asc_nulls_first(), F.col("Country_Name").asc_nulls_first()
    )
    ranked = long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("cause", "Year", F.col("rank").cast("int"), "Country_Code", "Country_Name", "deaths")


# ----------------------------------------------------------------- audits


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator codes with more than one description in the cleaned feeds."""
    return audits.description_conflicts(
        health.clean_who(landing_table(spark, data_dir, "who")),
        health.clean_world_bank(landing_table(spark, data_dir, "wdi")),
    )


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: arrival time, rows and tag rows, across all feeds."""
    return audits.bronze_file_audit(*[landing_table(spark, data_dir, f) for f in ("who", "wdi", "overdoses")])


def silver_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver panel keys holding more than one row."""
    return audits.silver_duplicate_keys(silver_panel(spark, data_dir))


def who_exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines repeated verbatim within one landing file."""
    return audits.who_exact_duplicate_lines(landing_table(spark, data_dir, "who"))


def entity_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity ids with more than one name or code across the documents."""
    return audits.entity_name_conflicts(landing_table(spark, data_dir, "overdoses"))


def overdose_stale_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths cells whose latest-arriving document holds an older revision."""
    return audits.overdose_stale_revisions(landing_table(spark, data_dir, "overdoses"))


def overdose_document_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that cannot be decoded in full, one row per problem, in a quarantine table; the others go on to silver."""
    layout = new_layout(spark, "quarantine")
    docs = landing_table(spark, data_dir, "overdoses")
    _store(spark, layout.overdoses, layout.database, health.clean_overdoses(audits.complete_documents(docs)))
    problems = audits.overdose_document_problems(docs)
    spec = TableSpec("overdose_quarantine", layout.path("quarantine", "overdose_documents"), problems.schema)
    replace_table(spark, spec, problems)
    register_table(spark, layout.database, spec)
    return read_table(spark, spec)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows whose value text is not a number, in a quarantine table; all others go unchanged to accepted tables."""
    layout = new_layout(spark, "quarantine")
    who, wdi = landing_table(spark, data_dir, "who"), landing_table(spark, data_dir, "wdi")
    for feed, landed, code, value in (("who", who, "GHO_CODE", "Numeric"), ("wdi", wdi, "Indicator_Code", "Value")):
        accepted = TableSpec(f"{feed}_accepted", layout.path("accepted", feed), landed.schema)
        replace_table(spark, accepted, landed.where(~audits.malformed_value(code, value)))
        register_table(spark, layout.database, accepted)
    rows = audits.landing_quarantine(who, wdi)
    spec = TableSpec("indicator_quarantine", layout.path("quarantine", "indicator_rows"), rows.schema)
    replace_table(spark, spec, rows)
    register_table(spark, layout.database, spec)
    return read_table(spark, spec)


def gold_value_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files and missing values behind each selected-indicator value of the wide panel."""
    return audits.gold_value_sources(landing_table(spark, data_dir, "who"), landing_table(spark, data_dir, "wdi"))


def wdi_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development-indicator keys whose value differs between deliveries."""
    return audits.wdi_revisions(landing_table(spark, data_dir, "wdi"))


def who_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export observations whose numeric text differs between lines."""
    return audits.who_revisions(landing_table(spark, data_dir, "who"))


def indicator_observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state in which an observation of either indicator feed was delivered, with the time it held."""
    return audits.indicator_observation_history(landing_table(spark, data_dir, "who"), landing_table(spark, data_dir, "wdi"))


def wdi_indicator_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development indicator codes with names, row counts and exclusion rule."""
    return audits.wdi_indicator_catalog(landing_table(spark, data_dir, "wdi"))


def silver_vs_prior_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added, removed or changed between the prior panel and the new silver panel."""
    return audits.silver_vs_prior_diff(landing_table(spark, data_dir, PRIOR_TABLE), silver_panel(spark, data_dir))


def gold_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country code: wide-panel country-years matched and lost in the gold join."""
    return audits.gold_join_coverage(wide_panel(spark, data_dir), silver_deaths(spark, data_dir))


# -------------------------------------------------------- curated refresh


def _prior_refresh(spark: SparkSession, data_dir: str, evolve: bool) -> DataFrame:
    layout = new_layout(spark, "prior-refresh")
    spec = TableSpec(
        PRIOR_TABLE, layout.path("silver", PRIOR_TABLE), health.PANEL_SCHEMA, keys=health.PANEL_KEYS, partition_by=("Year",)
    )
    prior = landing_table(spark, data_dir, PRIOR_TABLE).select(*health.PANEL_COLUMNS)
    replace_table(spark, spec, prior)
    cols = [*health.PANEL_COLUMNS, "Description"] if evolve else list(health.PANEL_COLUMNS)
    source = (
        health.clean_who(landing_table(spark, data_dir, "who"))
        .select(*cols)
        .unionByName(health.clean_world_bank(landing_table(spark, data_dir, "wdi")).select(*cols))
    )
    upsert(spark, spec, source, evolve=evolve, replace_keys=True)
    register_table(spark, layout.database, spec, read_table(spark, spec, merge_schema=evolve).schema)
    return read_table(spark, spec, merge_schema=evolve)


def prior_panel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prior curated panel refreshed with both cleaned feeds, every key they carry replaced."""
    return _prior_refresh(spark, data_dir, evolve=False)


def prior_panel_refresh_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the prior refresh, while the source brings a new Description column that the table gains."""
    return _prior_refresh(spark, data_dir, evolve=True)


def who_year_range_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows cleaned with year ranges expanded to every covered year."""
    return who_silver_rows(spark, data_dir, fill_years=True)


def who_display_value_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows cleaned, taking the displayed value where the numeric field is missing."""
    return who_silver_rows(spark, data_dir, display_fallback=True)


def gold_incremental_refresh(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Gold table built from early landings, then refreshed from everything through its keyed upsert.

    ``cutoff`` is a ``landed_at`` value (default: the median arrival time of
    all landing rows, see :func:`median_arrival`).
    """
    tables = {f: landing_table(spark, data_dir, f) for f in LANDING_TABLES}
    if cutoff is None:
        cutoff = median_arrival(list(tables.values()))
    cut = F.col("landed_at") <= F.lit(cutoff)

    def build(who, wdi, docs):
        panel = _both_feeds(health.panel_rows(health.clean_who(who)), health.panel_rows(health.clean_world_bank(wdi)))
        return health.gold_all_indicators(health.gold_health_indicators(panel), health.clean_overdoses(docs))

    layout = new_layout(spark, "gold-incremental")
    spec = layout.gold_all_indicators
    upsert(spark, spec, build(*[tables[f].where(cut) for f in ("who", "wdi", "overdoses")]))
    try:
        upsert(spark, spec, build(*[tables[f] for f in ("who", "wdi", "overdoses")]))
    except DuplicateSourceKeys:
        # A failing refresh leaves the first run's table.
        pass
    register_table(spark, layout.database, spec)
    return read_table(spark, spec)


# ------------------------------------------------------------ monitors


def arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming monitor: landing files and rows per feed and arrival day."""
    area = work_area(spark, "arrivals")
    streams = {feed: landing_opener(data_dir, key)(spark) for feed, key in (("who", "who"), ("wdi", "wdi"), ("overdoses", "overdoses"))}
    return monitors.arrivals_by_day(spark, streams, f"{area}/state", f"{area}/_checkpoint")


def who_resent_keys_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming count per arrival day of export rows re-sending an already delivered observation."""
    area = work_area(spark, "resent")
    stream = landing_opener(data_dir, "who")(spark)
    stream = stream.where(F.coalesce(~F.col("GHO_CODE").startswith("#"), F.lit(True)))
    return monitors.resent_keys_by_day(spark, stream, health.WHO_NATURAL_KEY, f"{area}/state", f"{area}/_checkpoint")


def who_bronze_dedup(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Streaming bronze load of the export keeping the first delivery of each distinct line."""
    area = work_area(spark, "dedup")
    stream = landing_opener(data_dir, "who")(spark)
    stamp = F.current_date() if run_date is None else F.lit(str(run_date)).cast("date")
    return monitors.first_deliveries(
        spark, stream, audits.who_data_columns(stream), f"{area}/bronze", f"{area}/_checkpoint", stamp=stamp
    )


def gold_health_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide gold panel of the selected indicators, rebuilt as a stored table."""
    layout = new_layout(spark, "gold-wide")
    spec = layout.gold_health_indicators
    replace_table(spark, spec, wide_panel(spark, data_dir))
    register_table(spark, layout.database, spec)
    return read_table(spark, spec)


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes carried under more than one name across the three feeds."""
    return audits.country_name_variants(*[landing_table(spark, data_dir, f) for f in ("who", "wdi", "overdoses")])


def country_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country code, the feeds that carry it and whether it can reach the gold join."""
    return audits.country_feed_coverage(*[landing_table(spark, data_dir, f) for f in ("who", "wdi", "overdoses")])


# ------------------------------------------------------------ values in time


def deaths_panel_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths of each landed document with the indicator values in force when it landed."""
    return timelines.deaths_panel_as_known(*[landing_table(spark, data_dir, f) for f in ("who", "wdi", "overdoses")])


def value_versions_in_force_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a life expectancy and a development indicator of a country-year both stood unchanged."""
    return timelines.value_versions_in_force_together(*[landing_table(spark, data_dir, f) for f in ("who", "wdi")])


def silver_series_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver indicator series of both feeds, each equal to its newest delivery; withdrawn observations are gone."""
    layout = new_layout(spark, "series")
    for feed in ("who", "wdi"):
        sync_series(spark, layout, feed, landing_opener(data_dir, feed)(spark))
    return read_table(spark, layout.indicator_series).select(*health.PANEL_COLUMNS)


def who_silver_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both silver tables of the export after a load that stopped twice part-way and was run again each time."""
    layout = new_layout(spark, "who-recovery")
    exports = landing_opener(data_dir, "who")(spark)
    landing_to_bronze(spark, layout, "who", exports)
    schema = layout.bronze("who", exports.schema).schema

    def stop_after(name: str):
        def stop(table: str) -> None:
            if table == name:
                raise InterruptedError(f"stopped after {name}")

        return stop

    for name in (layout.health_indicators.name, layout.descriptions.name):
        try:
            indicators_to_silver(spark, layout, "who", schema, on_write=stop_after(name))
        except StreamingQueryException as failure:
            if f"stopped after {name}" not in str(failure):
                raise
    for _ in range(2):
        indicators_to_silver(spark, layout, "who", schema)
    tables = [("indicators", layout.health_indicators), ("descriptions", layout.descriptions)]
    rows = [read_table(spark, spec).select(F.lit(name).alias("table_name"), "*") for name, spec in tables]
    return rows[0].unionByName(rows[1], allowMissingColumns=True)


def indicator_means_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every export indicator per year by region, by income group, by both and overall."""
    return analytics.indicator_means_by_group(landing_table(spark, data_dir, "who"))


def life_expectancy_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of falling life expectancy per country, with the change in deaths over each."""
    return analytics.life_expectancy_declines(gold_all_indicators(spark, data_dir))


def indicator_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every silver indicator with life expectancy."""
    return analytics.indicator_screening(health_indicators_silver(spark, data_dir))


def delivery_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming monitor: each feed's landings in bursts at least 12 hours apart."""
    area = work_area(spark, "bursts")
    streams = {feed: landing_opener(data_dir, feed)(spark) for feed in LANDING_TABLES}
    return monitors.delivery_bursts(spark, streams, f"{area}/state", f"{area}/_checkpoint")


def observations_to_date_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many different observations each indicator feed delivered per day and up to that day."""
    area = work_area(spark, "observations")
    keys = {"who": health.WHO_NATURAL_KEY, "wdi": ("Indicator_Code", "Country_ISO3", "Year")}
    streams = {}
    for feed, key in keys.items():
        stream = landing_opener(data_dir, feed)(spark)
        streams[feed] = (stream.where(F.coalesce(~F.col(key[0]).startswith("#"), F.lit(True))), key)
    return monitors.observations_to_date(spark, streams, f"{area}/state", f"{area}/_checkpoint")
