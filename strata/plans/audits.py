"""Data-quality audits of the landing feeds and the curated tables.

Each audit is a grouping of the rows it inspects; groups collect only distinct
values (bounded by the distinct texts of one key), never whole row lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.payloads import ENTITY_MAP, VARIABLE_MAP, parse_json_map
from strata.functions.values import is_number, lenient_float, lenient_long, year_tokens
from strata.operators.filters import filter_range
from strata.operators.nested import explode_map
from strata.plans import health


def who_data_columns(gho: DataFrame) -> list[str]:
    """The export's own columns, without the landing file and arrival time."""
    return [c for c in gho.columns if c not in ("landing_file", "landed_at", "ingestion_date")]


def _not_tag(c: Column) -> Column:
    """True unless the code starts with ``#``; a NULL code is not a tag."""
    return F.coalesce(~c.startswith("#"), F.lit(True))


def _distinct_count_with_null(c: Column) -> Column:
    """Number of distinct values with NULL counted as one value."""
    return F.size(F.collect_set(c)) + F.max(F.when(c.isNull(), 1).otherwise(0))


def description_conflicts(who_clean: DataFrame, wdi_clean: DataFrame) -> DataFrame:
    """Indicator codes that carry more than one description in the cleaned feeds."""
    pairs = (
        who_clean.select("Indicator", "Description", F.lit("who").alias("feed"))
        .unionByName(wdi_clean.select("Indicator", "Description", F.lit("wdi").alias("feed")))
        .distinct()
    )
    out = pairs.groupBy("Indicator").agg(
        _distinct_count_with_null(F.col("Description")).alias("_n"),
        F.array_sort(F.collect_set("Description")).alias("descriptions"),
        F.array_sort(F.collect_set("feed")).alias("feeds"),
    )
    return out.where(F.col("_n") > 1).drop("_n")


def bronze_file_audit(gho: DataFrame, wdi: DataFrame, docs: DataFrame) -> DataFrame:
    """Per landing file of every feed: arrival time, rows, metadata tag rows and data rows."""

    def per_file(df: DataFrame, feed: str, first: str | None) -> DataFrame:
        tag = F.col(first).startswith("#") if first else F.lit(False)
        out = df.groupBy("landing_file").agg(
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(tag, 1)).alias("tag_rows"),
        )
        return out.select(F.lit(feed).alias("feed"), "landing_file", "landed_at", "rows", "tag_rows")

    out = per_file(gho, "who", "GHO_CODE").unionByName(per_file(wdi, "wdi", "Country_Name"))
    out = out.unionByName(per_file(docs, "overdoses", None))
    return out.withColumn("data_rows", F.col("rows") - F.col("tag_rows"))


# Columns that tell apart the observations of an indicator, country and year in the export feed.
OBSERVATION_CODES = (
    "SEX_CODE", "AGEGROUP_CODE", "GHECAUSES_CODE", "CHILDCAUSE_CODE", "GBDCHILDCAUSES_CODE", "WORLDBANKINCOMEGROUP_CODE", "REGION_CODE",
)


def indicator_observation_history(gho: DataFrame, wdi: DataFrame) -> DataFrame:
    """Versions of every observation of both indicator feeds: its successive states, each with the time it held.

    A state is whether any delivered row is published, and the distinct value
    texts. Rows are reduced to one per observation and file before the windows.
    """
    who_rows = gho.where(_not_tag(F.col("GHO_CODE"))).select(
        F.lit("who").alias("feed"), F.col("GHO_CODE").alias("Indicator"), F.col("COUNTRY_CODE").alias("Country"),
        F.col("YEAR_CODE").alias("Year_text"), *OBSERVATION_CODES, "landed_at", "landing_file",
        F.coalesce(F.col("PUBLISHSTATE_CODE") == health.PUBLISHED, F.lit(False)).alias("published"), F.col("Numeric").alias("value"),
    )
    wdi_rows = wdi.where(_not_tag(F.col("Indicator_Code"))).select(
        F.lit("wdi").alias("feed"), F.col("Indicator_Code").alias("Indicator"), F.col("Country_ISO3").alias("Country"),
        F.col("Year").alias("Year_text"), *[F.lit(None).cast("string").alias(c) for c in OBSERVATION_CODES], "landed_at",
        "landing_file", F.lit(True).alias("published"), F.col("Value").alias("value"),
    )
    key = ["feed", "Indicator", "Country", "Year_text", *OBSERVATION_CODES]
    deliveries = who_rows.unionByName(wdi_rows).groupBy(*key, "landed_at", "landing_file").agg(
        F.struct(F.max("published").alias("published"), F.array_sort(F.collect_set("value")).alias("values")).alias("state")
    )
    in_order = Window.partitionBy(*key).orderBy("landed_at", "landing_file")
    changed = (~F.col("state").eqNullSafe(F.lag("state").over(in_order))).cast("int")
    numbered = deliveries.withColumn("changed", changed).withColumn("version", F.sum("changed").over(in_order).cast("int"))
    versions = numbered.groupBy(*key, "version").agg(
        F.min("landed_at").alias("valid_from"), F.first("state").alias("state"), F.count(F.lit(1)).alias("deliveries")
    )
    following = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("version"))
    return versions.select(*key, "version", "valid_from", following.alias("valid_to"), "state.published", "state.values", "deliveries")


def silver_duplicate_keys(panel: DataFrame) -> DataFrame:
    """Panel keys holding more than one row, with the spread of their values."""
    out = panel.groupBy("Indicator", "Country", "Year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("Value").alias("n_values"),
        F.min("Value").alias("min_value"),
        F.max("Value").alias("max_value"),
    )
    return out.where(F.col("n_rows") > 1)


def who_exact_duplicate_lines(gho: DataFrame) -> DataFrame:
    """Export lines repeated verbatim within one landing file, with their number of copies."""
    cols = who_data_columns(gho) + ["landing_file"]
    out = gho.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("copies"))
    return out.where(F.col("copies") > 1)


def entity_mentions(docs: DataFrame) -> DataFrame:
    """One row per entity entry of every valid ``entityKey``: ``entity_id, name, code``."""
    parsed = docs.select(parse_json_map("entityKey", ENTITY_MAP).alias("_m"))
    rows = explode_map(parsed, "_m", key_name="_id")
    return rows.select(lenient_long("_id").alias("entity_id"), "name", "code")


def entity_name_conflicts(docs: DataFrame) -> DataFrame:
    """Entity ids carrying more than one ``(name, code)`` pair across the documents."""
    out = entity_mentions(docs).groupBy("entity_id").agg(
        F.size(F.collect_set(F.struct("name", "code"))).alias("_pairs"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set("code")).alias("codes"),
        F.count(F.lit(1)).alias("documents"),
    )
    return out.where(F.col("_pairs") > 1).drop("_pairs")


def overdose_stale_revisions(docs: DataFrame) -> DataFrame:
    """Deaths cells whose latest-arriving document carries an older revision than another document."""
    cells = health.death_cells(docs, keep=("landed_at", "landing_file"))
    has = F.col("updatedAt").isNotNull()
    out = cells.groupBy("datasetName", "entity_id", "year").agg(
        F.max("updatedAt").alias("newest_updated_at"),
        F.max(
            F.struct(
                F.col("landed_at").alias("a"),
                F.col("landing_file").alias("f"),
                has.alias("h"),
                F.col("updatedAt").alias("u"),
            )
        ).alias("_last"),
    )
    last = F.col("_last.u")
    stale = F.col("newest_updated_at").isNotNull() & (last.isNull() | (last < F.col("newest_updated_at")))
    return out.where(stale).select(
        "datasetName",
        "entity_id",
        "year",
        "newest_updated_at",
        last.alias("last_updated_at"),
        F.col("_last.f").alias("last_landing_file"),
    )


def _with_problems(docs: DataFrame) -> DataFrame:
    """The documents with ``problems``, the list of what keeps each from being decoded in full.

    ``invalid_json``: a payload is not a JSON object of the declared shape (this
    excludes the other checks); ``unequal_arrays``: a series record has arrays of
    differing lengths; ``unknown_entity``: a series names an entity id that the
    document's own dictionary lacks.
    """
    ents = parse_json_map("entityKey", ENTITY_MAP)
    vars_ = parse_json_map("variables", VARIABLE_MAP)
    parsed = docs.select("*", ents.alias("e"), vars_.alias("v"))
    invalid = F.col("e").isNull() | F.col("v").isNull()
    records = F.map_values(F.col("v"))
    unequal = F.exists(
        records,
        lambda r: (F.size(r["entities"]) != F.size(r["years"])) | (F.size(r["entities"]) != F.size(r["values"])),
    )
    ids = F.flatten(F.transform(records, lambda r: F.coalesce(r["entities"], F.array().cast("array<bigint>"))))
    unknown = F.exists(ids, lambda i: ~F.map_contains_key(F.col("e"), i.cast("string")))
    problems = F.when(invalid, F.array(F.lit("invalid_json"))).otherwise(
        F.filter(
            F.array(
                F.when(unequal, F.lit("unequal_arrays")),
                F.when(unknown, F.lit("unknown_entity")),
            ),
            lambda p: p.isNotNull(),
        )
    )
    return parsed.withColumn("problems", problems).drop("e", "v")


def overdose_document_problems(docs: DataFrame) -> DataFrame:
    """Documents that cannot be decoded in full, one row per problem found."""
    return _with_problems(docs).select("landing_file", "landed_at", F.explode("problems").alias("problem"))


def complete_documents(docs: DataFrame) -> DataFrame:
    """Documents without any problem, unchanged."""
    return _with_problems(docs).where(F.size("problems") == 0).drop("problems")


def wdi_revisions(wdi: DataFrame) -> DataFrame:
    """Development-indicator keys whose value text differs between deliveries."""
    rows = wdi.where(F.col("Indicator_Code").isNotNull() & _not_tag(F.col("Indicator_Code")))
    out = rows.groupBy("Indicator_Code", "Country_ISO3", "Year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("landing_file")).cast("long").alias("n_files"),
        _distinct_count_with_null(F.col("Value")).alias("_n"),
        F.array_sort(F.collect_set("Value")).alias("values"),
    )
    return out.where(F.col("_n") > 1).drop("_n")


def who_revisions(gho: DataFrame) -> DataFrame:
    """Export observations whose numeric text differs between lines, by their full natural key."""
    rows = gho.where(_not_tag(F.col("GHO_CODE")))
    out = rows.groupBy(*health.WHO_NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        _distinct_count_with_null(F.col("Numeric")).alias("_n"),
        F.array_sort(F.collect_set("Numeric")).alias("values"),
    )
    return out.where(F.col("_n") > 1).drop("_n")


def wdi_indicator_catalog(wdi: DataFrame) -> DataFrame:
    """Development indicator codes with their names, row counts and the exclusion rule that removes them."""
    rows = wdi.where(F.col("Indicator_Code").isNotNull() & _not_tag(F.col("Indicator_Code")))
    out = rows.groupBy("Indicator_Code", "Indicator_Name").agg(F.count(F.lit(1)).alias("rows"))
    rule = health.wdi_rule("Indicator_Code")
    return out.select(
        "Indicator_Code", "Indicator_Name", rule.isNotNull().alias("excluded"), rule.alias("rule"), "rows"
    )


def _value_counts(panel: DataFrame, side: str) -> DataFrame:
    return (
        panel.where(F.col("Country").isNotNull())
        .groupBy("Indicator", "Country", "Year", "Value")
        .agg(F.count(F.lit(1)).alias(side))
    )


def _expand(pairs: Column) -> Column:
    sorted_pairs = F.array_sort(pairs)
    return F.flatten(F.transform(sorted_pairs, lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))


def silver_vs_prior_diff(prior: DataFrame, panel: DataFrame) -> DataFrame:
    """Keys added, removed or changed between the prior curated panel and the new silver panel.

    Values are compared as multisets through per-value counts, so a key's rows
    are never gathered into one list unless the key differs.
    """
    keys = ["Indicator", "Country", "Year"]
    old = _value_counts(prior.select("Indicator", "Country", "Year", F.col("Value").cast("float")), "n_old")
    new = _value_counts(panel, "n_new")
    both = old.join(new, on=[*keys, "Value"], how="full_outer").na.fill(0, subset=["n_old", "n_new"])
    per_key = both.groupBy(*keys).agg(
        F.sum("n_old").alias("_old"),
        F.sum("n_new").alias("_new"),
        F.count(F.when(F.col("n_old") != F.col("n_new"), 1)).alias("_diff"),
        F.collect_list(F.when(F.col("n_old") > 0, F.struct(F.col("Value").alias("v"), F.col("n_old").alias("n")))).alias("_o"),
        F.collect_list(F.when(F.col("n_new") > 0, F.struct(F.col("Value").alias("v"), F.col("n_new").alias("n")))).alias("_n"),
    )
    status = (
        F.when(F.col("_old") == 0, F.lit("added")).when(F.col("_new") == 0, F.lit("removed")).otherwise(F.lit("changed"))
    )
    return per_key.where(F.col("_diff") > 0).select(
        *keys,
        status.alias("status"),
        _expand(F.col("_o")).alias("old_values"),
        _expand(F.col("_n")).alias("new_values"),
    )


def gold_join_coverage(wide: DataFrame, deaths: DataFrame) -> DataFrame:
    """Per country code of the wide panel: country-years that find deaths data and those lost in the join."""
    keys = deaths.select(F.col("Country_Code").alias("Country"), "Year").distinct().withColumn("_hit", F.lit(1))
    w = wide.where(F.col("Country").isNotNull()).select("Country", "Year")
    joined = w.join(keys, on=["Country", "Year"], how="left")
    out = joined.groupBy("Country").agg(
        F.count(F.lit(1)).alias("wide_rows"), F.count("_hit").alias("matched_rows")
    )
    return out.withColumn("lost_rows", F.col("wide_rows") - F.col("matched_rows"))


def malformed_value(code: str, value: str) -> Column:
    """True for a row, other than a tag row, whose value text is present but not a number; never NULL."""
    return _not_tag(F.col(code)) & F.col(value).isNotNull() & ~is_number(value)


def landing_quarantine(gho: DataFrame, wdi: DataFrame) -> DataFrame:
    """Indicator rows of both CSV feeds whose value text is present but not a number."""
    who = gho.where(malformed_value("GHO_CODE", "Numeric")).select(
        F.lit("who").alias("feed"),
        "landing_file",
        F.col("GHO_CODE").alias("Indicator"),
        F.col("COUNTRY_CODE").alias("Country"),
        F.col("YEAR_CODE").cast("string").alias("Year_text"),
        F.col("Numeric").alias("Value_text"),
    )
    dev = wdi.where(malformed_value("Indicator_Code", "Value")).select(
        F.lit("wdi").alias("feed"),
        "landing_file",
        F.col("Indicator_Code").alias("Indicator"),
        F.col("Country_ISO3").alias("Country"),
        F.col("Year").cast("string").alias("Year_text"),
        F.col("Value").alias("Value_text"),
    )
    return who.unionByName(dev)


def _country_pairs(gho: DataFrame, wdi: DataFrame, docs: DataFrame) -> DataFrame:
    """``(feed, code, name)`` of every country mention in the three feeds, tag rows and NULL codes left out."""
    who = gho.select(F.lit("who").alias("feed"), F.col("COUNTRY_CODE").alias("code"), F.col("COUNTRY_DISPLAY").alias("name"))
    dev = wdi.select(F.lit("wdi").alias("feed"), F.col("Country_ISO3").alias("code"), F.col("Country_Name").alias("name"))
    ents = entity_mentions(docs).select(F.lit("overdoses").alias("feed"), "code", "name")
    rows = who.unionByName(dev).unionByName(ents)
    return rows.where(F.col("code").isNotNull() & _not_tag(F.col("code")))


def country_name_variants(gho: DataFrame, wdi: DataFrame, docs: DataFrame) -> DataFrame:
    """Country codes carried under more than one name across the feeds.

    The joined gold table names countries instead of coding them, so a code
    spelled two ways splits one country over two names.
    """
    pairs = _country_pairs(gho, wdi, docs).where(F.col("name").isNotNull()).distinct()
    out = pairs.groupBy(F.col("code").alias("Country_Code")).agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set("feed")).alias("feeds"),
    )
    return out.where(F.size("names") > 1)


def country_feed_coverage(gho: DataFrame, wdi: DataFrame, docs: DataFrame) -> DataFrame:
    """Per country code: which feeds carry it. Only codes carried by an indicator feed and the deaths feed can reach gold."""
    pairs = _country_pairs(gho, wdi, docs).select("feed", "code").distinct()
    out = pairs.groupBy(F.col("code").alias("Country_Code")).agg(
        *[F.max(F.col("feed") == F.lit(f)).alias(f"in_{f}") for f in ("who", "wdi", "overdoses")]
    )
    return out.withColumn(
        "reaches_gold", (F.col("in_who") | F.col("in_wdi")) & F.col("in_overdoses")
    )


def gold_value_sources(gho: DataFrame, wdi: DataFrame) -> DataFrame:
    """Where each selected-indicator value of the wide panel comes from, and what missing values do to it.

    One row per ``(Indicator, Country, Year)``: the rows behind the value, how
    many of them have no number and so count as 0, the average with and without
    those, and the landing files in ascending order.
    """
    who = health.who_kept_rows(gho).select(
        F.col("GHO_CODE").alias("Indicator"), F.col("COUNTRY_CODE").alias("Country"),
        F.explode(year_tokens("YEAR_CODE")).alias("Year"), health.who_value().alias("Value"), "landing_file",
    )
    dev = health.wdi_kept_rows(wdi).select(
        F.col("Indicator_Code").alias("Indicator"), F.col("Country_ISO3").alias("Country"), "Year",
        lenient_float("Value").alias("Value"), "landing_file",
    )
    rows = filter_range(who, "Year", health.YEAR_MIN, health.YEAR_MAX).unionByName(dev)
    rows = rows.where(F.col("Indicator").isin(*health.SELECTED_INDICATORS))
    missing = F.col("Value").isNull() | F.isnan("Value")
    return rows.groupBy("Indicator", "Country", "Year").agg(
        F.count("*").alias("n_rows"),
        F.count_if(missing).alias("n_missing"),
        F.avg(health.zero_if_null(F.col("Value")).cast("double")).alias("value"),
        F.avg(F.when(~missing, F.col("Value").cast("double"))).alias("value_without_missing"),
        F.sort_array(F.collect_set("landing_file")).alias("landing_files"),
    )
