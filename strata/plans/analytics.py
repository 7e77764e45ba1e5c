"""Analyses of the silver and gold panels.

Every analysis first reduces rows to the grain it needs with a partially
aggregated ``groupBy`` and only then applies windows or distinct counts, so a
hot country or indicator never puts more than one row per key into a window
partition, and the windows run over already aggregated data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.values import lenient_float, year_tokens
from strata.operators.filters import filter_range
from strata.operators.relational import pivot_avg
from strata.plans import health


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def indicator_values(panel: DataFrame) -> DataFrame:
    """One value per ``(Indicator, Country, Year)``: the average, in double, of its rows (zeros count).

    Rows with a NULL country are left out.
    """
    return (
        panel.where(F.col("Country").isNotNull())
        .groupBy("Indicator", "Country", "Year")
        .agg(F.avg(F.col("Value").cast("double")).alias("value"))
    )


def indicator_coverage(panel: DataFrame) -> DataFrame:
    """Per indicator: rows, distinct countries, distinct years, country-years and zero-filled rows."""
    cells = panel.groupBy("Indicator", "Country", "Year").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("Value") == 0, 1)).alias("zeros")
    )
    return cells.groupBy("Indicator").agg(
        F.sum("n").cast("long").alias("rows"),
        F.countDistinct("Country").alias("countries"),
        F.countDistinct("Year").alias("years"),
        F.count(F.when(F.col("Country").isNotNull(), 1)).alias("country_years"),
        F.sum("zeros").cast("long").alias("zero_rows"),
    )


def country_year_completeness(wide: DataFrame) -> DataFrame:
    """Per row of the wide panel: how many of the selected indicator columns hold a non-zero value."""
    present = sum((F.when(_q(c) != 0, 1).otherwise(0) for c in health.WIDE_CODES), F.lit(0))
    return wide.select("Country", "Year", present.cast("int").alias("present"))


def indicator_year_summary(panel: DataFrame) -> DataFrame:
    """Per ``(Indicator, Year)``: rows, distinct countries, mean, minimum, maximum and sample deviation."""
    v = F.col("Value").cast("double")
    return panel.groupBy("Indicator", "Year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("Country").alias("n_countries"),
        F.avg(v).alias("mean_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.stddev_samp(v).alias("stddev_value"),
    )


def indicator_year_median_approx(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ``(Indicator, Year)``: exact row count and an approximate median (rank error about 1/accuracy)."""
    return panel.groupBy("Indicator", "Year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("Value", 0.5, accuracy).alias("median_value"),
    )


def indicator_country_distinct_approx(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per indicator: an approximate count of distinct reporting countries (HyperLogLog++)."""
    return panel.groupBy("Indicator").agg(F.approx_count_distinct("Country", rsd).alias("approx_countries"))


def life_expectancy_rank(gold: DataFrame) -> DataFrame:
    """Rank of each gold row by life expectancy within its year; ties share a rank and the next skips."""
    w = Window.partitionBy("Year").orderBy(F.col("Life_Expectancy").desc_nulls_last())
    return gold.select(
        "Country",
        "Year",
        "Life_Expectancy",
        F.when(F.col("Life_Expectancy").isNull(), F.lit(1)).otherwise(F.rank().over(w)).cast("int").alias("rank"),
    )


def indicator_year_over_year(panel: DataFrame) -> DataFrame:
    """Change of each indicator per country against its previous reported year."""
    w = Window.partitionBy("Indicator", "Country").orderBy("Year")
    vals = indicator_values(panel)
    return vals.select(
        "Indicator",
        "Country",
        "Year",
        "value",
        F.lag("Year").over(w).alias("prev_year"),
        (F.col("value") - F.lag("value").over(w)).alias("change"),
    )


def indicator_rolling_mean(panel: DataFrame, years: int = 3) -> DataFrame:
    """Trailing average over the last ``years`` calendar years that have a value."""
    w = Window.partitionBy("Indicator", "Country").orderBy("Year").rangeBetween(-(years - 1), 0)
    vals = indicator_values(panel)
    return vals.select(
        "Indicator",
        "Country",
        "Year",
        "value",
        F.count("value").over(w).cast("int").alias("years_in_window"),
        F.avg("value").over(w).alias("rolling_mean"),
    )


def indicator_gap_fill(panel: DataFrame) -> DataFrame:
    """Complete annual series per ``(Indicator, Country)``, inner gaps filled by linear interpolation.

    Each reported year looks ahead to the next reported year and emits itself
    plus the missing years in between, so one window pass and one explode build
    the series without a join.
    """
    w = Window.partitionBy("Indicator", "Country").orderBy("Year")
    vals = indicator_values(panel).select(
        "Indicator",
        "Country",
        F.col("Year").alias("y1"),
        F.col("value").alias("v1"),
        F.lead("Year").over(w).alias("y2"),
        F.lead("value").over(w).alias("v2"),
    )
    spread = vals.select(
        "*", F.explode(F.sequence(F.col("y1"), F.coalesce(F.col("y2") - 1, F.col("y1")))).alias("Year")
    )
    frac = (F.col("Year") - F.col("y1")).cast("double") / (F.col("y2") - F.col("y1")).cast("double")
    return spread.select(
        "Indicator",
        "Country",
        "Year",
        F.when(F.col("Year") == F.col("y1"), F.col("v1"))
        .otherwise(F.col("v1") + (F.col("v2") - F.col("v1")) * frac)
        .alias("value"),
        (F.col("Year") != F.col("y1")).alias("filled"),
    )


def _who_years(df: DataFrame, bounded: bool = True) -> DataFrame:
    out = df.withColumn("Year", F.explode(year_tokens("YEAR_CODE")))
    return filter_range(out, "Year", health.YEAR_MIN, health.YEAR_MAX) if bounded else out


def who_sex_gap(gho: DataFrame) -> DataFrame:
    """Female minus male life expectancy per country and year, from the sex-specific export rows."""
    rows = gho.where(
        (F.col("GHO_CODE") == health.LIFE_EXPECTANCY)
        & (F.col("PUBLISHSTATE_CODE") == health.PUBLISHED)
        & F.col("COUNTRY_CODE").isNotNull()
        & F.col("SEX_CODE").isin("FMLE", "MLE")
    ).withColumn("v", lenient_float("Numeric").cast("double"))
    rows = _who_years(rows.where(F.col("v").isNotNull()))
    out = rows.groupBy(F.col("COUNTRY_CODE").alias("Country"), "Year").agg(
        F.avg(F.when(F.col("SEX_CODE") == "FMLE", F.col("v"))).alias("female"),
        F.avg(F.when(F.col("SEX_CODE") == "MLE", F.col("v"))).alias("male"),
    )
    out = out.where(F.col("female").isNotNull() & F.col("male").isNotNull())
    return out.withColumn("gap", F.col("female") - F.col("male"))


def who_cause_shares(gho: DataFrame) -> DataFrame:
    """Share of each cause within cause-broken-down indicators per country and year."""
    rows = gho.where(
        (F.col("PUBLISHSTATE_CODE") == health.PUBLISHED)
        & F.col("GHO_CODE").isNotNull()
        & ~F.col("GHO_CODE").startswith("#")
        & F.col("GHECAUSES_CODE").isNotNull()
    ).withColumn("v", lenient_float("Numeric").cast("double"))
    rows = _who_years(rows.where(F.col("v").isNotNull()), bounded=False)
    keys = ["GHO_CODE", "COUNTRY_CODE", "Year"]
    vals = rows.groupBy(*keys, "GHECAUSES_CODE").agg(F.avg("v").alias("value"))
    total = F.sum("value").over(Window.partitionBy(*keys))
    return vals.select(
        *keys, "GHECAUSES_CODE", "value", F.when(total != 0, F.col("value") / total).alias("share")
    )


def regional_life_expectancy(gho: DataFrame) -> DataFrame:
    """Average life expectancy per region and year, each country weighted equally."""
    rows = health.who_kept_rows(gho).where(
        (F.col("GHO_CODE") == health.LIFE_EXPECTANCY)
        & F.col("COUNTRY_CODE").isNotNull()
        & F.col("REGION_CODE").isNotNull()
    ).withColumn("v", lenient_float("Numeric").cast("double"))
    rows = _who_years(rows.where(F.col("v").isNotNull()))
    per_country = rows.groupBy("REGION_CODE", "COUNTRY_CODE", "Year").agg(F.avg("v").alias("v"))
    return per_country.groupBy("REGION_CODE", "Year").agg(
        F.count(F.lit(1)).alias("countries"), F.avg("v").alias("mean_life_expectancy")
    )


def indicator_pivot_all(panel: DataFrame) -> DataFrame:
    """Wide country-year panel with one averaged column per indicator code found (NULL where none)."""
    return pivot_avg(panel, ["Country", "Year"], "Indicator", "Value")


# ----------------------------------------------------------- gold analyses

PREDICTORS = tuple(c for c in health.GOLD_MEASURES if c != "Life_Expectancy")


def life_expectancy_correlations(gold: DataFrame) -> DataFrame:
    """Pearson correlation of each other gold measure with life expectancy, in one pass."""
    le = F.col("Life_Expectancy").cast("double")
    aggs = []
    for c in PREDICTORS:
        x = _q(c).cast("double")
        both = x.isNotNull() & le.isNotNull()
        bx, by = F.when(both, x), F.when(both, le)
        # try_divide: a zero variance gives NULL instead of failing under ANSI mode.
        aggs.append(F.try_divide(F.covar_samp(bx, by), F.stddev_samp(bx) * F.stddev_samp(by)).alias(f"r_{c}"))
        aggs.append(F.count(F.when(both, 1)).alias(f"n_{c}"))
    row = gold.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(F.isnan(F.col(f"r_{c}")), None).otherwise(F.col(f"r_{c}")).alias("correlation"),
                F.col(f"n_{c}").alias("n_rows"),
            )
            for c in PREDICTORS
        ]
    )
    return row.select(F.inline(pairs))


def _partition_r(columns: list[str]):
    k = len(columns)

    def qr_blocks(batches):
        blocks = []
        for pdf in batches:
            if len(pdf):
                blocks.append(pdf[columns].to_numpy(dtype=np.float64))
        if not blocks:
            return
        m = np.vstack(blocks)
        r = np.linalg.qr(m, mode="r")
        out = np.zeros((k, k))
        out[: r.shape[0], :] = r
        yield pd.DataFrame({"row": np.arange(k), **{f"c{i}": out[:, i] for i in range(k)}})

    return qr_blocks


def life_expectancy_regression(gold: DataFrame, groups: int = 64) -> DataFrame:
    """Ordinary least squares of life expectancy on the other gold measures plus an intercept.

    Tall-skinny QR: every partition reduces its rows to a small triangular
    factor R with numpy; the factors are stacked and reduced again in a bounded
    number of groups, and the driver solves the final 16 x 16 system with a
    minimum-norm least-squares solve. Only factors, never rows, leave the tasks.
    Rows with any NULL measure are left out.
    """
    cols = ["one", *PREDICTORS, "Life_Expectancy"]
    usable = gold.where(F.greatest(*[_q(c).isNull() for c in health.GOLD_MEASURES]) == F.lit(False)).select(
        F.lit(1.0).alias("one"), *[_q(c).cast("double").alias(c) for c in (*PREDICTORS, "Life_Expectancy")]
    )
    k = len(cols)
    schema = T.StructType([T.StructField("row", T.LongType())] + [T.StructField(f"c{i}", T.DoubleType()) for i in range(k)])
    factors = usable.mapInPandas(_partition_r(cols), schema)
    factor_cols = [f"c{i}" for i in range(k)]
    grouped = factors.withColumn("_g", F.spark_partition_id() % groups)

    def reduce_group(pdf: pd.DataFrame) -> pd.DataFrame:
        r = np.linalg.qr(pdf[factor_cols].to_numpy(dtype=np.float64), mode="r")
        out = np.zeros((k, k))
        out[: r.shape[0], :] = r
        return pd.DataFrame({"row": np.arange(k), **{f"c{i}": out[:, i] for i in range(k)}})

    reduced = grouped.groupBy("_g").applyInPandas(reduce_group, schema).collect()
    n_rows = usable.count()
    coef = np.full(k - 1, np.nan)
    if reduced and n_rows:
        stacked = np.array([[r[f"c{i}"] for i in range(k)] for r in reduced])
        r = np.linalg.qr(stacked, mode="r")
        coef = np.linalg.lstsq(r[:, : k - 1], r[:, k - 1], rcond=None)[0]
    spark = gold.sparkSession
    terms = ["intercept", *PREDICTORS]
    rows = [(t, float(c) if np.isfinite(c) else None, int(n_rows)) for t, c in zip(terms, coef)]
    return spark.createDataFrame(rows, "term string, coefficient double, n_rows bigint")


def life_expectancy_prediction(gold: DataFrame, last_training_year: int) -> DataFrame:
    """Least-squares prediction of life expectancy from the other gold measures, for every row.

    The model learns from rows up to ``last_training_year`` whose life expectancy
    is known (0 marks a filled gap). Measures are standardised first, as their
    sizes differ by many orders; a missing one counts as average. Without
    training rows every prediction is NULL.
    """
    life = F.col("Life_Expectancy")
    training = F.coalesce((F.col("Year") <= last_training_year) & (life != 0), F.lit(False))
    learned = gold.where(training)
    spread = learned.agg(
        *[f(_q(c).cast("double")).alias(f"{name}_{c}") for c in PREDICTORS for name, f in (("mean", F.avg), ("dev", F.stddev_pop))]
    ).first()

    def scaled(c: str) -> Column:
        if not spread[f"dev_{c}"]:
            return F.lit(0.0)
        return F.coalesce((_q(c).cast("double") - spread[f"mean_{c}"]) / spread[f"dev_{c}"], F.lit(0.0))

    model = life_expectancy_regression(learned.select(life, *[scaled(c).alias(c) for c in PREDICTORS]))
    weights = {r["term"]: r["coefficient"] for r in model.collect()}
    prediction = F.lit(weights["intercept"]).cast("double")
    for c in PREDICTORS:
        prediction = prediction + F.lit(weights[c]).cast("double") * scaled(c)
    return gold.select("Country", "Year", life, training.alias("training"), prediction.alias("prediction"))


def country_clusters(gold: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group countries by their average indicator profile with k-means on standardised features.

    Each country's profile is the average over its years of every gold
    measure; features are scaled to unit variance and centred before
    clustering with Spark ML's distributed k-means.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    profile = gold.where(F.col("Country").isNotNull()).groupBy("Country").agg(
        *[F.coalesce(F.avg(_q(c).cast("double")), F.lit(0.0)).alias(c) for c in health.GOLD_MEASURES]
    ).checkpoint()  # scaling, fitting and assigning each read the profiles
    vec = VectorAssembler(inputCols=list(health.GOLD_MEASURES), outputCol="_raw").transform(profile)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    n = scaled.count()
    if n < 2:  # nothing to compare: k-means needs two countries
        return profile.select("Country", F.lit(0).alias("cluster"), F.lit(1).cast("bigint").alias("countries_in_cluster"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled).select("Country", F.col("cluster").cast("int").alias("cluster"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("countries_in_cluster"))
    return assigned.join(sizes, "cluster").select("Country", "cluster", "countries_in_cluster")


def indicator_means_by_group(gho: DataFrame) -> DataFrame:
    """Mean of every export indicator per year by region, income group, both and overall, from one pass over the rows.

    ``level`` tells a total (``all``, or the column that a level leaves out) from the
    group of rows that lack a region or income group themselves; both show NULL.
    Values that are not numbers are left out.
    """
    value = health.who_value()
    rows = health.who_kept_rows(gho).select(
        F.col("GHO_CODE").alias("Indicator"), F.explode(year_tokens("YEAR_CODE")).alias("Year"), "REGION_CODE",
        "WORLDBANKINCOMEGROUP_CODE", value.alias("value"),
    )
    rows = rows.where(F.col("Year").between(health.YEAR_MIN, health.YEAR_MAX) & F.col("value").isNotNull() & ~F.isnan("value"))
    always, region, income = ["Indicator", "Year"], "REGION_CODE", "WORLDBANKINCOMEGROUP_CODE"
    groups = rows.groupingSets([[*always, region], [*always, income], [*always, region, income], always], *always, region, income)
    level = F.when(F.grouping(region) + F.grouping(income) == 2, "all").when(F.grouping(region) == 1, "income")
    level = level.when(F.grouping(income) == 1, "region").otherwise("region_income")
    out = groups.agg(
        level.alias("level"), F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("value").cast("double")).alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
    return out.select(*always, "level", region, income, "n_rows", "mean_value", "min_value", "max_value")


def life_expectancy_declines(gold: DataFrame) -> DataFrame:
    """Longest runs of falling life expectancy per country, with the change in deaths over each.

    Country-years are first averaged; those without a life expectancy (stored as 0)
    are skipped, so a fall may span missing years. Each decline starts at the year
    before its first fall.
    """
    measures = ["Life_Expectancy", *[name for _, name in health.DEATH_COLUMNS]]
    years = gold.where("Life_Expectancy <> 0").groupBy("Country", "Year").agg(*[F.avg(m).alias(m) for m in measures])
    in_order = Window.partitionBy("Country").orderBy("Year")
    stays = F.coalesce(F.col("Life_Expectancy") >= F.lag("Life_Expectancy").over(in_order), F.lit(True))
    runs = years.withColumn("stays", stays.cast("int")).withColumn("run", F.sum("stays").over(in_order))
    at = lambda pick, m: pick(m, "Year")
    declines = runs.groupBy("Country", "run").agg(
        F.min("Year").alias("from_year"), F.max("Year").alias("to_year"), (F.count(F.lit(1)) - 1).cast("int").alias("falls"),
        *[(at(F.max_by, m) - at(F.min_by, m)).alias(f"{m}_change") for m in measures],
    )
    return declines.where("falls > 0").drop("run")


def indicator_screening(panel: DataFrame) -> DataFrame:
    """Correlation of every indicator with life expectancy over the country-years that have both.

    Repeated rows of a country-year are averaged first. The correlation is NULL for
    fewer than two pairs, or if either side never varies.
    """
    cells = indicator_values(panel)
    target = cells.where(F.col("Indicator") == health.LIFE_EXPECTANCY).select("Country", "Year", F.col("value").alias("target"))
    pairs = cells.where(F.col("Indicator") != health.LIFE_EXPECTANCY).join(target, ["Country", "Year"], "left")
    met = lambda c: F.when(F.col("target").isNotNull(), F.col(c))
    varies = (F.min(met("value")) < F.max(met("value"))) & (F.min("target") < F.max("target"))
    return pairs.groupBy("Indicator").agg(
        F.count("target").alias("n_pairs"), F.countDistinct(met("Country")).alias("countries"),
        F.when(varies, F.corr(met("value"), F.col("target"))).alias("correlation"),
    )
