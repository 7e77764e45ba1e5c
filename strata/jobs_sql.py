"""Expected-result SQL (DuckDB dialect) stating what the jobs return, over the landing tables by name.

Each statement computes one job's result directly from the landing tables
(``gho_rows``, ``wdi_rows``, ``overdose_documents``, ``health_indicators_prior``),
independently of the Spark implementation, and serves as its check. Shared
steps are written once as common table expressions and joined into each
statement.
"""

# Lenient integer: whole-number text only, NULL otherwise.
def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim(CAST({x} AS VARCHAR)), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST({x} AS VARCHAR)) AS INTEGER) END)"


# Lenient 32-bit float with the zero fill of the panels (NULL and NaN become 0).
def _float0(x: str) -> str:
    return f"(CASE WHEN TRY_CAST({x} AS FLOAT) IS NULL OR isnan(TRY_CAST({x} AS FLOAT)) THEN CAST(0 AS FLOAT) ELSE TRY_CAST({x} AS FLOAT) END)"


WHO_FILTER = """GHO_CODE IS NOT NULL AND NOT starts_with(GHO_CODE, '#') AND GHO_CODE <> 'WHOSIS_000015'
    AND PUBLISHSTATE_CODE = 'PUBLISHED' AND (SEX_CODE IS NULL OR SEX_CODE = 'BTSX')"""

WDI_EXCLUDED = """(starts_with(Indicator_Code, 'SP.DYN.LE') OR starts_with(Indicator_Code, 'SP.DYN.AMRT')
    OR starts_with(Indicator_Code, 'SP.DYN.TO') OR starts_with(Indicator_Code, 'PA.') OR starts_with(Indicator_Code, 'PX.')
    OR ends_with(Indicator_Code, '.FE') OR ends_with(Indicator_Code, '.MA') OR ends_with(Indicator_Code, '.CN')
    OR ends_with(Indicator_Code, '.KN') OR contains(Indicator_Code, '.FE.') OR contains(Indicator_Code, '.MA.'))"""


def _who_clean(table: str = "gho_rows", value: str | None = None, years: str = "tokens") -> str:
    value = value or _float0("Numeric")
    if years == "tokens":
        src = f"""SELECT r.*, {_int('tok')} AS _year FROM {table} r, unnest(string_split(CAST(YEAR_CODE AS VARCHAR), '-')) AS t(tok)
        WHERE {WHO_FILTER}"""
    else:
        src = f"""SELECT r.*, unnest(CASE WHEN len(string_split(CAST(YEAR_CODE AS VARCHAR), '-')) = 2
                   AND {_int("string_split(CAST(YEAR_CODE AS VARCHAR), '-')[1]")} IS NOT NULL
                   AND {_int("string_split(CAST(YEAR_CODE AS VARCHAR), '-')[2]")} IS NOT NULL
              THEN generate_series(least({_int("string_split(CAST(YEAR_CODE AS VARCHAR), '-')[1]")}, {_int("string_split(CAST(YEAR_CODE AS VARCHAR), '-')[2]")}),
                                   greatest({_int("string_split(CAST(YEAR_CODE AS VARCHAR), '-')[1]")}, {_int("string_split(CAST(YEAR_CODE AS VARCHAR), '-')[2]")}))
              ELSE list_transform(string_split(CAST(YEAR_CODE AS VARCHAR), '-'), lambda x: {_int('x')}) END) AS _year
        FROM {table} r WHERE {WHO_FILTER}"""
    return f"""SELECT GHO_CODE AS Indicator, GHO_DISPLAY AS Description, COUNTRY_CODE AS Country,
        CAST(_year AS INTEGER) AS Year, {value} AS Value, landing_file, landed_at, GHO_DISPLAY
    FROM ({src}) WHERE _year BETWEEN 2000 AND 2018"""


WHO_CLEAN = _who_clean()

WDI_CLEAN = f"""SELECT Indicator_Code AS Indicator, Indicator_Name AS Description, Country_ISO3 AS Country,
        Year, Value, landing_file, landed_at FROM (
    SELECT Indicator_Code, Indicator_Name, Country_ISO3, {_int('Year')} AS Year, {_float0('Value')} AS Value, landing_file, landed_at
    FROM wdi_rows WHERE Indicator_Code IS NOT NULL AND NOT starts_with(Indicator_Code, '#'))
  WHERE Year BETWEEN 2000 AND 2018 AND NOT {WDI_EXCLUDED}"""

PANEL_CTES = f"""who_clean AS ({WHO_CLEAN}),
wdi_clean AS ({WDI_CLEAN}),
silver AS (
  SELECT t.Indicator, t.Country, t.Year, CASE WHEN s.Indicator IS NOT NULL THEN s.Value ELSE t.Value END AS Value
  FROM who_clean t LEFT JOIN wdi_clean s ON s.Indicator = t.Indicator AND s.Year = t.Year AND s.Country = t.Country
  UNION ALL
  SELECT s.Indicator, s.Country, s.Year, s.Value FROM wdi_clean s
  WHERE NOT EXISTS (SELECT 1 FROM who_clean t WHERE s.Indicator = t.Indicator AND s.Year = t.Year AND s.Country = t.Country)
)"""

WIDE_CODES = (
    "BX.TRF.PWKR.CD.DT", "EN.ATM.CO2E.LF.ZS", "GFDD.OI.02", "HWF_0001", "NY.GDP.PCAP.CD",
    "SE.TER.GRAD.HL.ZS", "WHOSIS_000001", "WHOSIS_000004", "WHS7_156", "WHS9_93",
)
WIDE_CTE = "wide AS (SELECT Country, Year, " + ", ".join(
    f"COALESCE(AVG(CASE WHEN Indicator = '{c}' THEN CAST(Value AS DOUBLE) END), 0) AS \"{c}\"" for c in WIDE_CODES
) + " FROM silver WHERE Indicator IN (" + ", ".join(f"'{c}'" for c in WIDE_CODES) + ") GROUP BY Country, Year)"

ENTITY_TYPE = "'\"MAP(VARCHAR, STRUCT(name VARCHAR, code VARCHAR))\"'"
VARIABLE_TYPE = "'\"MAP(VARCHAR, STRUCT(datasetName VARCHAR, updatedAt VARCHAR, years VARCHAR[], entities BIGINT[], \\\"values\\\" FLOAT[]))\"'"

DEATH_COLUMNS = (
    ("Cocaine use disorders", "Cocaine_Deaths"),
    ("Drug use disorders", "Illicit_Drug_Deaths"),
    ("Opioid use disorders", "Opioids_Deaths"),
    ("Alcohol use disorders", "Alcohol_Deaths"),
    ("Other drug use disorders", "Other_Illicit_Deaths"),
    ("Amphetamine use disorders", "Amphetamine_Deaths"),
)
DEATHS_LIST = ", ".join(c for _, c in DEATH_COLUMNS)

CELL_CTES = f"""recs AS (
  SELECT landing_file, landed_at, unnest(map_values(json_transform(variables, {VARIABLE_TYPE}))) AS r
  FROM overdose_documents WHERE json_valid(variables) AND json_type(variables) = 'OBJECT'
),
cells AS (
  SELECT landing_file, landed_at, r.datasetName AS datasetName, TRY_CAST(r.updatedAt AS TIMESTAMPTZ) AS updatedAt,
         r.entities[i] AS entity_id, r.years[i] AS year, r."values"[i] AS value
  FROM (SELECT *, unnest(generate_series(1, greatest(len(r.entities), len(r.years), len(r."values")))) AS i
        FROM recs WHERE r.entities IS NOT NULL AND r.years IS NOT NULL AND r."values" IS NOT NULL
          AND greatest(len(r.entities), len(r.years), len(r."values")) > 0)
),
ents AS (
  SELECT DISTINCT landing_file, TRY_CAST(e.key AS BIGINT) AS entityKey, e.value.name AS name, e.value.code AS code
  FROM (SELECT landing_file, unnest(map_entries(json_transform(entityKey, {ENTITY_TYPE}))) AS e
        FROM overdose_documents WHERE json_valid(entityKey) AND json_type(entityKey) = 'OBJECT')
)"""


def _deaths_ctes(partition: str = "") -> str:
    part = f"{partition}, " if partition else ""
    sel = f"{partition}, " if partition else ""
    return f"""latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {part}datasetName, entity_id, year
         ORDER BY updatedAt DESC NULLS LAST, value DESC NULLS LAST) AS rn FROM cells) WHERE rn = 1
),
per_entity AS (
  SELECT {sel}entity_id, year, """ + ", ".join(
        f"MAX(CASE WHEN datasetName = '{d}' THEN value END) AS {c}" for d, c in DEATH_COLUMNS
    ) + f""" FROM latest GROUP BY {sel}entity_id, year
),
deaths AS (
  SELECT {"w." + sel if partition else ""}name AS Country_Name, code AS Country_Code, CAST({_int('year')} AS INTEGER) AS Year, """ + ", ".join(
        f"COALESCE(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, CAST(0 AS FLOAT)) AS {c}" for _, c in DEATH_COLUMNS
    ) + f"""
  FROM per_entity w JOIN {"ents" if partition else "(SELECT DISTINCT entityKey, name, code FROM ents)"} e
    ON w.entity_id = e.entityKey{f" AND w.{partition} = e.{partition}" if partition else ""}
  WHERE {_int('year')} BETWEEN 2000 AND 2018 AND code IS NOT NULL
)"""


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
GOLD_SELECT = "SELECT d.Country_Name AS Country, d.Year AS Year, " + ", ".join(
    f'w."{code}" AS {name}' for code, name in GOLD_NAMES
) + ", " + ", ".join(f"d.{c}" for _, c in DEATH_COLUMNS) + " FROM wide w JOIN deaths d ON w.Year = d.Year AND w.Country = d.Country_Code"

GOLD_CTES = f"""{PANEL_CTES},
{WIDE_CTE},
{CELL_CTES},
{_deaths_ctes()},
gold AS ({GOLD_SELECT})"""

GOLD_ALL_INDICATORS_SQL = f"WITH {GOLD_CTES} SELECT * FROM gold"

WHO_TO_SILVER_SQL = f"WITH who_clean AS ({WHO_CLEAN}) SELECT Indicator, Country, Year, Value FROM who_clean"
WDI_TO_SILVER_SQL = f"WITH wdi_clean AS ({WDI_CLEAN}) SELECT Indicator, Country, Year, Value FROM wdi_clean"
HEALTH_INDICATORS_SILVER_SQL = f"WITH {PANEL_CTES} SELECT * FROM silver"

INDICATOR_DESCRIPTIONS_SQL = f"""WITH {PANEL_CTES},
wp AS (SELECT DISTINCT Indicator, Description FROM who_clean),
dp AS (SELECT DISTINCT Indicator, Description FROM wdi_clean),
bad AS (SELECT 1 AS x FROM wp JOIN (SELECT Indicator FROM dp GROUP BY Indicator HAVING count(*) > 1) m USING (Indicator) LIMIT 1),
merged AS (
  SELECT t.Indicator, CASE WHEN s.Indicator IS NOT NULL THEN s.Description ELSE t.Description END AS Description
  FROM wp t LEFT JOIN dp s ON t.Indicator = s.Indicator
  UNION ALL SELECT s.Indicator, s.Description FROM dp s WHERE NOT EXISTS (SELECT 1 FROM wp t WHERE t.Indicator = s.Indicator)
)
SELECT * FROM merged WHERE NOT EXISTS (SELECT 1 FROM bad)
UNION ALL SELECT * FROM wp WHERE EXISTS (SELECT 1 FROM bad)"""

SELECTED_BUT_TARGET = ("WHOSIS_000004", "WHS7_156", "WHS9_93", "NY.GDP.PCAP.CD", "BX.TRF.PWKR.CD.DT",
                       "EN.ATM.CO2E.LF.ZS", "GFDD.OI.02", "HWF_0001", "SE.TER.GRAD.HL.ZS")
REPORT_DESCRIPTIONS_SQL = f"""SELECT * FROM ({INDICATOR_DESCRIPTIONS_SQL}) WHERE Indicator IN ({', '.join(f"'{c}'" for c in SELECTED_BUT_TARGET)})"""
REPORT_TREND_SQL = f"WITH {GOLD_CTES} SELECT * FROM gold WHERE Year <= 2016 ORDER BY Year"
REPORT_DOCTORS_SQL = f"WITH {GOLD_CTES} SELECT Country, Medical_Doctors FROM gold WHERE Year <= 2016 ORDER BY Year"
GOLD_FIRST_ROWS_SQL = f"WITH {GOLD_CTES} SELECT * FROM gold ORDER BY Country NULLS FIRST, Year NULLS FIRST LIMIT 10"
GOLD_HEALTH_INDICATORS_SQL = f"WITH {PANEL_CTES}, {WIDE_CTE} SELECT * FROM wide"

WHO_TO_BRONZE_SQL = "SELECT *, current_date AS ingestion_date FROM gho_rows"
WDI_TO_BRONZE_SQL = "SELECT *, current_date AS ingestion_date FROM wdi_rows"
OVERDOSES_TO_BRONZE_SQL = "SELECT *, current_date AS ingestion_date FROM overdose_documents"

OVERDOSES_TO_SILVER_SQL = f"WITH {CELL_CTES}, {_deaths_ctes()} SELECT Country_Name, Country_Code, Year, {DEATHS_LIST} FROM deaths"

LATER_DEATHS_SQL = OVERDOSES_TO_SILVER_SQL.replace("overdose_documents", "overdose_documents_later")
OVERDOSES_SILVER_RERUN_SQL = f"""WITH a AS ({OVERDOSES_TO_SILVER_SQL}), b AS ({LATER_DEATHS_SQL}),
bad AS (SELECT 1 AS x FROM a JOIN (SELECT Year, Country_Code FROM b GROUP BY ALL HAVING count(*) > 1) USING (Year, Country_Code) LIMIT 1)
SELECT a.* FROM a WHERE EXISTS (SELECT 1 FROM bad) OR NOT EXISTS (SELECT 1 FROM b WHERE b.Year = a.Year AND b.Country_Code = a.Country_Code)
UNION ALL SELECT b.* FROM a JOIN b ON b.Year = a.Year AND b.Country_Code = a.Country_Code WHERE NOT EXISTS (SELECT 1 FROM bad)
UNION ALL SELECT b.* FROM b WHERE NOT EXISTS (SELECT 1 FROM bad)
  AND NOT EXISTS (SELECT 1 FROM a WHERE b.Year = a.Year AND b.Country_Code = a.Country_Code)"""

OBSERVATION_CODES = ("SEX_CODE, AGEGROUP_CODE, GHECAUSES_CODE, CHILDCAUSE_CODE, GBDCHILDCAUSES_CODE, "
                     "WORLDBANKINCOMEGROUP_CODE, REGION_CODE")
OBSERVATION_KEY = f"feed, Indicator, Country, Year_text, {OBSERVATION_CODES}"
INDICATOR_OBSERVATION_HISTORY_SQL = f"""WITH r AS (
  SELECT 'who' AS feed, GHO_CODE AS Indicator, COUNTRY_CODE AS Country, YEAR_CODE AS Year_text, {OBSERVATION_CODES},
         landed_at, landing_file, COALESCE(PUBLISHSTATE_CODE = 'PUBLISHED', false) AS published, "Numeric" AS value FROM gho_rows
  UNION ALL SELECT 'wdi', Indicator_Code, Country_ISO3, Year, NULL, NULL, NULL, NULL, NULL, NULL, NULL, landed_at, landing_file, true, Value FROM wdi_rows),
d AS (SELECT {OBSERVATION_KEY}, landed_at, landing_file, bool_or(published) AS published,
        COALESCE(list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)), []) AS "values"
      FROM r WHERE NOT COALESCE(starts_with(Indicator, '#'), false) GROUP BY ALL),
c AS (SELECT *, row_number() OVER w AS n, lag(published) OVER w IS DISTINCT FROM published OR lag("values") OVER w IS DISTINCT FROM "values" AS changed
      FROM d WINDOW w AS (PARTITION BY {OBSERVATION_KEY} ORDER BY landed_at, landing_file)),
v AS (SELECT *, CAST(count(*) FILTER (WHERE changed) OVER (PARTITION BY {OBSERVATION_KEY} ORDER BY n) AS INTEGER) AS version FROM c),
g AS (SELECT {OBSERVATION_KEY}, version, min(landed_at) AS valid_from, published, "values", count(*) AS deliveries FROM v GROUP BY ALL)
SELECT {OBSERVATION_KEY}, version, valid_from, lead(valid_from) OVER (PARTITION BY {OBSERVATION_KEY} ORDER BY version) AS valid_to,
       published, "values", deliveries FROM g"""

TABLE_ROW_COUNTS_SQL = f"""WITH {GOLD_CTES},
descs AS ({INDICATOR_DESCRIPTIONS_SQL.replace('WITH ' + PANEL_CTES + ',', 'WITH ', 1)})
SELECT 'who_bronze' AS table_name, (SELECT count(*) FROM gho_rows) AS rows
UNION ALL SELECT 'wdi_bronze', (SELECT count(*) FROM wdi_rows)
UNION ALL SELECT 'overdoses_bronze', (SELECT count(*) FROM overdose_documents)
UNION ALL SELECT 'health_indicators', (SELECT count(*) FROM silver)
UNION ALL SELECT 'indicator_descriptions', (SELECT count(*) FROM descs)
UNION ALL SELECT 'overdoses', (SELECT count(*) FROM deaths)
UNION ALL SELECT 'gold_health_indicators', (SELECT count(*) FROM wide)
UNION ALL SELECT 'gold_all_indicators', (SELECT count(*) FROM gold)"""

INDICATOR_COVERAGE_SQL = f"""WITH {PANEL_CTES}
SELECT Indicator, count(*) AS rows, count(DISTINCT Country) AS countries, count(DISTINCT Year) AS years,
       count(DISTINCT CASE WHEN Country IS NOT NULL THEN (Country, Year) END) AS country_years,
       count(*) FILTER (WHERE Value = 0) AS zero_rows
FROM silver GROUP BY Indicator"""

COUNTRY_YEAR_COMPLETENESS_SQL = f"""WITH {PANEL_CTES}, {WIDE_CTE}
SELECT Country, Year, CAST(""" + " + ".join(f'(CASE WHEN "{c}" <> 0 THEN 1 ELSE 0 END)' for c in WIDE_CODES) + """ AS INTEGER) AS present FROM wide"""

INDICATOR_YEAR_SUMMARY_SQL = f"""WITH {PANEL_CTES}
SELECT Indicator, Year, count(*) AS n_rows, count(DISTINCT Country) AS n_countries,
       avg(CAST(Value AS DOUBLE)) AS mean_value, min(CAST(Value AS DOUBLE)) AS min_value, max(CAST(Value AS DOUBLE)) AS max_value,
       stddev_samp(CAST(Value AS DOUBLE)) AS stddev_value
FROM silver GROUP BY Indicator, Year"""

VALUES_CTE = "vals AS (SELECT Indicator, Country, Year, avg(CAST(Value AS DOUBLE)) AS value FROM silver WHERE Country IS NOT NULL GROUP BY Indicator, Country, Year)"

INDICATOR_YEAR_OVER_YEAR_SQL = f"""WITH {PANEL_CTES}, {VALUES_CTE}
SELECT Indicator, Country, Year, value,
       lag(Year) OVER w AS prev_year, value - lag(value) OVER w AS change
FROM vals WINDOW w AS (PARTITION BY Indicator, Country ORDER BY Year)"""

INDICATOR_ROLLING_MEAN_SQL = f"""WITH {PANEL_CTES}, {VALUES_CTE}
SELECT Indicator, Country, Year, value,
       CAST(count(value) OVER w AS INTEGER) AS years_in_window, avg(value) OVER w AS rolling_mean
FROM vals WINDOW w AS (PARTITION BY Indicator, Country ORDER BY Year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)"""

INDICATOR_GAP_FILL_SQL = f"""WITH {PANEL_CTES}, {VALUES_CTE},
nxt AS (SELECT *, lead(Year) OVER w AS y2, lead(value) OVER w AS v2 FROM vals
        WINDOW w AS (PARTITION BY Indicator, Country ORDER BY Year)),
spread AS (SELECT *, unnest(generate_series(Year, COALESCE(y2 - 1, Year))) AS y FROM nxt)
SELECT Indicator, Country, CAST(y AS INTEGER) AS Year,
       CASE WHEN y = Year THEN value ELSE value + (v2 - value) * (y - Year) / (y2 - Year) END AS value,
       y <> Year AS filled
FROM spread"""

_WHO_TOKENS = f"SELECT r.*, {_int('tok')} AS Year FROM gho_rows r, unnest(string_split(CAST(YEAR_CODE AS VARCHAR), '-')) AS t(tok)"

WHO_SEX_GAP_SQL = f"""WITH rows AS (
  SELECT COUNTRY_CODE AS Country, Year, SEX_CODE, CAST(TRY_CAST(Numeric AS FLOAT) AS DOUBLE) AS v FROM ({_WHO_TOKENS})
  WHERE GHO_CODE = 'WHOSIS_000001' AND PUBLISHSTATE_CODE = 'PUBLISHED' AND COUNTRY_CODE IS NOT NULL
    AND SEX_CODE IN ('FMLE', 'MLE') AND TRY_CAST(Numeric AS FLOAT) IS NOT NULL AND Year BETWEEN 2000 AND 2018
), g AS (
  SELECT Country, CAST(Year AS INTEGER) AS Year, avg(v) FILTER (WHERE SEX_CODE = 'FMLE') AS female, avg(v) FILTER (WHERE SEX_CODE = 'MLE') AS male
  FROM rows GROUP BY Country, Year
)
SELECT Country, Year, female, male, female - male AS gap FROM g WHERE female IS NOT NULL AND male IS NOT NULL"""

WHO_CAUSE_SHARES_SQL = f"""WITH rows AS (
  SELECT GHO_CODE, COUNTRY_CODE, CAST(Year AS INTEGER) AS Year, GHECAUSES_CODE, CAST(TRY_CAST(Numeric AS FLOAT) AS DOUBLE) AS v FROM ({_WHO_TOKENS})
  WHERE PUBLISHSTATE_CODE = 'PUBLISHED' AND GHO_CODE IS NOT NULL AND NOT starts_with(GHO_CODE, '#')
    AND GHECAUSES_CODE IS NOT NULL AND TRY_CAST(Numeric AS FLOAT) IS NOT NULL
), vals AS (
  SELECT GHO_CODE, COUNTRY_CODE, Year, GHECAUSES_CODE, avg(v) AS value FROM rows GROUP BY ALL
)
SELECT *, CASE WHEN sum(value) OVER (PARTITION BY GHO_CODE, COUNTRY_CODE, Year) <> 0
               THEN value / sum(value) OVER (PARTITION BY GHO_CODE, COUNTRY_CODE, Year) END AS share
FROM vals"""

REGIONAL_LIFE_EXPECTANCY_SQL = f"""WITH rows AS (
  SELECT REGION_CODE, COUNTRY_CODE, CAST(Year AS INTEGER) AS Year, CAST(TRY_CAST(Numeric AS FLOAT) AS DOUBLE) AS v FROM ({_WHO_TOKENS})
  WHERE {WHO_FILTER} AND GHO_CODE = 'WHOSIS_000001' AND COUNTRY_CODE IS NOT NULL AND REGION_CODE IS NOT NULL
    AND TRY_CAST(Numeric AS FLOAT) IS NOT NULL AND Year BETWEEN 2000 AND 2018
), pc AS (SELECT REGION_CODE, COUNTRY_CODE, Year, avg(v) AS v FROM rows GROUP BY ALL)
SELECT REGION_CODE, Year, count(*) AS countries, avg(v) AS mean_life_expectancy FROM pc GROUP BY REGION_CODE, Year"""

LIFE_EXPECTANCY_RANK_SQL = f"""WITH {GOLD_CTES}
SELECT Country, Year, Life_Expectancy,
       CAST(CASE WHEN Life_Expectancy IS NULL THEN 1 ELSE rank() OVER (PARTITION BY Year ORDER BY Life_Expectancy DESC NULLS LAST) END AS INTEGER) AS rank
FROM gold"""

PREDICTORS = tuple(n for _, n in GOLD_NAMES if n != "Life_Expectancy") + tuple(c for _, c in DEATH_COLUMNS)

LIFE_EXPECTANCY_CORRELATIONS_SQL = f"WITH {GOLD_CTES} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       CASE WHEN var_samp(CAST({c} AS DOUBLE)) FILTER (WHERE {c} IS NOT NULL AND Life_Expectancy IS NOT NULL) = 0
              OR var_samp(Life_Expectancy) FILTER (WHERE {c} IS NOT NULL AND Life_Expectancy IS NOT NULL) = 0 THEN NULL
            ELSE corr(CAST({c} AS DOUBLE), Life_Expectancy) END AS correlation,
       count(*) FILTER (WHERE {c} IS NOT NULL AND Life_Expectancy IS NOT NULL) AS n_rows FROM gold"""
    for c in PREDICTORS
)

OVERDOSE_ENTITIES_SQL = f"WITH {CELL_CTES} SELECT DISTINCT entityKey, name, code FROM ents"

OVERDOSE_LATEST_CELLS_SQL = f"""WITH {CELL_CTES}, {_deaths_ctes()}
SELECT datasetName, entity_id, year, value, updatedAt AS updated_at FROM latest"""

OVERDOSE_DEATHS_TOTALS_SQL = f"WITH {CELL_CTES}, {_deaths_ctes()} SELECT Year, count(DISTINCT Country_Code) AS countries, " + ", ".join(
    f"sum(CAST({c} AS DOUBLE)) AS {c}" for _, c in DEATH_COLUMNS
) + " FROM deaths GROUP BY Year"

OVERDOSE_TOP_COUNTRIES_SQL = f"WITH {CELL_CTES}, {_deaths_ctes()}, long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS cause, Year, Country_Code, Country_Name, {c} AS deaths FROM deaths" for _, c in DEATH_COLUMNS
) + """), ranked AS (SELECT *, row_number() OVER (PARTITION BY cause, Year ORDER BY deaths DESC NULLS LAST,
    Country_Code NULLS FIRST, Country_Name NULLS FIRST) AS rank FROM long)
SELECT cause, Year, CAST(rank AS INTEGER) AS rank, Country_Code, Country_Name, deaths FROM ranked WHERE rank <= 5"""

DESCRIPTION_CONFLICTS_SQL = f"""WITH {PANEL_CTES},
pairs AS (SELECT DISTINCT Indicator, Description, 'who' AS feed FROM who_clean
          UNION SELECT DISTINCT Indicator, Description, 'wdi' AS feed FROM wdi_clean),
g AS (SELECT Indicator, count(DISTINCT Description) + max(CASE WHEN Description IS NULL THEN 1 ELSE 0 END) AS n,
             list_sort(list_distinct(list(Description) FILTER (WHERE Description IS NOT NULL))) AS descriptions,
             list_sort(list_distinct(list(feed))) AS feeds
      FROM pairs GROUP BY Indicator)
SELECT Indicator, descriptions, feeds FROM g WHERE n > 1"""

BRONZE_FILE_AUDIT_SQL = """SELECT 'who' AS feed, landing_file, max(landed_at) AS landed_at, count(*) AS rows,
       count(*) FILTER (WHERE starts_with(GHO_CODE, '#')) AS tag_rows, count(*) - count(*) FILTER (WHERE starts_with(GHO_CODE, '#')) AS data_rows
FROM gho_rows GROUP BY landing_file
UNION ALL SELECT 'wdi', landing_file, max(landed_at), count(*), count(*) FILTER (WHERE starts_with(Country_Name, '#')),
       count(*) - count(*) FILTER (WHERE starts_with(Country_Name, '#'))
FROM wdi_rows GROUP BY landing_file
UNION ALL SELECT 'overdoses', landing_file, max(landed_at), count(*), 0, count(*) FROM overdose_documents GROUP BY landing_file"""

SILVER_DUPLICATE_KEYS_SQL = f"""WITH {PANEL_CTES}
SELECT Indicator, Country, Year, count(*) AS n_rows, count(DISTINCT Value) AS n_values, min(Value) AS min_value, max(Value) AS max_value
FROM silver GROUP BY Indicator, Country, Year HAVING count(*) > 1"""

WHO_DATA_COLUMNS = (
    "GHO_CODE", "GHO_DISPLAY", "GHO_URL", "GBDCHILDCAUSES_CODE", "GBDCHILDCAUSES_DISPLAY", "GBDCHILDCAUSES_URL",
    "PUBLISHSTATE_CODE", "PUBLISHSTATE_DISPLAY", "PUBLISHSTATE_URL", "YEAR_CODE", "YEAR_DISPLAY", "YEAR_URL",
    "REGION_CODE", "STARTYEAR", "ENDYEAR", "REGION_DISPLAY", "REGION_URL", "WORLDBANKINCOMEGROUP_CODE",
    "WORLDBANKINCOMEGROUP_DISPLAY", "WORLDBANKINCOMEGROUP_URL", "COUNTRY_CODE", "COUNTRY_DISPLAY", "COUNTRY_URL",
    "AGEGROUP_CODE", "AGEGROUP_DISPLAY", "AGEGROUP_URL", "SEX_CODE", "SEX_DISPLAY", "SEX_URL", "GHECAUSES_CODE",
    "GHECAUSES_DISPLAY", "GHECAUSES_URL", "CHILDCAUSE_CODE", "CHILDCAUSE_DISPLAY", "CHILDCAUSE_URL", "Display_Value",
    "Numeric", "Low", "High", "StdErr", "StdDev", "Comments",
)
_WHO_COLS = ", ".join(WHO_DATA_COLUMNS)

WHO_EXACT_DUPLICATE_LINES_SQL = f"SELECT {_WHO_COLS}, landing_file, count(*) AS copies FROM gho_rows GROUP BY {_WHO_COLS}, landing_file HAVING count(*) > 1"

ENTITY_NAME_CONFLICTS_SQL = f"""WITH m AS (
  SELECT TRY_CAST(e.key AS BIGINT) AS entity_id, e.value.name AS name, e.value.code AS code
  FROM (SELECT unnest(map_entries(json_transform(entityKey, {ENTITY_TYPE}))) AS e FROM overdose_documents
        WHERE json_valid(entityKey) AND json_type(entityKey) = 'OBJECT')
)
SELECT entity_id, list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names,
       list_sort(list_distinct(list(code) FILTER (WHERE code IS NOT NULL))) AS codes, count(*) AS documents
FROM m GROUP BY entity_id HAVING count(DISTINCT (name, code)) > 1"""

OVERDOSE_STALE_REVISIONS_SQL = f"""WITH {CELL_CTES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY datasetName, entity_id, year
           ORDER BY landed_at DESC, landing_file DESC, updatedAt DESC NULLS LAST) AS rn,
           max(updatedAt) OVER (PARTITION BY datasetName, entity_id, year) AS newest FROM cells)
SELECT datasetName, entity_id, year, newest AS newest_updated_at, updatedAt AS last_updated_at, landing_file AS last_landing_file
FROM ranked WHERE rn = 1 AND newest IS NOT NULL AND (updatedAt IS NULL OR updatedAt < newest)"""

OVERDOSE_DOCUMENT_QUARANTINE_SQL = f"""WITH d AS (
  SELECT landing_file, landed_at,
         json_valid(entityKey) AND json_type(entityKey) = 'OBJECT' AND json_valid(variables) AND json_type(variables) = 'OBJECT' AS ok,
         entityKey, variables FROM overdose_documents
), parsed AS (
  SELECT landing_file, landed_at, json_transform(entityKey, {ENTITY_TYPE}) AS e, json_transform(variables, {VARIABLE_TYPE}) AS v
  FROM d WHERE ok
), recs AS (SELECT landing_file, landed_at, e, unnest(map_values(v)) AS r FROM parsed),
flags AS (
  SELECT landing_file, landed_at,
    bool_or(len(r.entities) IS DISTINCT FROM len(r.years) OR len(r.entities) IS DISTINCT FROM len(r."values")) AS unequal,
    bool_or(len(list_filter(COALESCE(r.entities, []), lambda x: NOT list_contains(map_keys(e), CAST(x AS VARCHAR)))) > 0) AS unknown
  FROM recs GROUP BY ALL
)
SELECT landing_file, landed_at, 'invalid_json' AS problem FROM d WHERE NOT ok
UNION ALL SELECT landing_file, landed_at, 'unequal_arrays' FROM flags WHERE unequal
UNION ALL SELECT landing_file, landed_at, 'unknown_entity' FROM flags WHERE unknown"""

WDI_REVISIONS_SQL = """SELECT Indicator_Code, Country_ISO3, Year, count(*) AS n_rows, count(DISTINCT landing_file) AS n_files,
       list_sort(list_distinct(list(Value) FILTER (WHERE Value IS NOT NULL))) AS "values"
FROM wdi_rows WHERE Indicator_Code IS NOT NULL AND NOT starts_with(Indicator_Code, '#')
GROUP BY Indicator_Code, Country_ISO3, Year
HAVING count(DISTINCT Value) + max(CASE WHEN Value IS NULL THEN 1 ELSE 0 END) > 1"""

_WHO_KEY = "GHO_CODE, COUNTRY_CODE, YEAR_CODE, SEX_CODE, AGEGROUP_CODE, GHECAUSES_CODE, CHILDCAUSE_CODE, GBDCHILDCAUSES_CODE, WORLDBANKINCOMEGROUP_CODE, REGION_CODE"

WHO_REVISIONS_SQL = f"""SELECT {_WHO_KEY}, count(*) AS n_rows,
       list_sort(list_distinct(list(Numeric) FILTER (WHERE Numeric IS NOT NULL))) AS "values"
FROM gho_rows WHERE GHO_CODE IS NULL OR NOT starts_with(GHO_CODE, '#')
GROUP BY {_WHO_KEY}
HAVING count(DISTINCT Numeric) + max(CASE WHEN Numeric IS NULL THEN 1 ELSE 0 END) > 1"""

WDI_INDICATOR_CATALOG_SQL = """WITH g AS (
  SELECT Indicator_Code, Indicator_Name, count(*) AS rows FROM wdi_rows
  WHERE Indicator_Code IS NOT NULL AND NOT starts_with(Indicator_Code, '#') GROUP BY ALL
), r AS (
  SELECT *, CASE
    WHEN starts_with(Indicator_Code, 'SP.DYN.LE') OR starts_with(Indicator_Code, 'SP.DYN.AMRT') OR starts_with(Indicator_Code, 'SP.DYN.TO') THEN 'close_to_target'
    WHEN ends_with(Indicator_Code, '.FE') OR ends_with(Indicator_Code, '.MA') OR contains(Indicator_Code, '.FE.') OR contains(Indicator_Code, '.MA.') THEN 'split_by_sex'
    WHEN starts_with(Indicator_Code, 'PA.') OR starts_with(Indicator_Code, 'PX.') OR ends_with(Indicator_Code, '.CN') OR ends_with(Indicator_Code, '.KN') THEN 'local_currency'
  END AS rule FROM g
)
SELECT Indicator_Code, Indicator_Name, rule IS NOT NULL AS excluded, rule, rows FROM r"""

SILVER_VS_PRIOR_DIFF_SQL = f"""WITH {PANEL_CTES},
o AS (SELECT Indicator, Country, Year, list_sort(list(CAST(Value AS FLOAT))) AS v FROM health_indicators_prior WHERE Country IS NOT NULL GROUP BY ALL),
n AS (SELECT Indicator, Country, Year, list_sort(list(Value)) AS v FROM silver WHERE Country IS NOT NULL GROUP BY ALL)
SELECT COALESCE(o.Indicator, n.Indicator) AS Indicator, COALESCE(o.Country, n.Country) AS Country, COALESCE(o.Year, n.Year) AS Year,
       CASE WHEN o.v IS NULL THEN 'added' WHEN n.v IS NULL THEN 'removed' ELSE 'changed' END AS status,
       COALESCE(o.v, CAST([] AS FLOAT[])) AS old_values, COALESCE(n.v, CAST([] AS FLOAT[])) AS new_values
FROM o FULL OUTER JOIN n ON o.Indicator = n.Indicator AND o.Country = n.Country AND o.Year = n.Year
WHERE o.v IS NULL OR n.v IS NULL OR o.v <> n.v"""

GOLD_JOIN_COVERAGE_SQL = f"""WITH {GOLD_CTES},
k AS (SELECT DISTINCT Country_Code, Year FROM deaths)
SELECT w.Country, count(*) AS wide_rows, count(k.Country_Code) AS matched_rows, count(*) - count(k.Country_Code) AS lost_rows
FROM wide w LEFT JOIN k ON w.Country = k.Country_Code AND w.Year = k.Year WHERE w.Country IS NOT NULL GROUP BY w.Country"""

LANDING_QUARANTINE_SQL = """SELECT 'who' AS feed, landing_file, GHO_CODE AS Indicator, COUNTRY_CODE AS Country, CAST(YEAR_CODE AS VARCHAR) AS Year_text, Numeric AS Value_text
FROM gho_rows WHERE (GHO_CODE IS NULL OR NOT starts_with(GHO_CODE, '#')) AND Numeric IS NOT NULL AND TRY_CAST(Numeric AS FLOAT) IS NULL
UNION ALL
SELECT 'wdi', landing_file, Indicator_Code, Country_ISO3, Year, Value
FROM wdi_rows WHERE (Indicator_Code IS NULL OR NOT starts_with(Indicator_Code, '#')) AND Value IS NOT NULL AND TRY_CAST(Value AS FLOAT) IS NULL"""

_SOURCE_ROWS = """src AS (SELECT Indicator, Country, Year, Value, Description FROM who_clean
             UNION ALL SELECT Indicator, Country, Year, Value, Description FROM wdi_clean)"""

PRIOR_PANEL_REFRESH_SQL = f"""WITH {PANEL_CTES}, {_SOURCE_ROWS}
SELECT p.Indicator, p.Country, p.Year, p.Value FROM health_indicators_prior p
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.Indicator = p.Indicator AND s.Year = p.Year AND s.Country = p.Country)
UNION ALL SELECT Indicator, Country, Year, Value FROM src"""

PRIOR_PANEL_REFRESH_EVOLVE_SQL = f"""WITH {PANEL_CTES}, {_SOURCE_ROWS}
SELECT p.Indicator, p.Country, p.Year, p.Value, CAST(NULL AS VARCHAR) AS Description FROM health_indicators_prior p
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.Indicator = p.Indicator AND s.Year = p.Year AND s.Country = p.Country)
UNION ALL SELECT Indicator, Country, Year, Value, Description FROM src"""

WHO_YEAR_RANGE_FILL_SQL = f"WITH c AS ({_who_clean(years='span')}) SELECT Indicator, Country, Year, Value FROM c"

_FALLBACK_VALUE = f"(CASE WHEN Numeric IS NOT NULL THEN {_float0('Numeric')} ELSE {_float0('Display_Value')} END)"
WHO_DISPLAY_VALUE_FALLBACK_SQL = f"WITH c AS ({_who_clean(value=_FALLBACK_VALUE)}) SELECT Indicator, Country, Year, Value FROM c"

def _gold_as_of(cond: str, tag: str) -> str:
    """Common table expressions of the gold rows built from landing rows meeting ``cond``."""
    return f"""gho_{tag} AS (SELECT * FROM gho_rows WHERE {cond}),
wdi_{tag} AS (SELECT * FROM wdi_rows WHERE {cond}),
doc_{tag} AS (SELECT * FROM overdose_documents WHERE {cond}),
gold_{tag} AS (
  WITH {PANEL_CTES.replace('FROM gho_rows', f'FROM gho_{tag}').replace('FROM wdi_rows', f'FROM wdi_{tag}')},
  {WIDE_CTE},
  {CELL_CTES.replace('FROM overdose_documents', f'FROM doc_{tag}')},
  {_deaths_ctes()},
  gold AS ({GOLD_SELECT})
  SELECT * FROM gold
)"""


_CUTOFF = """cutoff AS (SELECT quantile_disc(epoch(landed_at), 0.5) AS c FROM (
  SELECT landed_at FROM gho_rows UNION ALL SELECT landed_at FROM wdi_rows UNION ALL SELECT landed_at FROM overdose_documents))"""

GOLD_INCREMENTAL_REFRESH_SQL = f"""WITH {_CUTOFF},
{_gold_as_of('epoch(landed_at) <= (SELECT c FROM cutoff)', 'early')},
{_gold_as_of('TRUE', 'all')},
bad AS (SELECT 1 AS x FROM gold_early t JOIN (SELECT Year, Country FROM gold_all GROUP BY ALL HAVING count(*) > 1) m
        ON t.Year = m.Year AND t.Country = m.Country LIMIT 1),
merged AS (
  SELECT CASE WHEN s.Country IS NOT NULL THEN s.Country ELSE t.Country END AS Country,
         CASE WHEN s.Country IS NOT NULL THEN s.Year ELSE t.Year END AS Year, """ + ", ".join(
    f"CASE WHEN s.Country IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}"
    for c in ("Life_Expectancy", *PREDICTORS)
) + """
  FROM gold_early t LEFT JOIN gold_all s ON t.Year = s.Year AND t.Country = s.Country
  UNION ALL SELECT s.* FROM gold_all s WHERE NOT EXISTS (SELECT 1 FROM gold_early t WHERE t.Year = s.Year AND t.Country = s.Country)
)
SELECT * FROM merged WHERE NOT EXISTS (SELECT 1 FROM bad)
UNION ALL SELECT * FROM gold_early WHERE EXISTS (SELECT 1 FROM bad)"""

_UTC_DAY = "CAST(timezone('UTC', landed_at) AS DATE)"

ARRIVALS_BY_DAY_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, {_UTC_DAY} AS day, count(DISTINCT landing_file) AS files, count(*) AS rows FROM {table} GROUP BY 2"
    for feed, table in (("who", "gho_rows"), ("wdi", "wdi_rows"), ("overdoses", "overdose_documents"))
)

WHO_RESENT_KEYS_BY_DAY_SQL = f"""WITH r AS (
  SELECT *, dense_rank() OVER (ORDER BY landed_at, landing_file) AS file_rank FROM gho_rows
  WHERE GHO_CODE IS NULL OR NOT starts_with(GHO_CODE, '#')
), k AS (SELECT *, min(file_rank) OVER (PARTITION BY {_WHO_KEY}) AS first_rank FROM r)
SELECT {_UTC_DAY} AS day, count(*) AS rows, count(*) FILTER (WHERE file_rank = first_rank) AS new_rows,
       count(*) FILTER (WHERE file_rank <> first_rank) AS resent_rows
FROM k GROUP BY 1"""

WHO_BRONZE_DEDUP_SQL = f"""SELECT {_WHO_COLS}, landing_file, landed_at, current_date AS ingestion_date FROM (
  SELECT *, row_number() OVER (PARTITION BY {_WHO_COLS} ORDER BY landed_at, landing_file) AS rn FROM gho_rows) WHERE rn = 1"""

_COUNTRY_PAIRS = f"""pairs AS (
  SELECT 'who' AS feed, COUNTRY_CODE AS code, COUNTRY_DISPLAY AS name FROM gho_rows
  UNION ALL SELECT 'wdi', Country_ISO3, Country_Name FROM wdi_rows
  UNION ALL SELECT 'overdoses', e.value.code, e.value.name
  FROM (SELECT unnest(map_entries(json_transform(entityKey, {ENTITY_TYPE}))) AS e FROM overdose_documents
        WHERE json_valid(entityKey) AND json_type(entityKey) = 'OBJECT')
), kept AS (SELECT * FROM pairs WHERE code IS NOT NULL AND NOT starts_with(code, '#'))"""

COUNTRY_NAME_VARIANTS_SQL = f"""WITH {_COUNTRY_PAIRS}
SELECT code AS Country_Code, list_sort(list_distinct(list(name))) AS names, list_sort(list_distinct(list(feed))) AS feeds
FROM kept WHERE name IS NOT NULL GROUP BY code HAVING count(DISTINCT name) > 1"""

COUNTRY_FEED_COVERAGE_SQL = f"""WITH {_COUNTRY_PAIRS}, c AS (
  SELECT code AS Country_Code, bool_or(feed = 'who') AS in_who, bool_or(feed = 'wdi') AS in_wdi,
         bool_or(feed = 'overdoses') AS in_overdoses FROM kept GROUP BY code)
SELECT *, (in_who OR in_wdi) AND in_overdoses AS reaches_gold FROM c"""

SILVER_SQL_DESCRIBED_PANEL_SQL = f"""WITH panel AS ({HEALTH_INDICATORS_SILVER_SQL}), described AS ({INDICATOR_DESCRIPTIONS_SQL}),
means AS (SELECT Indicator, Country, Year, avg(CAST(Value AS DOUBLE)) AS mean_value FROM panel GROUP BY ALL)
SELECT m.Indicator, d.Description, m.Country, m.Year, m.mean_value FROM means m LEFT JOIN described d USING (Indicator)"""

WIDE_PANEL_WITH_DEATHS_SQL = f"""WITH w AS ({GOLD_HEALTH_INDICATORS_SQL}), d AS ({OVERDOSES_TO_SILVER_SQL})
SELECT w.*, {DEATHS_LIST} FROM w LEFT JOIN d ON d.Country_Code = w.Country AND d.Year = w.Year"""

_MEASURE = "CASE WHEN NOT isnan(TRY_CAST({0} AS FLOAT)) THEN CAST(TRY_CAST({0} AS FLOAT) AS DOUBLE) END"

GOLD_VALUE_SOURCES_SQL = f"""WITH w AS ({_who_clean(value=_MEASURE.format("Numeric"))}),
kept AS (
  SELECT Indicator, Country, Year, Value, landing_file FROM w
  UNION ALL SELECT Indicator_Code, Country_ISO3, {_int('Year')}, {_MEASURE.format("Value")}, landing_file FROM wdi_rows
  WHERE {_int('Year')} BETWEEN 2000 AND 2018 AND NOT {WDI_EXCLUDED})
SELECT Indicator, Country, Year, count(*) AS n_rows, count(*) - count(Value) AS n_missing, avg(coalesce(Value, 0)) AS value,
  avg(Value) AS value_without_missing, list_sort(list(DISTINCT landing_file)) AS landing_files
FROM kept WHERE Indicator IN ({", ".join(f"'{c}'" for c in WIDE_CODES)}) GROUP BY Indicator, Country, Year"""

_KNOWN = ", ".join(
    f"""(SELECT avg(CAST(v.Value AS DOUBLE)) FROM kept v WHERE v.Indicator = '{code}' AND v.Country = d.Country_Code AND v.Year = d.Year
      AND v.landed_at = (SELECT max(u.landed_at) FROM kept u WHERE u.Indicator = '{code}' AND u.Country = d.Country_Code AND u.Year = d.Year
                         AND u.landed_at <= a.landed_at)) AS {name}""" for code, name in GOLD_NAMES)
DEATHS_PANEL_AS_KNOWN_SQL = f"""WITH {CELL_CTES}, {_deaths_ctes('landing_file')},
kept AS (SELECT Indicator, Country, Year, Value, landed_at FROM ({WHO_CLEAN}) WHERE Indicator IN ({", ".join(f"'{c}'" for c in WIDE_CODES)})
  UNION ALL SELECT Indicator, Country, Year, Value, landed_at FROM ({WDI_CLEAN}) WHERE Indicator IN ({", ".join(f"'{c}'" for c in WIDE_CODES)}))
SELECT d.landing_file, a.landed_at, d.Country_Name, d.Country_Code, d.Year, {DEATHS_LIST}, {_KNOWN}
FROM deaths d JOIN (SELECT landing_file, max(landed_at) AS landed_at FROM overdose_documents GROUP BY 1) a USING (landing_file)"""

VALUE_VERSIONS_IN_FORCE_TOGETHER_SQL = f"""WITH h AS (SELECT * FROM ({INDICATOR_OBSERVATION_HISTORY_SQL}) WHERE published)
SELECT l.Country, l.Year_text, r.Indicator, l."values" AS life_expectancy_values, r."values" AS indicator_values,
  greatest(l.valid_from, r.valid_from) AS held_from,
  nullif(least(coalesce(l.valid_to, TIMESTAMPTZ '9999-01-01'), coalesce(r.valid_to, TIMESTAMPTZ '9999-01-01')), TIMESTAMPTZ '9999-01-01') AS held_to
FROM h l JOIN h r ON l.Country = r.Country AND l.Year_text = r.Year_text
WHERE l.feed = 'who' AND l.Indicator = 'WHOSIS_000001' AND (l.SEX_CODE IS NULL OR l.SEX_CODE = 'BTSX') AND r.feed = 'wdi'
  AND r.Indicator IN ('NY.GDP.PCAP.CD', 'BX.TRF.PWKR.CD.DT', 'EN.ATM.CO2E.LF.ZS', 'GFDD.OI.02', 'SE.TER.GRAD.HL.ZS')
  AND greatest(l.valid_from, r.valid_from) < least(coalesce(l.valid_to, TIMESTAMPTZ '9999-01-01'), coalesce(r.valid_to, TIMESTAMPTZ '9999-01-01'))"""


def _newest_series(clean: str, table: str, code: str, country: str) -> str:
    """Cleaned rows of the newest delivery of each series, judged on all rows of the table."""
    return f"""SELECT c.Indicator, c.Country, c.Year, c.Value FROM ({clean}) c
  JOIN (SELECT {code} AS i, {country} AS k, max(landed_at) AS newest FROM {table} WHERE NOT starts_with({code}, '#') GROUP BY ALL) n
    ON n.i = c.Indicator AND n.k IS NOT DISTINCT FROM c.Country AND n.newest = c.landed_at"""


SILVER_SERIES_SYNC_SQL = f"""{_newest_series(WHO_CLEAN, "gho_rows", "GHO_CODE", "COUNTRY_CODE")}
UNION ALL {_newest_series(WDI_CLEAN, "wdi_rows", "Indicator_Code", "Country_ISO3")}"""

WHO_SILVER_CRASH_RECOVERY_SQL = f"""WITH c AS ({WHO_CLEAN})
SELECT 'indicators' AS table_name, Indicator, Country, Year, Value, NULL AS Description FROM c
UNION ALL SELECT DISTINCT 'descriptions', Indicator, NULL, NULL, NULL, Description FROM c"""

INDICATOR_MEANS_BY_GROUP_SQL = f"""WITH r AS (
  SELECT r.*, {_int('tok')} AS _year, TRY_CAST("Numeric" AS FLOAT) AS v FROM gho_rows r, unnest(string_split(YEAR_CODE, '-')) AS t(tok) WHERE {WHO_FILTER})
SELECT GHO_CODE AS Indicator, CAST(_year AS INTEGER) AS Year,
  CASE grouping(REGION_CODE, WORLDBANKINCOMEGROUP_CODE) WHEN 0 THEN 'region_income' WHEN 1 THEN 'region' WHEN 2 THEN 'income' ELSE 'all' END AS level,
  REGION_CODE, WORLDBANKINCOMEGROUP_CODE, count(*) AS n_rows, avg(CAST(v AS DOUBLE)) AS mean_value, min(v) AS min_value, max(v) AS max_value
FROM r WHERE _year BETWEEN 2000 AND 2018 AND v IS NOT NULL AND NOT isnan(v)
GROUP BY GROUPING SETS ((GHO_CODE, _year, REGION_CODE), (GHO_CODE, _year, WORLDBANKINCOMEGROUP_CODE),
  (GHO_CODE, _year, REGION_CODE, WORLDBANKINCOMEGROUP_CODE), (GHO_CODE, _year))"""

_CHANGING = ("Life_Expectancy", *[c for _, c in DEATH_COLUMNS])
LIFE_EXPECTANCY_DECLINES_SQL = f"""WITH g AS ({GOLD_ALL_INDICATORS_SQL}),
y AS (SELECT Country, Year, {", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}" for c in _CHANGING)} FROM g WHERE Life_Expectancy <> 0 GROUP BY ALL),
f AS (SELECT *, coalesce(Life_Expectancy >= lag(Life_Expectancy) OVER w, true) AS stays FROM y WINDOW w AS (PARTITION BY Country ORDER BY Year)),
r AS (SELECT *, count(*) FILTER (WHERE stays) OVER (PARTITION BY Country ORDER BY Year) AS run FROM f)
SELECT Country, min(Year) AS from_year, max(Year) AS to_year, CAST(count(*) - 1 AS INTEGER) AS falls,
  {", ".join(f"arg_max({c}, Year) - arg_min({c}, Year) AS {c}_change" for c in _CHANGING)}
FROM r GROUP BY Country, run HAVING count(*) > 1"""

INDICATOR_SCREENING_SQL = f"""WITH s AS ({HEALTH_INDICATORS_SILVER_SQL}),
c AS (SELECT Indicator, Country, Year, avg(CAST(Value AS DOUBLE)) AS value FROM s WHERE Country IS NOT NULL GROUP BY ALL),
p AS (SELECT c.*, t.value AS target FROM c LEFT JOIN (SELECT * FROM c WHERE Indicator = 'WHOSIS_000001') t
      ON t.Country = c.Country AND t.Year = c.Year WHERE c.Indicator <> 'WHOSIS_000001'),
m AS (SELECT *, CASE WHEN target IS NOT NULL THEN value END AS met, CASE WHEN target IS NOT NULL THEN Country END AS place FROM p)
SELECT Indicator, count(target) AS n_pairs, count(DISTINCT place) AS countries,
  CASE WHEN min(met) < max(met) AND min(target) < max(target) THEN corr(met, target) END AS correlation FROM m GROUP BY Indicator"""

DELIVERY_BURSTS_SQL = """WITH r AS (
  SELECT 'who' AS feed, landing_file, landed_at FROM gho_rows UNION ALL SELECT 'wdi', landing_file, landed_at FROM wdi_rows
  UNION ALL SELECT 'overdoses', landing_file, landed_at FROM overdose_documents),
s AS (SELECT *, coalesce(landed_at - lag(landed_at) OVER (PARTITION BY feed ORDER BY landed_at) >= INTERVAL 12 HOURS, false) AS starts FROM r),
b AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY feed ORDER BY landed_at) AS burst FROM s)
SELECT feed, min(landed_at) AS first_landed, max(landed_at) AS last_landed, count(DISTINCT landing_file) AS files, count(*) AS rows
FROM b GROUP BY feed, burst"""

EXPECTED_SQL: dict[str, str] = {
    "deaths_panel_as_known": DEATHS_PANEL_AS_KNOWN_SQL,
    "value_versions_in_force_together": VALUE_VERSIONS_IN_FORCE_TOGETHER_SQL,
    "silver_series_sync": SILVER_SERIES_SYNC_SQL,
    "who_silver_crash_recovery": WHO_SILVER_CRASH_RECOVERY_SQL,
    "indicator_means_by_group": INDICATOR_MEANS_BY_GROUP_SQL,
    "life_expectancy_declines": LIFE_EXPECTANCY_DECLINES_SQL,
    "indicator_screening": INDICATOR_SCREENING_SQL,
    "delivery_bursts": DELIVERY_BURSTS_SQL,
    "silver_sql_described_panel": SILVER_SQL_DESCRIBED_PANEL_SQL,
    "wide_panel_with_deaths": WIDE_PANEL_WITH_DEATHS_SQL,
    "overdoses_silver_rerun": OVERDOSES_SILVER_RERUN_SQL,
    "indicator_observation_history": INDICATOR_OBSERVATION_HISTORY_SQL,
    "gold_value_sources": GOLD_VALUE_SOURCES_SQL,
    "who_to_bronze": WHO_TO_BRONZE_SQL,
    "wdi_to_bronze": WDI_TO_BRONZE_SQL,
    "overdoses_to_bronze": OVERDOSES_TO_BRONZE_SQL,
    "who_to_silver": WHO_TO_SILVER_SQL,
    "wdi_to_silver": WDI_TO_SILVER_SQL,
    "health_indicators_silver": HEALTH_INDICATORS_SILVER_SQL,
    "indicator_descriptions": INDICATOR_DESCRIPTIONS_SQL,
    "overdoses_to_silver": OVERDOSES_TO_SILVER_SQL,
    "gold_health_indicators": GOLD_HEALTH_INDICATORS_SQL,
    "gold_all_indicators": GOLD_ALL_INDICATORS_SQL,
    "refresh_all": GOLD_ALL_INDICATORS_SQL,
    "gold_incremental_refresh": GOLD_INCREMENTAL_REFRESH_SQL,
    "report_descriptions": REPORT_DESCRIPTIONS_SQL,
    "report_trend": REPORT_TREND_SQL,
    "report_doctors": REPORT_DOCTORS_SQL,
    "gold_first_rows": GOLD_FIRST_ROWS_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "indicator_coverage": INDICATOR_COVERAGE_SQL,
    "country_year_completeness": COUNTRY_YEAR_COMPLETENESS_SQL,
    "indicator_year_summary": INDICATOR_YEAR_SUMMARY_SQL,
    "indicator_year_over_year": INDICATOR_YEAR_OVER_YEAR_SQL,
    "indicator_rolling_mean": INDICATOR_ROLLING_MEAN_SQL,
    "indicator_gap_fill": INDICATOR_GAP_FILL_SQL,
    "who_sex_gap": WHO_SEX_GAP_SQL,
    "who_cause_shares": WHO_CAUSE_SHARES_SQL,
    "regional_life_expectancy": REGIONAL_LIFE_EXPECTANCY_SQL,
    "life_expectancy_rank": LIFE_EXPECTANCY_RANK_SQL,
    "life_expectancy_correlations": LIFE_EXPECTANCY_CORRELATIONS_SQL,
    "overdose_entities": OVERDOSE_ENTITIES_SQL,
    "overdose_latest_cells": OVERDOSE_LATEST_CELLS_SQL,
    "overdose_deaths_totals": OVERDOSE_DEATHS_TOTALS_SQL,
    "overdose_top_countries": OVERDOSE_TOP_COUNTRIES_SQL,
    "description_conflicts": DESCRIPTION_CONFLICTS_SQL,
    "bronze_file_audit": BRONZE_FILE_AUDIT_SQL,
    "silver_duplicate_keys": SILVER_DUPLICATE_KEYS_SQL,
    "who_exact_duplicate_lines": WHO_EXACT_DUPLICATE_LINES_SQL,
    "entity_name_conflicts": ENTITY_NAME_CONFLICTS_SQL,
    "overdose_stale_revisions": OVERDOSE_STALE_REVISIONS_SQL,
    "overdose_document_quarantine": OVERDOSE_DOCUMENT_QUARANTINE_SQL,
    "wdi_revisions": WDI_REVISIONS_SQL,
    "who_revisions": WHO_REVISIONS_SQL,
    "wdi_indicator_catalog": WDI_INDICATOR_CATALOG_SQL,
    "silver_vs_prior_diff": SILVER_VS_PRIOR_DIFF_SQL,
    "gold_join_coverage": GOLD_JOIN_COVERAGE_SQL,
    "landing_quarantine": LANDING_QUARANTINE_SQL,
    "arrivals_by_day": ARRIVALS_BY_DAY_SQL,
    "who_resent_keys_by_day": WHO_RESENT_KEYS_BY_DAY_SQL,
    "who_bronze_dedup": WHO_BRONZE_DEDUP_SQL,
    "country_name_variants": COUNTRY_NAME_VARIANTS_SQL,
    "country_feed_coverage": COUNTRY_FEED_COVERAGE_SQL,
    "prior_panel_refresh": PRIOR_PANEL_REFRESH_SQL,
    "prior_panel_refresh_evolve": PRIOR_PANEL_REFRESH_EVOLVE_SQL,
    "who_year_range_fill": WHO_YEAR_RANGE_FILL_SQL,
    "who_display_value_fallback": WHO_DISPLAY_VALUE_FALLBACK_SQL,
}
