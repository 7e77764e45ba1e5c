"""Cleaning rules on small hand-made rows, including the odd cases."""

import pytest

from strata.functions.payloads import ENTITY_MAP, parse_json_map
from strata.functions.values import lenient_float
from strata.operators import ColumnNameCollision, fix_column_name, normalize_columns
from strata.plans import health

WHO_COLS = (
    "GHO_CODE string, GHO_DISPLAY string, PUBLISHSTATE_CODE string, YEAR_CODE string, "
    "COUNTRY_CODE string, SEX_CODE string, Numeric string, Display_Value string"
)


def test_column_names():
    assert fix_column_name("plain") == "plain"
    assert fix_column_name("two words") == "two_words"
    assert fix_column_name("a(b)") == "ab"
    assert fix_column_name("GHO (CODE)") == "GHO_CODE"


def test_normalize_frame(spark):
    df = spark.createDataFrame([(1, "a", "b")], "`Rate (per 1000)` long, `kept_as_is` string, ` )x` string")
    assert normalize_columns(df).columns == ["Rate_per_1000", "kept_as_is", "_x"]


def test_normalize_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`my Column` int, `my_Column` int")
    with pytest.raises(ColumnNameCollision):
        normalize_columns(df)


def test_who_unit_case(spark):
    rows = [
        ("#indicator+code", "#indicator+name", "#status", None, "#country", "#sex+code", "#val", None),
        ("TST_SEX", "A measure by sex", "PUBLISHED", "2009", "QAB", "MLE", "7.125", None),
        ("TST_ONE", "A measure without sex", "PUBLISHED", "2002", "QAB", None, "4.2001", None),
        ("TST_TWO", "A measure over years", "PUBLISHED", "2006-2008", "QAB", "BTSX", "350.75", None),
    ]
    out = health.clean_who(spark.createDataFrame(rows, WHO_COLS)).orderBy("Year").collect()
    assert [(r.Indicator, r.Country, r.Year) for r in out] == [
        ("TST_ONE", "QAB", 2002),
        ("TST_TWO", "QAB", 2006),
        ("TST_TWO", "QAB", 2008),
    ]
    assert out[0].Value == pytest.approx(4.2001, rel=1e-6)
    # values are 32-bit floats
    assert dict(health.clean_who(spark.createDataFrame(rows, WHO_COLS)).dtypes)["Value"] == "float"


def test_who_odd_rows(spark):
    rows = [
        ("A", "d", "PUBLISHED", "1998-2001", "X", None, "5", None),  # only 2001 survives the bound
        ("B", "d", "VOID", "2005", "X", None, "5", None),  # void
        ("C", "d", "PUBLISHED", "2005", "X", "btsx", "5", None),  # sex compares exactly
        ("D", "d", "PUBLISHED", "2005", None, None, "n/a", "12"),  # malformed value -> 0, NULL country kept
        ("E", "d", "PUBLISHED", "2005", "X", None, "1,234.5", None),
        ("F", "d", "PUBLISHED", "2005", "X", None, None, "61.1 [57.0-65.4]"),
        ("G", "d", "PUBLISHED", "abc", "X", None, "1", None),  # not a year
        ("H", "d", "PUBLISHED", "2005", "X", None, "NaN", None),
    ]
    df = spark.createDataFrame(rows, WHO_COLS)
    got = sorted((r.Indicator, r.Country, r.Year, r.Value) for r in health.clean_who(df).collect())
    assert got == [("A", "X", 2001, 5.0), ("D", None, 2005, 0.0), ("E", "X", 2005, 0.0), ("F", "X", 2005, 0.0), ("H", "X", 2005, 0.0)]
    filled = sorted((r.Indicator, r.Year) for r in health.clean_who(df, fill_years=True).collect())
    assert ("A", 2000) in filled and ("A", 2001) in filled and ("A", 1999) not in filled
    fallback = {r.Indicator: r.Value for r in health.clean_who(df, display_fallback=True).collect()}
    assert fallback["D"] == 0.0  # Numeric present but malformed: no fallback
    assert fallback["F"] == 0.0  # formatted display text is not a number


def test_year_range_fill_reversed_and_single(spark):
    rows = [("A", "d", "PUBLISHED", "2006-2003", "X", None, "1", None), ("B", "d", "PUBLISHED", "2005-2005", "X", None, "1", None)]
    df = spark.createDataFrame(rows, WHO_COLS)
    got = sorted((r.Indicator, r.Year) for r in health.clean_who(df, fill_years=True).collect())
    assert got == [("A", 2003), ("A", 2004), ("A", 2005), ("A", 2006), ("B", 2005)]
    ends = sorted((r.Indicator, r.Year) for r in health.clean_who(df).collect())
    assert ends == [("A", 2003), ("A", 2006), ("B", 2005), ("B", 2005)]


WDI_COLS = "Country_Name string, Country_ISO3 string, Year string, Indicator_Name string, Indicator_Code string, Value string"


def test_world_bank_unit_case(spark):
    rows = [
        ("#country+name", "#country+code", "#date+year", "#indicator+name", "#indicator+code", "#value"),
        ("Norland", "QNL", "2009", "A measure of fields", "TST.FIELD.NO", "2048.5"),
        ("Estland", "QES", "1991", "A measure before the first year", "TST.EARLY.ZS", "12.75"),
        ("Sudland", "QSL", "2014", "A measure of lakes", "TST.LAKE.K2", "640"),
    ]
    out = health.clean_world_bank(spark.createDataFrame(rows, WDI_COLS)).orderBy("Year").collect()
    assert [(r.Indicator, r.Country, r.Year, r.Value) for r in out] == [
        ("TST.FIELD.NO", "QNL", 2009, 2048.5),
        ("TST.LAKE.K2", "QSL", 2014, 640.0),
    ]


@pytest.mark.parametrize(
    "code,kept",
    [
        ("SP.DYN.LE00.IN", False),
        ("SP.DYN.AMRT.FE", False),
        ("SP.DYN.TO65.MA.ZS", False),
        ("PA.NUS.FCRF", False),
        ("PX.REX.REER", False),
        ("SL.TLF.CACT.FE", False),
        ("SL.TLF.CACT.MA", False),
        ("NY.GDP.MKTP.CN", False),
        ("NY.GDP.MKTP.KN", False),
        ("SE.PRM.ENRR.FE.ZS", False),
        ("SE.SEC.ENRR.MA.ZS", False),
        ("SP.DYNXLE", True),  # dots are literal
        ("AG.CON.FERT.ZS", True),
        ("NY.GDP.PCAP.CD", True),
        ("sp.dyn.le00.in", True),  # case-sensitive
        (None, False),
    ],
)
def test_world_bank_exclusions(spark, code, kept):
    df = spark.createDataFrame([("C", "CCC", "2005", "name", code, "1")], WDI_COLS)
    assert (health.clean_world_bank(df).count() == 1) is kept


def test_wdi_rule_order(spark):
    df = spark.createDataFrame([("SP.DYN.LE.FE",), ("PA.X.FE",), ("NY.X.CN",), ("NY.X",)], "c string")
    got = [r[0] for r in df.select(health.wdi_rule("c")).collect()]
    assert got == ["close_to_target", "split_by_sex", "local_currency", None]


def test_integer_year_codes(spark):
    rows = [("A", "d", "PUBLISHED", 2005, "X", None, "1", None), ("A", "d", "PUBLISHED", 1999, "X", None, "1", None)]
    cols = WHO_COLS.replace("YEAR_CODE string", "YEAR_CODE int")
    got = [(r.Year, r.Value) for r in health.clean_who(spark.createDataFrame(rows, cols)).collect()]
    assert got == [(2005, 1.0)]


def test_far_apart_year_range_builds_only_wanted_years(spark):
    row = ("A", "d", "PUBLISHED", "2003-99999999", "X", None, "1", None)
    got = health.clean_who(spark.createDataFrame([row], WHO_COLS), fill_years=True)
    assert sorted(r.Year for r in got.collect()) == list(range(2003, 2019))


def test_numbers_are_written_without_type_letters(spark):
    texts = ["5", " 5.5 ", "1e3", "-.5", "5f", "12D", "3.d ", "n/a", "1,234.5", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(lenient_float("t")).collect()] == [5.0, 5.5, 1000.0, -0.5] + [None] * 7


def test_json_text_must_be_one_whole_object(spark):
    good = '{"7": {"name": "Norland", "code": "QNL"}}'
    texts = [good, f" {good}\n", f"{good} x", f"{good}{good}", f"{good}, {good}", f"{good}] [1", "[1]", "null", "", '{"7":', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = [r[0] for r in df.select(parse_json_map("t", ENTITY_MAP)).collect()]
    assert [p is not None for p in parsed] == [True, True] + [False] * 9 and parsed[1]["7"].code == "QNL"
