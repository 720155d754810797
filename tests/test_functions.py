"""Hand cases for every classifier branch and date rule, null inputs included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimscope.functions import dates, rules


def _eval(spark, schema, rows, expr):
    """Evaluate ``expr`` over ``rows`` in one query, in input order."""
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"i int, {schema}")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_vehicle_class_branches(spark):
    rows = [
        ("995-006A", "PT126SLP"),   # medium-duty warranty level wins over the P4 model
        ("X995-091", None),
        ("995-1AT", "CA125"),
        ("995-011", "PT126DC"),     # cab-over level
        ("995-037B", None),
        (None, "PE116DC"),          # P4 by model prefix
        ("995-999", "PT126"),
        ("OTHER", "CA113X"),        # P3
        (None, None),               # nothing matches: heavy duty
        ("pt126", "ca125"),         # tests are case-sensitive
    ]
    got = _eval(spark, "w string, m string", rows,
                rules.vehicle_class(F.col("w"), F.col("m")))
    assert got == ["MD", "MD", "MD", "FCC", "FCC", "P4", "P4", "P3", "HD", "HD"]


def test_engine_family_exact_codes(spark):
    rows = [("DD15GHG17AT",), ("D15E10",), ("DD15GHG14TC",), ("D13E10",), ("DD13GHG17",),
            ("DD13GHG14",), ("DD8GHG17",), ("DD16GHG17",), ("DD15",), ("dd15ghg17at",), (None,)]
    got = _eval(spark, "e string", rows, rules.engine_family(F.col("e")))
    assert got == ["DD15", "DD15", "DD15", "DD13", "DD13", "DD13", "DD8", "DD16", "DD15",
                   "dd15ghg17at", None]


def test_engine_model_code_branches(spark):
    rows = [
        ("DD15 AT", "GHG17-2019"), ("DD13", "GHG17-2018"), ("DD16", "GHG17-2019"),
        ("DD13", "GHG14-2016"), ("DD15 AT", "GHG14-2016"),
        ("DD15", "EPA10-2012"), (None, "GHG17-2019"), ("DD13", None),
    ]
    got = _eval(spark, "p string, y string", rows,
                rules.engine_model_code(F.col("p"), F.col("y")))
    assert got == ["DD15GHG17AT", "DD13GHG17", "", "DD13GHG14", "", "DD15", None, None]


def test_emission_group_first_token_wins(spark):
    rows = [("GHG17-2019",), ("DD13GHG14",), ("EPA10-2012",), ("OTHER_EPA",), ("EPA98",),
            ("EPA07-2009",), ("GHG14 GHG17",), ("EPA",), (None,)]
    got = _eval(spark, "t string", rows, rules.emission_group(F.col("t")))
    assert got == ["GHG17", "GHG14", "EPA10", "OTHER_EPA", "EPA98", "EPA07", "GHG17", None,
                   None]


def test_segment_classes(spark):
    rows = [("STANDARD", "H", "EW4"), ("SEVERE", "L", "ENG CORE"), (None, None, None),
            ("standard", "h", "AFTERTREAT")]
    voc = _eval(spark, "v string, t string, g string", rows,
                rules.vocation_category(F.col("v")))
    torque = _eval(spark, "v string, t string, g string", rows,
                   rules.torque_class(F.col("t")))
    manual = _eval(spark, "v string, t string, g string", rows,
                   rules.manually_planned(F.col("g")))
    assert voc == ["ON HIGHWAY", "VOCATIONAL", "VOCATIONAL", "VOCATIONAL"]
    assert torque == ["HIGH", "LOW", "LOW", "LOW"]
    assert manual == [0, 1, 1, 1]


def test_reference_term_and_maturity(spark):
    rows = [(12, 0), (36, 29), (37, 30), (47, 30), (48, 35), (48, 36), (60, 40), (61, 36),
            (84, 100), (None, 40), (36, None)]
    ref = _eval(spark, "m int, mis int", rows, rules.reference_term(F.col("m")))
    mature = _eval(spark, "m int, mis int", rows, rules.unit_maturity(F.col("m"), F.col("mis")))
    assert ref == [36, 36, 48, 48, 48, 48, 60, 72, 72, 72, 36]
    assert mature == [0, 0, 1, 1, 0, 1, 1, 1, 1, 0, 0]


def test_dealer_type_label_and_ratio(spark):
    rows = [("DWC", "D1", "North", 10.0, 4), ("DSDWC", "D2", None, 5.0, 0),
            ("DLR", None, "South", -3.0, -1), (None, "D4", "East", 7.0, 2)]
    schema = "t string, c string, n string, a double, b int"
    assert _eval(spark, schema, rows, rules.dealer_type(F.col("t"))) == \
        ["DWC", "DWC", "Dealer", "Dealer"]
    assert _eval(spark, schema, rows, rules.dealer_label(F.col("c"), F.col("n"))) == \
        ["D1_North", None, None, "D4_East"]
    assert _eval(spark, schema, rows, rules.guarded_ratio(F.col("a"), F.col("b"))) == \
        [2.5, 0.0, 0.0, 3.5]


def test_pattern_exclusion_ignores_case_and_drops_nulls(spark):
    rows = [("Ext Engine Plus",), ("BASIC",), ("file direct",), (None,)]
    got = _eval(spark, "n string", rows,
                rules.contains_none_ci(F.col("n"), ["FILE DIRECT", "EXT ENGINE"]))
    assert got == [False, True, False, False]


def test_month_arithmetic(spark):
    d = dt.date
    rows = [(d(2020, 1, 31), d(2020, 2, 1)), (d(2020, 3, 15), d(2021, 3, 14)),
            (d(2021, 5, 1), d(2021, 3, 31)), (d(2019, 12, 31), d(2021, 4, 1)), (None, d(2020, 1, 1))]
    schema = "a date, b date"
    assert _eval(spark, schema, rows, dates.calendar_month_diff(F.col("a"), F.col("b"))) == \
        [1, 12, -2, 16, None]
    # Whole months, truncated toward zero (a future start gives a negative count).
    assert _eval(spark, schema, rows, dates.completed_months(F.col("a"), F.col("b"))) == \
        [0, 11, -1, 15, None]
    assert _eval(spark, schema, rows, dates.month_year_label(F.col("a"))) == \
        ["12020", "32020", "52021", "122019", None]
    assert _eval(spark, schema, rows, dates.null_sentinel(F.col("a"))) == \
        [d(2020, 1, 31), d(2020, 3, 15), d(2021, 5, 1), d(2019, 12, 31), None]
    sentinel = spark.createDataFrame([(d(1900, 1, 1),)], "a date") \
        .select(dates.null_sentinel(F.col("a"))).first()[0]
    assert sentinel is None


@pytest.mark.parametrize("cutoff,paid,report", [
    ("2021-03-31", dt.date(2021, 4, 30), dt.date(2021, 4, 1)),
    ("2021-12-31", dt.date(2022, 1, 31), dt.date(2022, 1, 1)),   # December rolls into January
    ("2020-01-31", dt.date(2020, 2, 29), dt.date(2020, 2, 1)),   # leap February
])
def test_reporting_cutoffs(cutoff, paid, report):
    assert dates.reporting_cutoffs(cutoff) == (dt.date.fromisoformat(cutoff), paid, report)


def test_reporting_period_and_spine(spark):
    p = dates.ReportingPeriod.of("2023-07-15", 13)
    assert (p.start, p.end) == (dt.date(2022, 6, 1), dt.date(2023, 6, 30))
    assert p.window(1, 3) == (dt.date(2023, 4, 1), dt.date(2023, 6, 30))
    assert p.window(4, 6) == (dt.date(2023, 1, 1), dt.date(2023, 3, 31))
    ends = p.month_ends()
    assert len(ends) == 13 and ends[0] == dt.date(2022, 6, 30) and ends[-1] == dt.date(2023, 6, 30)
    spine = dates.month_spine(spark, "2023-01-10", 13).orderBy("months_back").collect()
    assert (spine[0].month_start, spine[0].month_end) == (dt.date(2022, 12, 1),
                                                          dt.date(2022, 12, 31))
    assert spine[-1].month_start == dt.date(2021, 12, 1) and len(spine) == 13
