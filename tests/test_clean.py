from pyspark.sql import functions as F

from tractlens.functions.clean import (matches_word, normalize_names, parse_integer, parse_number,
                                       parse_measure_value, shortest_decimal_text, text_flag,
                                       zero_pad)


def test_parse_number_and_sentinels(spark):
    rows = [("14.8",), (" 7 ",), ("",), (None,), ("**",), ("Too Few to Report",), ("-999",),
            ("-999.0",), ("-999.0000",), ("-666666666",), ("-100000",), ("-99999.5",), ("1e3",),
            ("NaN",), ("12D",)]
    df = spark.createDataFrame(rows, "s string")
    out = df.select(parse_number("s").alias("n"), parse_measure_value("s").alias("m")).collect()
    got_n = [r.n for r in out]
    got_m = [r.m for r in out]
    assert got_n == [14.8, 7.0, None, None, None, None, -999.0, -999.0, -999.0, -666666666.0,
                     -100000.0, -99999.5, 1000.0, None, None]
    assert got_m == [14.8, 7.0, None, None, None, None, None, None, None, None, None, -99999.5,
                     1000.0, None, None]


def test_parse_integer(spark):
    df = spark.createDataFrame([("5",), ("Not Available",), ("2.5",), (None,), (" 3",)], "s string")
    assert [r[0] for r in df.select(parse_integer("s")).collect()] == [5, None, None, None, 3]


def test_zero_pad_never_cuts(spark):
    df = spark.createDataFrame([("1085",), ("01013",), ("123456",), ("",), ("7",)], "s string")
    assert [r[0] for r in df.select(zero_pad("s", 5)).collect()] == \
        ["01085", "01013", "123456", "00000", "00007"]


def test_text_flag_missing_is_false(spark):
    df = spark.createDataFrame([("Y",), (" y ",), ("",), (None,), ("N",), ("Yes",)], "s string")
    assert [r[0] for r in df.select(text_flag("s", "y")).collect()] == \
        [True, True, False, False, False, False]


def test_word_match(spark):
    df = spark.createDataFrame([("Black race, non-Hispanic (X)",), ("Blackwood",), (None,),
                                ("hispanic origin",), ("WHITE",)], "s string")
    got = [r[0] for r in df.select(matches_word("s", ("Black", "White", "Hispanic"))).collect()]
    assert got == [True, False, False, True, True]


def test_normalize_names_unique_and_stable():
    raw = ["Facility ID", "facility_id", " Score (%) ", "1st value", "", "Ünïcode Näme", "__x__"]
    norm = normalize_names(raw)
    assert norm == ["facility_id", "facility_id_1", "score", "c_1st_value", "col",
                    "ünïcode_näme", "x"]
    assert normalize_names(norm) == norm


def test_shortest_decimal_text(spark):
    vals = [-88.0, -88.363832, 1e-4, 1.5e7, 34.52701, 0.0, -1e-5, 123456789.125]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(shortest_decimal_text(F.col("x"))).collect()]
    assert got == ["-88", "-88.363832", "0.0001", "15000000", "34.52701", "0", "-0.00001",
                   "123456789.125"]
    assert [float(g) for g in got] == vals


def test_normalize_names_never_repeats_a_produced_name():
    names = normalize_names(["Facility ID", "facility_id", "facility_id_1", " 2nd %", "%%"])
    assert names == ["facility_id", "facility_id_1", "facility_id_1_1", "c_2nd", "col"]
    assert normalize_names(names) == names
