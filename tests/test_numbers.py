import math

from wordstats.functions.numbers import parse_score, parse_year

YEARS = [
    ("2020", 2020), ("+2020", 2020), ("02020", 2020), ("-5", -5),
    (" 2020", None), ("2020 ", None), ("2020\n", None), ("2020.0", None), ("2e3", None), ("1_000", None),
    ("0x10", None), ("2147483647", 2147483647), ("2147483648", None), ("-2147483649", None), ("abc", None),
    ("", None), (None, None), ("٢٠٢٠", None), ("n/a", None),
]

SCORES = [
    ("2e3", 2000.0), (".5", 0.5), ("5.", 5.0), ("\t3\n", 3.0), ("1.5d", 1.5), ("2F", 2.0), ("0x1p3", 8.0),
    ("0x1.8p1", 3.0), ("-1", -1.0), ("1e1", 10.0), ("3.50", 3.5), ("12d", 12.0),
    ("NaN", math.nan), ("Infinity", math.inf), ("-Infinity", -math.inf), ("+Infinity", math.inf),
    ("nan", None), ("inf", None), ("INF", None), ("infinity", None), ("1_000", None), ("0x10", None),
    ("abc", None), ("", None), ("  ", None), (None, None), ("1e", None), (".", None), ("e5", None),
]


def test_years(spark):
    df = spark.createDataFrame([(t,) for t, _ in YEARS], "t string")
    got = [r.y for r in df.select(parse_year("t").alias("y")).collect()]
    assert got == [y for _, y in YEARS]


def test_scores(spark):
    df = spark.createDataFrame([(t,) for t, _ in SCORES], "t string")
    got = [r.s for r in df.select(parse_score("t").alias("s")).collect()]
    for (text, want), value in zip(SCORES, got):
        if want is None:
            assert value is None, text
        elif math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want, text


def test_random_number_texts_parse_like_a_correctly_rounded_reader(spark):
    import random
    import re

    rng = random.Random(5)
    decimal = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?")
    pieces = ["", "+", "-", "0", "7", "12", "003", ".", "5", "e", "E", "-", "+", "2", "d", "F", "_", "x", " "]
    texts = set()
    while len(texts) < 3000:
        texts.add("".join(rng.choice(pieces) for _ in range(rng.randint(1, 7))))
    texts = sorted(texts)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(parse_score("t").alias("s")).collect()]
    for text, value in zip(texts, got):
        core = text.strip(" ")
        if decimal.fullmatch(core):
            assert value == float(core.rstrip("fFdD")), text
        else:
            assert value is None, text
