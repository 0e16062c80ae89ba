import random

from pyspark.sql import functions as F

from wordstats.functions.text import tokenize, tokenizer_stage_columns, trim_text

# Tokenizer vectors: text, expected tokens, what the case shows.
TOKEN_CASES = [
    ("Spark SPARK spark!", ["spark", "spark", "spark"], "repeats are kept"),
    ("four fives", ["fives"], "minimum length is 5"),
    ("these those there would", ["there", "would"], "only the listed stop words go"),
    ("see HTTPS://x.org/alpha,bravo later", ["later"], "a link runs to the next whitespace"),
    ("www.example.com/pages", ["example", "pages"], "not a link without http"),
    ("myhttpserver xhttp", ["xhttp"], "http matches mid-word, but needs one more character"),
    ("shouldn't they're", ["shouldn"], "apostrophes split"),
    ("alpha123bravo under_score", ["alpha", "bravo", "under", "score"], "digits and underscores split"),
    ("naïve résumé données", [], "accented letters split"),
    ("[Deleted]", [], "passes the marker filter, then hits the stop list"),
    ("http://x\u00a0hidden shown", ["shown"], "no-break space does not end a link"),
    ("http://x\u000bshown", ["shown"], "vertical tab does"),
    ("MARKİNGS", ["marki"], "dotted capital I lowercases to i plus a combining dot"),
    ("becauses aboutx xabout about", ["becauses", "aboutx", "xabout"], "stop words match whole runs only"),
    ("these1 2those where_", [], "stop words next to digits or underscores still go"),
]


def test_token_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "text string")
    got = [r.tokens for r in df.select(tokenize("text").alias("tokens")).collect()]
    for (text, expected, why), tokens in zip(TOKEN_CASES, got):
        assert tokens == expected, (text, why)


def test_null_text_gives_null_tokens(spark):
    df = spark.createDataFrame([(None,)], "text string")
    assert df.select(tokenize("text").alias("t")).first().t is None


def test_staged_and_fused_tokenizers_agree(spark):
    rng = random.Random(7)
    alphabet = list("abcdeHTPSxyz http  \t\n\x0b\f\r'_-.:/1é İ") + ["about", "these", "http", "https", "because"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for min_length in (1, 3, 5):
        stages = tokenizer_stage_columns("text", min_length)
        rows = df.select(tokenize("text", min_length).alias("fused"), stages["tokens"].alias("staged")).collect()
        assert all(r.fused == r.staged for r in rows)


def test_trim_is_java_trim(spark):
    df = spark.createDataFrame([(" \x00a\x0bb\t\n",), (" x ",), ("\x1f\x20",)], "s string")
    assert [r.t for r in df.select(trim_text("s").alias("t")).collect()] == ["a\x0bb", " x", ""]


def test_stages_columns(spark):
    df = spark.createDataFrame([("Hi THERE http://x.y/z  words123 about",)], "text string")
    row = df.select(*[c.alias(n) for n, c in tokenizer_stage_columns("text").items()]).first()
    assert row.lowered == "hi there http://x.y/z  words123 about"
    assert row.no_links == "hi there    words123 about"
    assert row.letters_only == "hi there    words    about"
    assert row.words == ["hi", "there", "words", "about"]
    assert row.long_words == ["there", "words", "about"]
    assert row.tokens == ["there", "words"]
    assert "PythonUDF" not in df.select(tokenize("text"))._jdf.queryExecution().executedPlan().toString()
