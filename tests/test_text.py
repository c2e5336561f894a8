from pyspark.sql import functions as F

from shelfmark.functions import text as t


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_normalize_term_deletes_ascii_punctuation_only(spark):
    assert one(spark, t.normalize_term, "Data-driven maps :") == "datadriven maps "
    assert one(spark, t.normalize_term, "Québec—«Ville»") == "québec—«ville»"
    assert one(spark, t.normalize_term, None) == ""


def test_tokenizers(spark):
    assert one(spark, t.tokenize_whitespace, "") == [""]
    assert one(spark, t.tokenize_whitespace, "Art Old maps") == ["art", "old", "maps"]
    assert one(spark, t.tokenize_words, "Québec, 1900 x_y") == ["qu", "bec", "1900", "x_y"]
    assert one(spark, t.tokenize_words, "") == []


def test_letters_only_and_collapse(spark):
    def clean(c):
        return t.collapse_whitespace(t.letters_only(c))

    assert one(spark, clean, "  Café hours 9-5\ndaily ") == "Caf hours daily"


def test_field_boost_repeats_with_trailing_space(spark):
    assert one(spark, lambda c: t.field_boost(c, 3), "Art") == "Art Art Art "


def test_merge_and_flatten(spark):
    df = spark.createDataFrame([(["a", ""], None, ["b"])], "x array<string>, y array<string>, z array<string>")
    row = df.select(t.merge_arrays(F.col("x"), F.col("y"), F.col("z")).alias("m")).first()
    assert row["m"] == ["a", "", "b"]
    assert df.select(t.flatten_text(F.col("x")).alias("f")).first()["f"] == "a "


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "maps", "Maps", "united", "q", "maps"],)], "w array<string>")
    out = t.remove_stop_words(df, "w", "s", t.CATALOGUE_STOP_WORDS).first()["s"]
    assert out == ["maps", "Maps", "maps"]
    guide = t.remove_stop_words(spark.createDataFrame([(["guide", "research", "atlas"],)], "w array<string>"),
                                "w", "s", t.GUIDE_STOP_WORDS).first()["s"]
    assert guide == ["atlas"]
