"""Allow or block web pages by their address alone, before anything is fetched or parsed.

A short list of rules decides the hosts it names. All other addresses are judged by a logistic
regression on the character n-grams of host and path, hashed to a fixed number of features. It
is trained on ``labelled_urls.csv`` (invented addresses) or on any other small labelled table.
"""

from __future__ import annotations

import csv
import string
from pathlib import Path

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import read

GRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 16
BLOCK_FROM = 0.5
#: (verdict, host, path): the rule holds for the host and its subdomains, where the path begins so.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path without query and fragment; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(url, parts, 2))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct(rule, verdict) of the longest fitting rule, NULL if none fits. ``rules`` is a short list."""
    fitting = [F.when(((host == of) | host.endswith("." + of)) & path.startswith(begin),
                      F.struct(F.lit(of + begin).alias("rule"), F.lit(verdict).alias("verdict")))
               for verdict, of, begin in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _features(urls: DataFrame) -> DataFrame:
    """``urls`` plus host, path and the hashed n-grams of both, in which a number counts as 0."""
    host, path = host_and_path(F.col("url"))
    rows = urls.withColumns({"host": host, "path": path})
    address = F.concat(F.lit("."), "host", F.lit("."), F.regexp_replace("path", "[0-9]+", "0"))
    rows = rows.withColumn("_characters", F.split(address, ""))
    grams = [f"_{n}_grams" for n in GRAM_LENGTHS]
    for n, column in zip(GRAM_LENGTHS, grams, strict=True):
        rows = NGram(n=n, inputCol="_characters", outputCol=column).transform(rows)
    rows = rows.withColumn("_grams", F.concat(*grams)).drop("_characters", *grams)
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="features").transform(rows).drop("_grams")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, blocked): the table kept beside this module."""
    with open(Path(__file__).with_name("labelled_urls.csv"), encoding="utf-8") as lines:
        return spark.createDataFrame([(r["url"], int(r["blocked"])) for r in csv.DictReader(lines)], "url string, blocked int")


def fit_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Learn from a small table (url, blocked 0 or 1). One partition, so that sums have one order."""
    rows = _features(labelled.where(F.col("blocked").isNotNull()).coalesce(1))
    return LogisticRegression(featuresCol="features", labelCol="blocked", regParam=0.01, maxIter=50).fit(rows)


def judged_urls(urls: DataFrame, model: LogisticRegressionModel, rules=RULES) -> DataFrame:
    """``urls`` (with ``url``) plus host, path, rule, score and verdict.

    ``score`` is the model's probability that the address should be blocked, whether or not a
    rule decides. An address without host and path has no n-grams and gets the model's base rate.
    Columns of ``urls`` with one of the added names are replaced; repeated rows each give a row.
    """
    added = ("host", "path", "rule", "score", "verdict", "features", "rawPrediction", "probability", "prediction")
    scored = model.transform(_features(urls.drop(*added)))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    score = vector_to_array("probability")[1]
    verdict = F.coalesce(rule["verdict"], F.when(score >= BLOCK_FROM, "block").otherwise("allow"))
    kept = [c for c in urls.columns if c not in added]
    return scored.select(*kept, "host", "path", rule["rule"].alias("rule"), score.alias("score"), verdict.alias("verdict"))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return judged_urls(pages, fit_url_model(labelled_urls(spark))).drop("url")
