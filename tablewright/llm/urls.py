"""URL filter: exact allow and block rules, and a classifier for the hosts no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and path. It is
fitted on a small labelled URL table; its training rows are limited by ``MOST_LABELLED``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import labelled_sample
from tablewright.llm.labelled_urls import ALLOWED, BLOCKED, RULES
from tablewright.session import new_work_dir
from tablewright.sources.tables import read_table

FEATURES = 1 << 14
NGRAMS = (3, 4, 5)
MOST_LABELLED = 20_000


def host_of(url: str) -> Column:
    """The host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased.

    Empty for a missing URL or one without ``://``.
    """
    found = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, upper, upper.lower()), F.lit(""))


def path_of(url: str) -> Column:
    """The path: from the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Mapping[str, str], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both NULL when none fits.

    A rule is ``host/path-prefix``. It fits its host and all subdomains when the URL's path
    starts with the rule's path. Rules are tried from the longest to the shortest.
    """
    rule = verdict = None
    for text in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, prefix = text.partition("/")
        fits = (((host == name) | host.endswith("." + name)) & path.startswith("/" + prefix))
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, rules[text]) if verdict is None else verdict.when(fits, rules[text])
    nothing = F.lit(None).cast("string")
    return (nothing, nothing) if rule is None else (rule, verdict)


def with_ngrams(df: DataFrame, host: str = "host", path: str = "path") -> DataFrame:
    """Add ``grams``: the distinct character n-grams of host and path, told apart by a prefix."""
    def grams(mark: str, column: str, n: int) -> Column:
        text = F.concat(F.lit("^"), F.translate(F.col(column), "0123456789", "0" * 10), F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark),
                                                      F.substring(text, i, F.lit(n))))

    parts = [grams(mark, column, n) for mark, column in (("h", host), ("p", path))
             for n in NGRAMS]
    return df.withColumn("grams", F.array_distinct(F.concat(*parts)))


def fit_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier on ``labelled``: columns ``url`` and ``blocked`` (0 or 1).

    Rows without a label are left out. At most about ``MOST_LABELLED`` rows are used, chosen by
    a hash of the URL so that reruns agree. The rarer label keeps all its rows up to half of them.
    """
    rows = labelled.where("blocked is not null").select(
        host_of("url").alias("host"), path_of("url").alias("path"),
        F.col("blocked").cast("double").alias("label"))
    rows = labelled_sample(rows, "label", MOST_LABELLED, ["host", "path"])
    counts = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(counts.transform(with_ngrams(rows)))
    # A fitted model refers to its session, which not every session can send to its tasks; one that
    # was saved and loaded does not.
    path = new_work_dir(labelled.sparkSession, "url-model")
    model.write().overwrite().save(path)
    return LogisticRegressionModel.load(path)


def judge_urls(df: DataFrame, url: str, rules: Mapping[str, str],
               model: LogisticRegressionModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Judge every URL of ``df``: columns ``keep``, host, path, rule, verdict and blocked_score.

    ``verdict`` is the longest fitting rule's, or else the classifier's (``block`` from a
    probability of one half). A URL without host is judged by the classifier like any other.
    Each distinct host and path text is handled in its row; nothing is shuffled.
    """
    rows = df.select(*keep, host_of(url).alias("host"), path_of(url).alias("path"))
    rule, ruled = matching_rule(rules, F.col("host"), F.col("path"))
    counts = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    scored = model.transform(counts.transform(with_ngrams(rows)))
    score = vector_to_array("probability")[1]
    return scored.select(
        *keep, "host", "path", rule.alias("rule"),
        F.coalesce(ruled, F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
        score.alias("blocked_score"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The URLs labelled by hand: url, blocked (0 or 1)."""
    rows = [(url, blocked) for blocked, urls in enumerate((ALLOWED, BLOCKED)) for url in urls]
    return spark.createDataFrame(rows, "url string, blocked int")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged: page_id, host, path, rule, verdict, blocked_score."""
    return judge_urls(read_table(spark, tables_dir, "pages"), "url", RULES,
                      fit_url_model(labelled_urls(spark)), keep=("page_id",))
