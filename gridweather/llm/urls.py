"""Which URLs to crawl or keep: listed rules first, then a model on the characters of host and path.

The model is a logistic regression over hashed character n-grams. Everything
runs in the JVM: the n-grams are column expressions, the fit is Spark's own.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.llm.batches import fresh
from gridweather.session import scratch_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(verdict, rule) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.host + r.path).alias("rule"))).otherwise(found)
    return found


def character_grams(host: Column, path: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """All runs of so many characters of host and of path, marked by where they come from; digits count as one character.

    How often a site is linked or how its pages are numbered says little, so numbers are left out.
    """

    def grams(mark: str, part: Column, n: int) -> Column:
        text = F.concat(F.lit("^"), F.regexp_replace(part, "[0-9]+", "0"), F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - n + 1))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    return F.concat(*[grams(mark, part, n) for mark, part in (("h", host), ("p", path)) for n in sizes])


def fit_url_model(labelled: DataFrame, buckets: int = 1 << 14, penalty: float = 0.01) -> PipelineModel:
    """Fit on ``labelled`` (url, blocked), a small table of judged URLs; rows with a null blocked don't count."""
    rows = labelled.where("blocked is not null").select(character_grams(*host_and_path(F.col("url"))).alias("grams"), F.col("blocked").cast("double").alias("blocked"))
    hashed = HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features")
    fitted = LogisticRegression(labelCol="blocked", regParam=penalty).fit(hashed.transform(rows))
    # a fitted model holds on to its session, which can't be sent to tasks once it has observed metrics; a loaded one doesn't
    path = scratch_dir(labelled.sparkSession, "url-model")
    fitted.save(path)
    fitted = LogisticRegressionModel.load(path)
    return PipelineModel([hashed, fitted.setProbabilityCol("chance").setRawPredictionCol("").setPredictionCol("")])


def judge_urls(pages: DataFrame, model: PipelineModel, rules: list[Rule], threshold: float = 0.5) -> DataFrame:
    """``pages`` (url and any other columns) with host, path, rule, verdict and block_chance.

    verdict is that of the longest rule that fits; where none does, block if the
    model gives ``threshold`` or more. A null url, or one without ``://``, has an
    empty host and path, and is allowed unless a rule says otherwise. Columns of
    these names are replaced.
    """
    new = ("host", "path", "rule", "verdict", "block_chance")
    kept = [c for c in pages.columns if c.lower() not in new]
    row = fresh(pages, "row")
    host, path = host_and_path(F.col("url"))
    parts = pages.select(F.struct(*kept).alias(row), host.alias("host"), path.alias("path"))
    judged = model.transform(parts.withColumn("grams", character_grams(F.col("host"), F.col("path"))))
    chance = F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("chance")[1])
    ruled = judged.select(row, "host", "path", chance.alias("block_chance"), matching_rule(F.col("host"), F.col("path"), rules).alias("found"))
    verdict = F.coalesce("found.verdict", F.when(F.col("block_chance") >= threshold, "block").otherwise("allow"))
    return ruled.select(*[F.col(row)[c].alias(c) for c in kept], "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "block_chance")
