"""Quality scores from a text classifier and the record of each site.

A logistic regression over hashed words and signs gives the evidence of the
document's own text. Sites add theirs: the share of good documents among
the labelled ones of a host, and of a path within it. Most sites have few
labels, so shares are shrunk by empirical Bayes: a path towards its host, a
host towards the whole corpus, by an amount learned from how much sites
really differ. Both combine as log odds.

The classifier is fitted on at most ``FIT_ROWS`` labelled documents, chosen
by hash; sites are counted over all labelled ones. Without labels every
document scores 1. Texts without words are judged by their site alone.
Null hosts and paths are sites of their own.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 20_000
FEATURES = 1 << 17


def _log_odds(p: Column) -> Column:
    safe = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(safe / (1 - safe))


def shrunk_shares(counts: DataFrame, parent: Column) -> DataFrame:
    """``counts`` with ``share``: good of all labelled, shrunk towards ``parent``.

    The prior counts as many documents as the spread between groups
    suggests (method of moments): what is left of their variance after that
    of the draws is real difference.
    """
    share = F.col("good") / F.col("n")
    spread = counts.agg(
        F.sum(F.col("n") * (share - parent) ** 2).alias("seen"), F.sum("n").alias("n"),
        F.sum(parent * (1 - parent)).alias("chance"), F.avg(parent * (1 - parent)).alias("most")).first()
    real = max((spread["seen"] - spread["chance"]) / spread["n"], 1e-6)
    weight = min(max(spread["most"] / real - 1, 1.0), 1e6)
    return counts.withColumn("share", (F.col("good") + weight * parent) / (F.col("n") + weight))


def score_documents(docs: DataFrame, labelled: DataFrame, text: str = "text", host: str = "source",
                    path: str = "lang", fit_rows: int = FIT_ROWS) -> DataFrame:
    """``docs`` with ``quality``, the probability that a document is good.

    ``labelled`` has the same text, host and path columns and a boolean
    ``good``; rows where it is null don't count.
    """
    known = labelled.where("good is not null").select(
        F.col(text).alias("_text"), F.col(host).alias("_host"), F.col(path).alias("_path"),
        F.col("good").cast("double").alias("good"))
    totals = known.agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good")).first()
    if not totals["n"]:
        return docs.withColumn("quality", F.lit(1.0))
    overall = F.lit(totals["good"] / totals["n"])
    paths = known.groupBy("_host", "_path").agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("n")).checkpoint()
    hosts = shrunk_shares(paths.groupBy("_host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")), overall)
    hosts = hosts.select(F.col("_host").alias("_h"), F.col("share").alias("host_share"))
    paths = shrunk_shares(paths.join(hosts, F.col("_host").eqNullSafe(F.col("_h"))), F.col("host_share"))
    paths = paths.select(F.col("_host").alias("_ph"), F.col("_path").alias("_pp"), F.col("share").alias("_path_share"))
    hosts = hosts.withColumnRenamed("host_share", "_host_share")

    # Words in lower case, and runs of other signs as words of their own.
    tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", gaps=False, pattern=r"\p{L}+|[^\p{L}\s]+")
    hashed = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=FEATURES, binary=True)
    evidence = F.lit(0.0)
    scored = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    if 0 < totals["good"] < totals["n"]:
        share = min(1.0, fit_rows / totals["n"])
        sample = known.where((F.pmod(F.xxhash64("_text"), F.lit(1 << 20)) < int(share * (1 << 20)))
                             & F.col("_text").isNotNull())
        features = hashed.transform(tokens.transform(sample)).select("_features", "good")
        model = LogisticRegression(featuresCol="_features", labelCol="good", rawPredictionCol="_raw",
                                   probabilityCol="", predictionCol="", maxIter=40, regParam=1e-3,
                                   standardization=False).fit(features)
        scored = model.transform(hashed.transform(tokens.transform(scored)))
        evidence = F.when(F.size("_tokens") > 0, vector_to_array("_raw")[1] - _log_odds(overall)).otherwise(0.0)
    scored = scored.select(*[docs[c] for c in docs.columns if c != "quality"], evidence.alias("_evidence"))
    prior = F.coalesce("_path_share", "_host_share", overall)
    return (scored.join(paths, scored[host].eqNullSafe(paths["_ph"]) & scored[path].eqNullSafe(paths["_pp"]), "left")
            .join(hosts, scored[host].eqNullSafe(hosts["_h"]), "left")
            .withColumn("quality", 1 / (1 + F.exp(-(F.col("_evidence") + _log_odds(prior)))))
            .drop("_evidence", "_ph", "_pp", "_path_share", "_h", "_host_share"))


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with ``good``: of high quality and not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    marks = labels.groupBy("doc_id").agg(F.min(good).alias("good"))
    return docs.select("doc_id", "text", "source", "lang").join(marks, "doc_id")
