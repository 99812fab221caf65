"""Multinomial naive Bayes over (document, term, count) tables.

Training and scoring are joins and aggregations, so documents are never
gathered into one row: a document of any size contributes only its
(term, count) rows, and a term shared by every document is a join key
like any other.

With Laplace smoothing ``alpha`` and vocabulary size ``V``,

    log P(t | c) = log(n_ct + alpha) - log(N_c + alpha * V)

so a document's score for class ``c`` splits into a class constant times
its length plus a sum over the terms it shares with the class:

    score(d, c) = log prior(c) + N_d * (log alpha - log(N_c + alpha * V))
                  + sum over shared t of n_dt * (log(n_ct + alpha) - log alpha)

Only (document, class) pairs that share a term are scored; a document
sharing no term with any class gets the class with the largest prior.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.operators.ranking import best_per_group


@dataclass
class NaiveBayesModel:
    """Per-class constants and per-(term, class) weights."""

    classes: DataFrame   # label, log_prior, per_term
    weights: DataFrame   # term, label, weight
    default_label: str | None


def train(doc_terms: DataFrame, doc_labels: DataFrame, alpha: float = 1.0) -> NaiveBayesModel:
    """Fit on ``doc_terms`` (doc, term, n) for the documents in ``doc_labels`` (doc, label).

    The vocabulary size and the number of labelled documents are two scalar
    aggregates; everything else stays distributed.
    """
    labelled = doc_terms.join(doc_labels, "doc", "inner")
    class_terms = labelled.groupBy("term", "label").agg(F.sum("n").alias("n_ct"))
    vocabulary = labelled.select("term").distinct().count()
    total_docs = doc_labels.count()
    docs = doc_labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    lengths = class_terms.groupBy("label").agg(F.sum("n_ct").alias("n_c"))
    classes = (docs.join(lengths, "label", "left")
               .select("label",
                       (F.log(F.col("n_docs")) - F.log(F.lit(max(total_docs, 1)))).alias("log_prior"),
                       (F.log(F.lit(alpha))
                        - F.log(F.coalesce("n_c", F.lit(0)) + alpha * vocabulary)).alias("per_term")))
    weights = class_terms.select(
        "term", "label", (F.log(F.col("n_ct") + alpha) - F.log(F.lit(alpha))).alias("weight"))
    first = classes.orderBy(F.desc("log_prior"), "label").select("label").first()
    return NaiveBayesModel(classes, weights, first.label if first else None)


def predict(model: NaiveBayesModel, doc_terms: DataFrame, docs: DataFrame) -> DataFrame:
    """Best class per document of ``docs`` (column ``doc``): ``doc, label, score``."""
    lengths = doc_terms.groupBy("doc").agg(F.sum("n").alias("n_d"))
    shared = (doc_terms.join(model.weights, "term", "inner")
              .groupBy("doc", "label").agg(F.sum(F.col("n") * F.col("weight")).alias("s")))
    scored = (shared.join(lengths, "doc", "inner").join(model.classes, "label", "inner")
              .select("doc", "label",
                      (F.col("s") + F.col("log_prior") + F.col("n_d") * F.col("per_term"))
                      .alias("score")))
    best = best_per_group(scored, ["doc"], "score", ["label"])
    return (docs.select("doc").join(best, "doc", "left")
            .select("doc", F.coalesce("label", F.lit(model.default_label)).alias("label"),
                    "score"))
