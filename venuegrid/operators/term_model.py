"""Learning term validity and slugs from the stored model replies.

Some stored replies of the term-correcting model are unusable (truncated,
missing, chatty). For those terms, validity and slug are predicted from the
terms whose replies were usable:

* a term typed the same way (after lower-casing and collapsing whitespace)
  takes the majority validity and slug of the usable replies for that text;
* any other term gets its validity from a logistic regression over
  character trigrams trained on the usable replies (Spark ML), and its slug
  from local normalisation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.constants import WS
from venuegrid.functions.text import trim_ws
from venuegrid.operators.terms import parse_term_replies, term_slug
from venuegrid.session import fresh_work_dir


def term_text(raw: Column | str) -> Column:
    """Lower-cased, trimmed term with whitespace runs as one space."""
    return F.regexp_replace(F.lower(trim_ws(raw)), f"{WS}+", " ")


def _features(terms: DataFrame) -> DataFrame:
    padded = F.concat(F.lit("^"), F.coalesce(F.col("text"), F.lit("")), F.lit("$"))
    return terms.withColumn("chars", F.split(padded, ""))


def validity_pipeline(num_features: int = 1 << 12) -> Pipeline:
    return Pipeline(stages=[
        NGram(n=3, inputCol="chars", outputCol="grams"),
        HashingTF(numFeatures=num_features, inputCol="grams", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
    ])


def labelled_terms(terms: DataFrame) -> DataFrame:
    """Every term with its parsed reply, normalised text and usable-reply flag."""
    parsed = parse_term_replies(terms)
    return terms.select("term_id", "raw_input").join(parsed, "term_id").withColumn(
        "text", term_text("raw_input")
    )


def fit_validity(labelled: DataFrame) -> PipelineModel:
    """Train the validity classifier on the terms with usable replies.

    The training rows are kept in memory for the fit: the optimiser passes
    over them once per iteration, and recomputing the reply parsing each
    time would dominate. A lost block is recomputed from its lineage.

    A fitted model keeps a summary that holds the session, which can't be sent
    to tasks once the session has observed metrics. A saved model has no summary.
    """
    path = fresh_work_dir(labelled.sparkSession, "term-validity")
    train = _features(labelled.filter("from_model")).withColumn("label", F.col("is_valid").cast("double")).persist()
    try:
        validity_pipeline().fit(train).save(path)
    finally:
        train.unpersist()
    return PipelineModel.load(path)


def text_votes(labelled: DataFrame) -> DataFrame:
    """Per normalised text: majority validity and slug of usable replies."""
    usable = labelled.filter("from_model")
    validity = usable.groupBy("text").agg(
        (F.avg(F.col("is_valid").cast("double")) >= 0.5).alias("voted_valid")
    )
    slug_counts = usable.filter(F.col("slug").isNotNull()).groupBy("text", "slug").agg(F.count(F.lit(1)).alias("n"))
    slugs = slug_counts.groupBy("text").agg(F.max_by("slug", F.struct("n", F.col("slug"))).alias("voted_slug"))
    return validity.join(slugs, "text", "left")


def term_validity(terms: DataFrame) -> DataFrame:
    """Validity and slug of every term: from its reply when usable, else predicted.

    Columns: term_id, raw_input, from_model, is_valid, slug, predicted (true
    when the values were predicted) and p_valid (the classifier's
    probability that the term is valid).
    """
    labelled = labelled_terms(terms)
    model = fit_validity(labelled)
    scored = model.transform(_features(labelled)).withColumn(
        "p_valid", vector_to_array("probability")[1]
    )
    votes = text_votes(labelled)
    joined = scored.join(votes, "text", "left")
    predicted = ~F.col("from_model")
    valid = F.when(predicted, F.coalesce(F.col("voted_valid"), F.col("prediction") == 1.0)).otherwise(F.col("is_valid"))
    slug = F.when(predicted, F.coalesce(F.col("voted_slug"), term_slug("raw_input"))).otherwise(F.col("slug"))
    return joined.select(
        "term_id", "raw_input", "from_model", valid.alias("is_valid"), slug.alias("slug"),
        predicted.alias("predicted"), "p_valid",
    )
