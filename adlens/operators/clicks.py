"""How likely an impression is clicked, so that bids can follow expected clicks.

The model is a logistic regression on the slot type, client, app and province
of an impression.  A value counts by itself once enough of its impressions
were clicked; all others of its kind are taken together.  There is no penalty
on the effects, so for each such value the mean chance equals the share that
was clicked.

Impressions are summed by these four before fitting: the fit reads one row for
each combination, however long the log is.  The model is a small table, one
effect for each value, and scoring adds effects up inside Spark's own joins.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.times import text_time
from adlens.operators.people import IMPRESSION, attributed_clicks, effective
from adlens.session import bounded_broadcast, checkpoint_root, join_back

TRAITS = ("adspacetype", "client", "appid", "provincename")
MODEL_SCHEMA = "trait string, value string, effect double"


def _value(trait: str) -> Column:
    """The trait as text, NULL being a value like any other."""
    return F.coalesce(F.concat(F.lit("="), F.col(trait).cast("string")), F.lit("none"))


def labelled_impressions(events: DataFrame, min_linked: int = 50) -> DataFrame:
    """``(sessionid, day, clicked)`` and the traits of every impression.

    ``clicked`` says whether a click of the same day is credited to it.
    """
    day = F.date_from_unix_date(F.floor(F.col("at") / 86400).cast("int"))
    credited = attributed_clicks(events, min_linked).where("impression is not null") \
        .select(F.col("impression").alias("sessionid"), day.alias("day")).distinct().withColumn("hit", F.lit(True)).checkpoint()
    shown = events.where(effective(IMPRESSION)).select("sessionid", text_time("requestdate").cast("date").alias("day"), *TRAITS)
    side, small = bounded_broadcast(credited)
    joined = shown.join(side, ["sessionid", "day"], "left") if small else join_back(shown, side, "sessionid", "day", how="left")
    return joined.select("sessionid", "day", F.coalesce("hit", F.lit(False)).alias("clicked"), *TRAITS)


def fit_click_model(impressions: DataFrame, min_clicked: int = 30) -> DataFrame:
    """``(trait, value, effect)``: what each value adds to the log-odds of a click.

    ``impressions`` has ``clicked`` and the traits.  Values with fewer than
    ``min_clicked`` clicked impressions have no row and add nothing; the row
    without a trait is where every impression starts.  Without any click the
    model is empty.  The effects pass through the driver: one number for each
    slot type, client, app and province that is clicked often.
    """
    spark = impressions.sparkSession
    checkpoint_root(spark)
    summed = impressions.groupBy(*[_value(t).alias(t) for t in TRAITS]) \
        .agg(F.sum(F.col("clicked").cast("long")).alias("yes"), F.count(F.lit(1)).alias("n")).checkpoint()
    total = summed.agg(F.sum("yes").alias("yes"), F.sum("n").alias("n")).first()
    if not total["yes"]:
        return spark.createDataFrame([], MODEL_SCHEMA)
    indexers = []
    for trait in TRAITS:
        often = summed.groupBy(trait).agg(F.sum("yes").alias("yes")).where(F.col("yes") >= min_clicked)
        if not often.isEmpty():
            # Values that the indexer does not know share one more index.
            indexers.append(StringIndexer(inputCol=trait, outputCol=f"{trait}_index", handleInvalid="keep",
                                          stringOrderType="alphabetAsc").fit(often))
    if not indexers:
        start = math.log(total["yes"] / (total["n"] - total["yes"])) if total["yes"] < total["n"] else math.inf
        return spark.createDataFrame([(None, None, start)], MODEL_SCHEMA)
    columns = [i.getOutputCol() for i in indexers]
    outcomes = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("yes").cast("double").alias("weight")),
                                 F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("yes")).cast("double").alias("weight"))))
    rows = summed.select(*TRAITS, outcomes.alias("o")).select(*TRAITS, "o.label", "o.weight").where("weight > 0")
    fitted = Pipeline(stages=[
        *indexers,
        OneHotEncoder(inputCols=columns, outputCols=[f"{c}_set" for c in columns]),
        VectorAssembler(inputCols=[f"{c}_set" for c in columns], outputCol="features"),
        LogisticRegression(weightCol="weight", maxIter=500, tol=1e-10),
    ]).fit(rows).stages[-1]
    values = [(i.getInputCol(), label) for i in indexers for label in i.labels]
    effects = [(*value, float(effect)) for value, effect in zip(values, fitted.coefficients.toArray(), strict=True)]
    return spark.createDataFrame([(None, None, float(fitted.intercept)), *effects], MODEL_SCHEMA)


def click_chance(impressions: DataFrame, model: DataFrame) -> DataFrame:
    """Adds ``score``, the chance of a click by the model; 0 by an empty one."""
    start = model.where("trait is null").select("effect").first()
    if start is None:
        return impressions.withColumn("score", F.lit(0.0))
    scored, odds = impressions, F.lit(start["effect"])
    for trait in TRAITS:
        side, _ = bounded_broadcast(model.where(F.col("trait") == trait)
                                    .select(F.col("value").alias(f"_{trait}"), F.col("effect").alias(f"_{trait}_effect")))
        scored = scored.join(side, _value(trait) == F.col(f"_{trait}"), "left")
        odds = odds + F.coalesce(f"_{trait}_effect", F.lit(0.0))
    return scored.select(*[F.col(c) for c in impressions.columns], (1 / (1 + F.exp(-odds))).alias("score"))


def click_prediction(events: DataFrame, model_path: str, min_clicked: int = 30) -> DataFrame:
    """``(sessionid, day, clicked, score)`` for every impression.

    The model learns from the impressions of all known days but the last and
    is written to ``model_path``, from where ``click_chance`` can score others.
    """
    impressions = labelled_impressions(events).checkpoint()
    last = impressions.agg(F.max("day")).first()[0]
    fit_click_model(impressions.where(F.col("day") < F.lit(last).cast("date")), min_clicked).write.parquet(model_path)
    model = events.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_path)
    return click_chance(impressions, model).select("sessionid", "day", "clicked", "score")
