"""Customer segments from buying behaviour and profiles.

Both jobs start from ``reports.customer_recency_frequency``: one row per buying customer
with ``recency_days``, ``order_count`` and ``revenue``. Pass it as a stored table, since
it is read more than once.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORES = 5
MEASURE = "decimal(38,2)"
CATEGORIES = ("gender", "industry", "wealth_segment", "state", "owns_car")


def _bin(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises: its length and first four digits.

    There are at most a few hundred thousand of them, whatever the values are.
    """
    digits = F.translate(F.abs(value).cast("string"), ".", "")
    size = F.length(digits) * 10_000 + F.substring(digits, 1, 4).cast("int")
    return F.when(value < 0, -size).otherwise(size)


def customer_rfm_scores(activity: DataFrame) -> DataFrame:
    """Scores from 1 (worst) to 5 on recency, frequency and revenue for every buyer.

    With ``W`` of ``N`` buyers strictly worse, the score is ``1 + floor(5 * W / N)``.
    Buyers are counted per value and values per bin, so ranking everyone against everyone
    sorts only the bins in one task. What comes out are the lowest values of each score,
    at most 15 rows, which every buyer is then compared with.
    """
    measures = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("order_count"), "revenue_score": F.col("revenue")}
    each = F.array(*(F.struct(F.lit(name).alias("measure"), value.cast(MEASURE).alias("value")) for name, value in measures.items()))
    per_value = activity.select(F.explode(each).alias("m")).groupBy("m.measure", "m.value").agg(F.count(F.lit(1)).alias("n"))
    per_value = per_value.withColumn("bin", _bin(F.col("value")))

    def before(*keys: str, order: str) -> Column:
        lower = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(lower), F.lit(0))

    bins = per_value.groupBy("measure", "bin").agg(F.sum("n").alias("n"))
    bins = bins.select("measure", "bin", before("measure", order="bin").alias("in_lower_bins"), F.sum("n").over(Window.partitionBy("measure")).alias("buyers"))
    ranked = per_value.withColumn("in_bin", before("measure", "bin", order="value")).join(bins, ["measure", "bin"])
    score = F.expr(f"cast(1 + {SCORES} * (in_bin + in_lower_bins) div buyers as int)")
    lowest = ranked.groupBy("measure", score.alias("score")).agg(F.min("value").alias("lowest"))
    steps = sorted(lowest.collect(), key=lambda row: row["score"])

    def scored(name: str, value: Column) -> Column:
        reached = F.lit(None).cast("int")
        for step in steps:
            if step["measure"] == name:
                reached = F.when(value.cast(MEASURE) >= F.lit(step["lowest"]), step["score"]).otherwise(reached)
        return reached.alias(name)

    return activity.select("customer_id", *(scored(name, value) for name, value in measures.items()))


def _profile_model() -> Pipeline:
    """Logistic regression without a penalty on the profile columns.

    Every category has its own weight, so the average probability of the buyers holding
    it equals their share of high-value customers.
    """
    indexed, encoded = [f"{c}_index" for c in CATEGORIES], [f"{c}_vector" for c in CATEGORIES]
    numbers = [f"{c}{part}" for c in ("born", "tenure", "valuation") for part in ("", "_missing")]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORIES), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + numbers, outputCol="features"),
            LogisticRegression(labelCol="label", maxIter=200, tol=1e-8),
        ]
    )


def _profiles(customers: DataFrame) -> DataFrame:
    """The profile columns as the model takes them; a missing value is a value of its own."""
    numbers = {"born": F.datediff("dob", F.lit("1970-01-01").cast("date")) / 365.25, "tenure": F.col("tenure"), "valuation": F.col("valuation")}
    return customers.select(
        "customer_id",
        # The mark keeps empty text apart from missing text and is a valid feature name.
        *(F.concat(F.lit("="), F.col(c).cast("string")).alias(c) for c in CATEGORIES),
        *(F.coalesce(x.cast("double"), F.lit(0.0)).alias(name) for name, x in numbers.items()),
        *(x.isNull().cast("double").alias(f"{name}_missing") for name, x in numbers.items()),
    )


def predict_high_value_customers(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Whether each customer brings high revenue, and the probability that their profile suggests.

    ``is_high_value`` says whether a buyer's revenue exceeds the average of all buyers, and
    is null for others. ``probability`` is learnt from the buyers' profiles alone and given
    for every customer; without any buyers it is null.
    """
    buyers, revenue = activity.agg(F.count(F.lit(1)), F.sum("revenue").cast(MEASURE)).first()
    above = (F.col("revenue") * F.lit(buyers) > F.lit(revenue).cast(MEASURE)).alias("is_high_value")
    known = customers.select("customer_id").join(activity.select("customer_id", above), "customer_id", "left")
    if not buyers:
        return known.withColumn("probability", F.lit(None).cast("double"))
    profiles = _profiles(customers).join(known, "customer_id")
    bought = profiles.where(F.col("is_high_value").isNotNull()).withColumn("label", F.col("is_high_value").cast("double"))
    scored = _profile_model().fit(bought).transform(profiles)
    return scored.select("customer_id", "is_high_value", vector_to_array("probability")[1].alias("probability"))
