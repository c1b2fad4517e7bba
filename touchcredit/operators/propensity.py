"""How likely every identity is to buy in the next days, learned from what others did before.

The model looks back at earlier moments: what identities had done by then, and
whether they bought in the days after.  Features are one aggregation per
identity, and the fit runs in Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions import is_purchase, user_key
from touchcredit.operators.attribution import MICROS_PER_DAY
from touchcredit.session import stored

#: Events that show interest in buying.
SIGNALS = ("page_view", "view_item", "add_to_cart", "begin_checkout", "purchase", "session_start")
#: Activity is counted over all history and over the last days.
RECENT_DAYS = (2, 7)


def behaviour(staged: DataFrame, moment: int, days: int = 7) -> DataFrame:
    """What every identity had done before ``moment`` (microseconds), as numbers, and ``bought`` in the days after."""
    t = F.col("event_timestamp")
    before = t < moment

    def counted(name: str, since: Column) -> Column:
        return F.log1p(F.count_if(before & since & (F.col("event_name") == name)).cast("double"))

    rows = staged.select(user_key().alias("user_key"), "event_name", "event_timestamp") \
        .where(F.col("user_key").isNotNull() & (t < moment + days * MICROS_PER_DAY))
    found = rows.groupBy("user_key").agg(
        F.max(F.when(before, t)).alias("last"), F.min("event_timestamp").alias("first"),
        F.max((is_purchase() & ~before).cast("double")).alias("bought"),
        *[counted(name, F.lit(True)).alias(f"all_{name}") for name in SIGNALS],
        *[counted(name, t >= moment - n * MICROS_PER_DAY).alias(f"last_{n}_{name}") for name in SIGNALS for n in RECENT_DAYS])
    return found.where(F.col("last").isNotNull()).withColumns(
        {"idle": F.log1p((moment - F.col("last")) / MICROS_PER_DAY), "known": F.log1p((moment - F.col("first")) / MICROS_PER_DAY)}) \
        .drop("last", "first")


def learn_propensity(staged: DataFrame, moment: int, days: int = 7, looks_back: int = 2) -> PipelineModel:
    """Fit on the behaviour before, and the purchases after, ``looks_back`` moments that lie ``days`` apart.

    Only rows before ``moment`` are read.  Without any buyer, or without any row, the chance is the same for all.
    """
    past = staged.where(F.col("event_timestamp") < moment)
    seen = behaviour(past, moment - days * MICROS_PER_DAY, days)
    for n in range(2, looks_back + 1):
        seen = seen.unionByName(behaviour(past, moment - n * days * MICROS_PER_DAY, days))
    features = [c for c in seen.columns if c not in ("user_key", "bought")]
    steps = [VectorAssembler(inputCols=features, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"),
             LogisticRegression(labelCol="bought", regParam=0.01, maxIter=50)]
    return Pipeline(stages=steps).fit(stored(seen, "behaviour"))


def purchase_chances(staged: DataFrame, model: PipelineModel, moment: int) -> DataFrame:
    """(user_key, probability) of every identity seen before ``moment``."""
    known = behaviour(staged.where(F.col("event_timestamp") < moment), moment)
    return model.transform(known).select("user_key", vector_to_array("probability")[1].alias("probability"))
