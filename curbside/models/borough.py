"""Borough classifier trained on requests that have both a borough and coordinates."""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.rules import has_location, has_valid_borough
from curbside.models.holdout import (
    PREDICTIONS_DATASET,
    is_training,
    report_model_metrics,
    save_and_reload_model,
)
from curbside.schema import BOROUGHS, KEY, NUMBER_FIELDS
from curbside.storage.outputs import VersionedOutput
from curbside.storage.scratch import materialize

# Training points are aggregated to a grid of about 50 metres, far finer than the boundaries require.
CELLS_PER_DEGREE = 2048
TREE_DEPTH = 8
SPLIT_CANDIDATES = 128


def infer_boroughs(
    requests: DataFrame, cutoff_date: date, output: VersionedOutput
) -> DataFrame:
    """Predict the borough from coordinates alone for every geolocated request outside the training set."""
    geolocated = requests.filter(has_location())
    in_training_set = is_training(cutoff_date) & has_valid_borough().eqNullSafe(True)
    assembler = VectorAssembler(inputCols=list(NUMBER_FIELDS), outputCol="features")
    training = assembler.transform(_weighted_cells(geolocated.filter(in_training_set)))
    classifier = DecisionTreeClassifier(
        weightCol="weight", maxDepth=TREE_DEPTH, maxBins=SPLIT_CANDIDATES, seed=0
    )

    with output.new_edition() as version:
        model = save_and_reload_model(classifier.fit(training), version)
        scored = model.transform(
            assembler.transform(geolocated.filter(~in_training_set))
        )
        predicted_borough = F.get(
            F.lit(list(BOROUGHS)), F.col("prediction").cast("int")
        ).alias("predicted_borough")
        predictions = version.write(
            scored.select(KEY, "borough", predicted_borough), PREDICTIONS_DATASET
        )
        metrics = predictions.filter(has_valid_borough()).selectExpr(
            "count(*) AS requests",
            "avg(double(borough = predicted_borough)) AS accuracy",
        )
        report_model_metrics(version, "borough from location", metrics)
    return predictions


def _weighted_cells(requests: DataFrame) -> DataFrame:
    """Return one weighted training row per grid point and borough; ``label`` is the index into ``BOROUGHS``."""
    grid_point = [
        (F.rint(F.col(axis) * CELLS_PER_DEGREE) / CELLS_PER_DEGREE).alias(axis)
        for axis in NUMBER_FIELDS
    ]
    label = (
        (F.array_position(F.lit(list(BOROUGHS)), F.col("borough")) - 1)
        .cast("double")
        .alias("label")
    )
    cells = requests.groupBy(*grid_point, label).agg(
        F.expr("double(count(*)) AS weight")
    )
    # Add a dummy row with negligible weight so the model can be fitted even with no training data.
    prior = requests.sparkSession.sql(
        "SELECT 0D AS latitude, 0D AS longitude, 0D AS label, 1e-6 AS weight"
    )
    # Sort so the fit doesn't depend on input row order.
    return materialize(
        cells.sortWithinPartitions(*NUMBER_FIELDS, "label").unionByName(prior)
    )
