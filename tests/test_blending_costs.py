"""Test that the blend's random forest caches node IDs to avoid recomputation. All vessels are synthetic."""

from wakeline.functions.gear import GEARS
from wakeline.learning.cross_validation import TrainingSet
from wakeline.learning.forest import cross_val_predict, random_forest


def test_random_forest_caches_node_ids_without_changing_predictions(spark):
    assert random_forest().getCacheNodeIds()
    rows = [(ship, GEARS[ship % 3], float(ship % 3 + ship % 7)) for ship in range(90)]
    vessels = spark.createDataFrame(rows, "ship bigint, type string, a double")
    training = TrainingSet.deal(vessels, ["a"], folds=2)
    forests = random_forest(3, 3), random_forest(3, 3).setCacheNodeIds(False)
    cached, uncached = (
        sorted(cross_val_predict(training, vessels, forest).collect())
        for forest in forests
    )
    assert cached == uncached
