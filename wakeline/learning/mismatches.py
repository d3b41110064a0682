"""Label error detection using confident learning (Northcutt, Jiang and Chuang, JAIR 2021)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
    zeroifnull,
)

from wakeline.functions.gear import (
    GEARS,
    PROBABILITY_COLUMNS,
    PROBABILITY_COLUMN_BY_GEAR,
    known_gear,
)
from wakeline.operators.ordering import with_table_position
from wakeline.runtime import materialize


def gear_mismatches(held_out_df: DataFrame, label_reports: DataFrame) -> DataFrame:
    """Flag vessels whose out-of-fold prediction confidently disagrees with their gear label.

    A gear's `threshold` is its mean probability over the vessels labelled with it. A vessel is a `suspect` if another
    gear is predicted with at least that gear's threshold. `rank` orders suspects by ascending label probability.
    `reports_for` and `reports_against` count the distinct gear reports that agree and disagree with the label.
    """
    held_out_df = materialize(
        held_out_df.select("ship", "type", "pred", *PROBABILITY_COLUMNS)
    )
    probabilities = {
        gear: col(name) for gear, name in PROBABILITY_COLUMN_BY_GEAR.items()
    }
    threshold_by_gear = dict(
        held_out_df.groupBy("type")
        .agg(avg(_lookup_by_gear("type", probabilities)))
        .collect()
    )
    threshold = _lookup_by_gear(
        "pred",
        {gear: lit(threshold_by_gear.get(gear)).cast("double") for gear in GEARS},
    )
    is_suspect = coalesce(
        expr("pred != type") & (_lookup_by_gear("pred", probabilities) >= threshold),
        lit(False),
    )
    flagged_df = held_out_df.withColumns(
        {"threshold": threshold, "suspect": is_suspect}
    )
    suspects_df = flagged_df.filter("suspect").select(
        "ship", _lookup_by_gear("type", probabilities).alias("belief")
    )
    ranks_df = with_table_position(suspects_df, "rank", "belief", "ship").drop("belief")

    valid_reports_df = (
        label_reports.filter(known_gear().isNotNull())
        .select("label_id", "ship", "type")
        .distinct()
    )
    report_counts_df = valid_reports_df.groupBy("ship").agg(
        count("*").alias("reports"),
        array(*(count_if(col("type") == gear) for gear in GEARS)).alias("stating"),
    )
    num_agreeing = zeroifnull(
        _lookup_by_gear(
            "type", {gear: col("stating")[k] for k, gear in enumerate(GEARS)}
        )
    )
    count_columns = {
        "reports_for": num_agreeing,
        "reports_against": zeroifnull("reports") - num_agreeing,
    }
    joined_df = flagged_df.join(ranks_df, "ship", "left").join(
        report_counts_df, "ship", "left"
    )
    return joined_df.withColumns(count_columns).drop("reports", "stating")


def _lookup_by_gear(gear_column: str, values_by_gear: Mapping[str, Column]) -> Column:
    return coalesce(
        *(
            when(col(gear_column) == gear, value)
            for gear, value in values_by_gear.items()
        )
    )
