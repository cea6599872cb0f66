"""Year dimensions in which a year keeps the key it was first published with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.counters import TABLE_COUNTERS, counters_frame
from starmart.operators.keys import assign_keys
from starmart.plans.runs import COUNTERS_TABLE, StarLoad
from starmart.sinks.warehouse import new_attempt

# Each year dimension, the title column it lists and its own name for key and year.
YEAR_DIMENSIONS = {
    "starting_date_dim": ("startYear", "starting_date_sk", "starting_year"),
    "ending_date_dim": ("endYear", "ending_date_sk", "ending_year"),
}


def publish_years(load: StarLoad, basics: DataFrame) -> int:
    """Publish the years of ``basics`` that no earlier run published; returns the run's id.

    New years take the next keys of their dimension's counter in ascending
    order. Rows and counters become visible with one commit, so a run that
    stops early uses up no key and its retry issues the same ones.
    """
    house, counters = load.warehouse, load.counters()
    run = (house.next_run_id(), new_attempt())
    for table, (column, key, name) in YEAR_DIMENSIONS.items():
        years = basics.select(F.col(column).cast("int").alias(name)).where(F.col(name).isNotNull()).distinct()
        published = house.read(table)
        if published is not None:
            years = years.join(published.select(name), name, "left_anti")
        counter = TABLE_COUNTERS[table]
        house.write(table, *run, assign_keys(years, [name], key, counters[counter]))
        last = house.read_run(table, *run).agg(F.max(key)).first()[0]
        counters[counter] = counters[counter] if last is None else last
    house.write(COUNTERS_TABLE, *run, counters_frame(load.spark, counters))
    house.commit(*run, ("years",))
    return run[0]
