"""Continuous trip chains, linked by city and odometer reading, used to distinguish trucks that share a vehicle id."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.operators.components import group_by_shared_links, label_components
from haulbook.operators.joins import join_lookup
from haulbook.settings import MAX_TASK_ROWS, parallelism
from haulbook.storage import materialize_with_count

_RUNS_SCHEMA = "trip_id long, vehicle_id string, run_id long, run_trips long, is_split boolean, start binary, end binary"


def odometer_chains(trips: DataFrame) -> DataFrame:
    """Assign each trip its ``chain_id`` (the chain's lowest trip id) and ``chain_trips``.

    Trips are linked when they share an endpoint: the same vehicle, city and odometer reading. Links never cross
    vehicles, so a vehicle whose trips fit in one task is resolved locally. Otherwise its trips are split into chunks
    by trip id, and the runs found in each chunk are merged using distributed connected components.
    """
    runs, num_split_trips = materialize_with_count(
        _link_runs_by_bucket(trips), "odometer-runs", F.col("is_split")
    )
    chain_cols = (
        "trip_id",
        "vehicle_id",
        F.col("run_id").alias("chain_id"),
        F.col("run_trips").alias("chain_trips"),
    )
    local_chains = runs.where(~F.col("is_split")).select(*chain_cols)
    return (
        local_chains.unionByName(_merge_runs_into_chains(runs.where("is_split")))
        if num_split_trips
        else local_chains
    )


def _point_hash(city_col: str, odometer_col: str) -> Column:
    endpoint_key = F.to_json(
        F.array("vehicle_id", F.lower(city_col), F.col(odometer_col).cast("string"))
    )
    return F.when(F.col(odometer_col) > 0, F.unhex(F.md5(endpoint_key)))


def _link_runs_by_bucket(trips: DataFrame) -> DataFrame:
    spark = trips.sparkSession
    max_rows = MAX_TASK_ROWS.of(spark)
    skewed_vehicles = (
        trips.groupBy("vehicle_id")
        .agg((F.count("*") > max_rows).alias("is_split"))
        .where("is_split")
    )
    # Trip ids are unique, so a range of max_rows ids contains at most max_rows trips.
    chunk_id = F.when(F.col("is_split"), F.expr(f"trip_id div {max_rows}"))
    num_buckets = max(4 * parallelism(spark), trips.count() // max_rows)
    bucketed = join_lookup(trips, skewed_vehicles, ["vehicle_id"]).select(
        "trip_id",
        "vehicle_id",
        F.col("is_split").isNotNull().alias("is_split"),
        _point_hash("origin_city", "start_odometer").alias("start"),
        _point_hash("destination_city", "end_odometer").alias("end"),
        F.pmod(F.xxhash64("vehicle_id", chunk_id), F.lit(num_buckets)).alias("bucket"),
    )
    return (
        bucketed.repartition(parallelism(spark), "bucket")
        .groupBy("bucket")
        .applyInPandas(_link_trips, _RUNS_SCHEMA)
    )


def _link_trips(bucket: pd.DataFrame) -> pd.DataFrame:
    trips = bucket.drop(columns="bucket").sort_values("trip_id", ignore_index=True)
    num_trips = len(trips)
    point_ids, points = pd.factorize(pd.concat([trips["start"], trips["end"]]))
    trip_indices = np.tile(np.arange(num_trips), 2)
    valid = point_ids >= 0
    labels = label_components(
        num_trips + len(points), trip_indices[valid], num_trips + point_ids[valid]
    )[:num_trips]
    trips.loc[~trips["is_split"], ["start", "end"]] = None
    return trips.assign(
        run_id=trips["trip_id"].to_numpy()[labels],
        run_trips=np.bincount(labels)[labels],
    )


def _merge_runs_into_chains(runs: DataFrame) -> DataFrame:
    endpoints = F.array_compact(F.array("start", "end"))
    run_endpoints = runs.select(
        F.col("run_id").alias("node"), F.explode(endpoints).alias("link")
    )
    chains = (
        runs.where(F.col("trip_id") == F.col("run_id"))
        .join(
            group_by_shared_links(run_endpoints).withColumnRenamed("node", "run_id"),
            "run_id",
            "left",
        )
        .select(
            "run_id", "run_trips", F.coalesce("component", "run_id").alias("chain_id")
        )
    )
    chain_sizes = chains.groupBy("chain_id").agg(
        F.sum("run_trips").alias("chain_trips")
    )
    run_to_chain = join_lookup(chains.drop("run_trips"), chain_sizes, ["chain_id"])
    return join_lookup(runs, run_to_chain, ["run_id"]).select(
        "trip_id", "vehicle_id", "chain_id", "chain_trips"
    )
