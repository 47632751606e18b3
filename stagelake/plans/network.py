"""Station network reports: flows, routes, bike relocations, PageRank, neighbourhoods and ride times.

Station IDs come from the trips and are not validated against the station lookup. The graph
reports first aggregate the trips to one edge per route and iterate over those edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    sequence,
)

from stagelake.functions.times import month_start
from stagelake.operators import graphs
from stagelake.operators.ranking import lower_median, top_per_group
from stagelake.operators.timelines import compute_peak_concurrency, with_lag
from stagelake.sources.scratch import materialize

ROUTE_KEY = ["start_station_id", "end_station_id"]
RIDE_ORDER = ["starttime", "stoptime", *ROUTE_KEY]


def compute_daily_flow(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals and the cumulative net flow of bikes per station and day."""
    movements = trips.selectExpr(
        """stack(2, start_station_id, CAST(starttime AS DATE), false,
                    end_station_id, CAST(stoptime AS DATE), true)
           AS (station_id, flow_date, is_arrival)"""
    )
    station_window = Window.partitionBy("station_id").orderBy("flow_date")
    return (
        movements.dropna()
        .groupBy("station_id", "flow_date")
        .agg(
            count_if(~col("is_arrival")).alias("departures"),
            count_if("is_arrival").alias("arrivals"),
        )
        .withColumn("net_flow", col("arrivals") - col("departures"))
        .withColumn("running_net", F.sum("net_flow").over(station_window))
    )


def get_top_routes_by_month(trips: DataFrame, limit: int = 10) -> DataFrame:
    """Return each month's busiest routes, with their share of its trips and mean duration in minutes."""
    routes = materialize(
        trips.dropna(subset=["starttime", *ROUTE_KEY])
        .groupBy(month_start(col("starttime")).alias("start_month"), *ROUTE_KEY)
        .agg(
            count("*").alias("num_trips"),
            (avg("tripduration") / 60).alias("avg_duration_mins"),
        ),
        "routes",
    )
    monthly_totals = routes.groupBy("start_month").agg(
        F.sum("num_trips").alias("month_trips")
    )
    sort_cols = [desc("num_trips"), *map(asc, ROUTE_KEY)]
    share = (col("num_trips") / col("month_trips")).alias("trip_share")
    return (
        top_per_group(routes, ["start_month"], sort_cols, limit)
        .join(monthly_totals, "start_month")
        .select(
            "start_month",
            "position",
            *ROUTE_KEY,
            "num_trips",
            share,
            "avg_duration_mins",
        )
    )


def find_frequent_routes(trips: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the routes with at least ``1 / share_denominator`` of all trips, and their ``num_trips``.

    There are far fewer routes than trips, so an exact count is as cheap as a sketch.
    """
    routes = (
        trips.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("num_trips"))
    )
    total = routes.agg(F.sum("num_trips")).scalar()
    return routes.filter(col("num_trips") * share_denominator >= total)


def find_bike_relocations(trips: DataFrame) -> DataFrame:
    """Count relocations per station pair, where a bike ends a ride at one and starts its next at the other."""
    return (
        with_lag(
            _get_distinct_bike_rides(trips),
            ["bikeid"],
            RIDE_ORDER,
            "end_station_id",
            "from_station_id",
        )
        .filter(col("from_station_id") != col("start_station_id"))
        .groupBy("from_station_id", col("start_station_id").alias("to_station_id"))
        .agg(
            count("*").alias("num_moves"),
            count_distinct("bikeid").alias("num_bikes"),
            F.max("starttime").alias("last_move"),
        )
    )


def find_overlapping_rides(trips: DataFrame) -> DataFrame:
    """Find rides that start before the same bike's previous ride ends, meaning one of the two is invalid."""
    rides = with_lag(
        _get_distinct_bike_rides(trips),
        ["bikeid"],
        RIDE_ORDER,
        "stoptime",
        "previous_stop",
    )
    return rides.filter(col("starttime") < col("previous_stop"))


def compute_peak_concurrent_rides(trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent rides per month, which is the required fleet size.

    Rides are deduplicated and counted in every month they overlap, even if the bike ID is null.
    """
    rides = (
        trips.filter("starttime <= stoptime").select("bikeid", *RIDE_ORDER).distinct()
    )
    months = sequence(
        month_start(col("starttime")),
        month_start(col("stoptime")),
        expr("INTERVAL 1 MONTH"),
    )
    # End times need no clipping: none of a month's rides start after it ends, so the peak cannot rise then.
    spans = rides.withColumn("start_month", explode(months)).select(
        "start_month",
        greatest("starttime", col("start_month").cast("timestamp_ntz")).alias(
            "start_time"
        ),
        col("stoptime").alias("end_time"),
    )
    return compute_peak_concurrency(spans, ["start_month"]).toDF(
        "start_month", "num_rides", "peak_rides", "peak_time"
    )


def compute_station_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each station's PageRank, with edges weighted by trip count."""
    edges = (
        _build_route_edges(trips)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return graphs.page_rank(edges).toDF("station_id", "score", "departures")


def find_neighbourhoods(trips: DataFrame) -> DataFrame:
    """Find the connected components of the graph linking each station to its most common destination."""
    routes = (
        _build_route_edges(trips)
        .filter("source != target")
        .groupBy("source", "target")
        .count()
    )
    # Include destination-only stations as nodes with a null successor.
    candidates = routes.selectExpr(
        "stack(2, source, struct(-count AS rank, target), target, NULL) AS (node, choice)"
    )
    successors = candidates.groupBy("node").agg(
        F.min("choice")["target"].alias("successor")
    )
    labelled_nodes = graphs.successor_components(successors)
    components = labelled_nodes.groupBy("component").agg(
        F.min("node").alias("neighbourhood_id"), count("*").alias("neighbourhood_size")
    )
    return labelled_nodes.join(components, "component").select(
        col("node").alias("station_id"),
        col("successor").alias("main_destination"),
        "neighbourhood_id",
        "neighbourhood_size",
    )


def compute_shortest_ride_times(trips: DataFrame) -> DataFrame:
    """Compute shortest paths from the busiest station, with edges weighted by median trip duration."""
    rides = _build_route_edges(trips).filter("source != target AND tripduration > 0")
    edges = lower_median(rides, ["source", "target"], "tripduration").toDF(
        "source", "target", "cost"
    )
    busiest_station = (
        rides.groupBy("source").count().orderBy(desc("count"), "source").limit(1)
    )
    origin = materialize(busiest_station.select(col("source").alias("node")), "origin")
    return graphs.shortest_paths(edges, origin).select(
        col("node").alias("station_id"),
        origin.scalar().alias("origin_id"),
        col("cost").alias("total_seconds"),
        col("hops").alias("num_legs"),
    )


def _get_distinct_bike_rides(trips: DataFrame) -> DataFrame:
    return (
        trips.select("bikeid", *RIDE_ORDER)
        .dropna(subset=["bikeid", "starttime"])
        .distinct()
    )


def _build_route_edges(trips: DataFrame) -> DataFrame:
    return trips.dropna(subset=ROUTE_KEY).withColumnsRenamed(
        dict(zip(ROUTE_KEY, ("source", "target")))
    )
