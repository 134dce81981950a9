"""Geospatial analysis of requests: ZIP code hotspots, dense regions and depot placement."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.rules import has_location, has_valid_borough, has_valid_zip
from curbside.operators.components import connected_components
from curbside.operators.joins import with_group_aggregates
from curbside.operators.ordering import top_n_per_group
from curbside.schema import NUMBER_FIELDS
from curbside.storage.scratch import (
    create_local_df,
    materialize,
    materialize_with_metrics,
)

HOTSPOT_LIFT = 2
HOTSPOT_MIN_REQUESTS = 5
REGION_CELLS_PER_DEGREE = 256
DENSITY_FACTOR = 2
DEPOTS_PER_BOROUGH = 4
DEPOT_ITERATIONS = 10

# Bounding box around the city. Excludes swapped or mistyped coordinates that would distort the centroids.
SERVICE_AREA = "latitude BETWEEN 40 AND 41.5 AND longitude BETWEEN -75 AND -73"

_DEPOT_SCHEMA = (
    "borough string, depot int, latitude double, longitude double, requests bigint"
)


def find_zip_hotspots(requests: DataFrame) -> DataFrame:
    """Find complaint types whose share of requests in a ZIP code is at least twice their citywide share."""
    pair_counts = (
        requests.filter(has_valid_zip() & F.col("complaint_type").isNotNull())
        .groupBy("incident_zip", "complaint_type")
        .agg(F.expr("count(*) AS requests"))
    )
    # There are at most 100,000 five-digit ZIP codes, which bounds both the broadcast and the window partitions.
    zip_counts = pair_counts.groupBy("incident_zip").agg(
        F.expr("sum(requests) AS zip_requests")
    )
    observed = (
        F.col("requests").cast("decimal(19, 0)")
        * pair_counts.agg(F.sum("requests")).scalar()
    )
    expected = F.col("zip_requests").cast("decimal(19, 0)") * F.col("type_requests")
    return (
        pair_counts.withColumn(
            "type_requests",
            F.sum("requests").over(Window.partitionBy("complaint_type")),
        )
        .join(F.broadcast(zip_counts), "incident_zip")
        .withColumns({"observed": observed, "expected": expected})
        .filter(
            f"requests >= {HOTSPOT_MIN_REQUESTS} AND observed >= {HOTSPOT_LIFT} * expected"
        )
        .selectExpr(
            "incident_zip",
            "complaint_type",
            "requests",
            "zip_requests",
            "type_requests",
            "CAST(observed AS DOUBLE) / CAST(expected AS DOUBLE) AS lift",
        )
    )


def find_dense_regions(
    requests: DataFrame, cells_per_degree: int = REGION_CELLS_PER_DEGREE
) -> DataFrame:
    """Find grid cells with at least twice the mean request count, and label each with its contiguous dense region."""
    cell_counts, metrics = materialize_with_metrics(
        requests.filter(has_location())
        .groupBy(
            F.expr(f"CAST(floor(latitude * {cells_per_degree}) AS INT) AS cell_row"),
            F.expr(
                f"CAST(floor(longitude * {cells_per_degree}) AS INT) AS cell_column"
            ),
        )
        .agg(F.expr("count(*) AS requests")),
        F.expr("coalesce(sum(requests), 0) AS requests"),
    )
    threshold = math.ceil(
        DENSITY_FACTOR * Fraction(metrics["requests"], max(metrics["rows"], 1))
    )

    # Node ids are row-major. The stride is padded so that neighbour offsets don't wrap around to another row.
    stride = 400 * cells_per_degree
    dense = cell_counts.filter(f"requests >= {threshold}").withColumn(
        "node", F.expr(f"cell_row * {stride}L + cell_column")
    )
    forward_neighbours = F.array(
        *[F.col("node") + offset for offset in (1, stride - 1, stride, stride + 1)]
    )
    candidate_edges = dense.select(
        F.col("node").alias("a"), F.explode(forward_neighbours).alias("b")
    )
    regions = connected_components(
        candidate_edges.join(dense.selectExpr("node AS b"), "b")
    )
    return with_group_aggregates(
        dense.join(regions, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        ),
        "component",
        spread_by="node",
        region_row=F.min_by("cell_row", "node"),
        region_column=F.min_by("cell_column", "node"),
        region_cells=F.count("*"),
        region_requests=F.sum("requests"),
    ).drop("node", "component")


def place_depots(
    requests: DataFrame,
    num_depots: int = DEPOTS_PER_BOROUGH,
    iterations: int = DEPOT_ITERATIONS,
) -> DataFrame:
    """Place depots in each borough with k-means, initializing the centroids at its highest-volume addresses.

    Requests are pre-aggregated by address. Each iteration is then a single aggregation over the addresses of
    all boroughs, and only the centroids are collected to the driver.
    """
    addresses = materialize(
        requests.filter(has_valid_borough())
        .filter(SERVICE_AREA)
        .groupBy("borough", "latitude", "longitude")
        .count()
    )
    seeds = top_n_per_group(
        addresses,
        ["borough"],
        [F.desc("count"), F.col("latitude"), F.col("longitude")],
        num_depots,
    )
    centroids = {
        (row.borough, row.rank): (row.latitude, row.longitude)
        for row in seeds.collect()
    }

    request_counts = {}
    for _ in range(iterations if centroids else 0):
        cluster_stats = addresses.groupBy(
            "borough", _nearest_depot(centroids).alias("depot")
        ).agg(
            F.expr("sum(latitude * count) / sum(count) AS latitude"),
            F.expr("sum(longitude * count) / sum(count) AS longitude"),
            F.expr("sum(count) AS requests"),
        )
        stats_by_depot = {
            (row.borough, row.depot): row for row in cluster_stats.collect()
        }
        centroids |= {
            depot: (row.latitude, row.longitude)
            for depot, row in stats_by_depot.items()
        }
        request_counts = {depot: row.requests for depot, row in stats_by_depot.items()}
    depot_rows = [
        (*depot, *centroid, request_counts.get(depot, 0))
        for depot, centroid in centroids.items()
    ]
    return create_local_df(requests.sparkSession, depot_rows, _DEPOT_SCHEMA)


def _nearest_depot(centroids: dict[tuple[str, int], tuple[float, float]]) -> Column:
    """Return the id of the nearest depot in the row's borough, breaking ties by lowest id.

    The centroids are passed as map literals, which are not inlined in the generated code, so it compiles only once.
    """

    def squared_diff_sql(depot: int, axis: int) -> str:
        entries = [
            f"'{borough}', {point[axis]!r}D"
            for (borough, depot_id), point in centroids.items()
            if depot_id == depot
        ]
        return f"pow({NUMBER_FIELDS[axis]} - try_element_at(map({', '.join(entries)}), borough), 2)"

    depot_ids = sorted({depot_id for _, depot_id in centroids})
    distances = F.array(
        *[
            F.expr(f"{squared_diff_sql(depot, 0)} + {squared_diff_sql(depot, 1)}")
            for depot in depot_ids
        ]
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")
