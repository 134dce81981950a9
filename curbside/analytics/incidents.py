"""Group requests that report the same problem into episodes and incidents.

Both jobs first bucket time into periods as long as the maximum allowed gap. Requests with the same location
and period are guaranteed to be connected, so they are pre-aggregated and all later steps run on the aggregated
rows. This avoids skew: an address with millions of requests costs no more than a low-volume one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.rules import has_location, is_open
from curbside.functions.times import HOUR, period_number
from curbside.operators.components import connected_components
from curbside.operators.joins import join_lookup, with_group_aggregates
from curbside.schema import KEY
from curbside.storage.scratch import materialize

EPISODE_GAP_HOURS = 168
INCIDENT_GAP_HOURS = 6
INCIDENT_CELLS_PER_DEGREE = 2048

# The neighbour search uses square tiles of 2^3 cells per side.
_TILE_BITS = 3


def find_episodes(requests: DataFrame, gap_hours: int = EPISODE_GAP_HOURS) -> DataFrame:
    """Sessionize repeat requests by address and complaint type, splitting on gaps longer than ``gap_hours``."""
    group_cols = ["latitude", "longitude", "complaint_type"]
    period_stats = (
        requests.filter(has_location() & F.col("complaint_type").isNotNull())
        .groupBy(
            *group_cols, period_number("created_date", gap_hours * HOUR).alias("period")
        )
        .agg(
            F.expr("min(struct(created_date, unique_key)) AS first"),
            F.expr("max(created_date) AS ended_at"),
            F.expr("count(*) AS requests"),
            F.count_if(is_open()).alias("open_requests"),
        )
    )
    period_window = Window.partitionBy(*group_cols).orderBy("period")
    return (
        period_stats.withColumn(
            "pause", F.col("first.created_date") - F.lag("ended_at").over(period_window)
        )
        .withColumn(
            "episode",
            F.count_if(F.expr(f"pause > INTERVAL {gap_hours} HOURS")).over(
                period_window
            ),
        )
        .groupBy(*group_cols, "episode")
        .agg(
            F.expr("min_by(first.unique_key, period) AS first_key"),
            F.expr("sum(requests) AS requests"),
            F.expr("min(first.created_date) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(open_requests) AS open_requests"),
        )
        .filter("requests > 1")
        .select(
            "first_key",
            *group_cols,
            "requests",
            "started_at",
            "ended_at",
            "open_requests",
        )
    )


def cluster_incidents(
    requests: DataFrame,
    gap_hours: int = INCIDENT_GAP_HOURS,
    cells_per_degree: int = INCIDENT_CELLS_PER_DEGREE,
) -> DataFrame:
    """Assign each request to an incident: a connected component of same-type requests close in space and time.

    Each graph *node* is a (complaint type, grid cell, period) bucket. Nodes in the same or adjacent cells are
    always linked within a period. Across consecutive periods, they are linked if the earlier node's last request
    is within ``gap_hours`` of the later node's first.
    """
    bucket_cols = ["complaint_type", "cell_row", "cell_column", "period"]
    bucketed = requests.select(
        KEY,
        "created_date",
        "complaint_type",
        F.when(has_location(), F.floor(F.col("latitude") * cells_per_degree)).alias(
            "cell_row"
        ),
        F.when(has_location(), F.floor(F.col("longitude") * cells_per_degree)).alias(
            "cell_column"
        ),
        period_number("created_date", gap_hours * HOUR).alias("period"),
    )
    nodes = materialize(
        bucketed.filter("complaint_type IS NOT NULL AND cell_row IS NOT NULL")
        .groupBy(*bucket_cols)
        .agg(
            F.expr("min(unique_key) AS node"),
            F.expr("count(*) AS requests"),
            F.expr("min(created_date) AS first"),
            F.expr("max(created_date) AS last"),
        )
    )
    # Most requests are singletons (the only request in an isolated node) and need no further processing.
    clustered_nodes = (
        nodes.join(
            connected_components(_link_adjacent_cells(nodes, gap_hours)), "node", "left"
        )
        .filter("component IS NOT NULL OR requests > 1")
        .withColumn("component", F.coalesce("component", "node"))
    )
    aggs = {
        "incident_key": F.min("node"),
        "incident_size": F.sum("requests"),
        "started_at": F.min("first"),
    }
    lookup = with_group_aggregates(
        clustered_nodes, "component", spread_by="node", **aggs
    ).select(*bucket_cols, *aggs)
    return join_lookup(
        bucketed, lookup, bucket_cols, spread_by=KEY, how="left"
    ).selectExpr(
        KEY,
        "coalesce(incident_key, unique_key) AS incident_key",
        "coalesce(incident_size, 1) AS incident_size",
        "coalesce(started_at, created_date) AS started_at",
    )


def _link_adjacent_cells(nodes: DataFrame, gap_hours: int) -> DataFrame:
    """Return the edges between nodes that are adjacent in space and close in time.

    Each node probes the tiles that overlap its neighbourhood, in its own period and the next: three on
    average. A tile holds at most 64 nodes per complaint type and period, so the join fan-out is bounded.
    """

    def explode_neighbour_tiles(cell_col: str) -> Column:
        return F.explode(
            F.sequence(
                _tile_index(F.col(cell_col) - 1), _tile_index(F.col(cell_col) + 1)
            )
        )

    node_struct = F.struct("node", "cell_row", "cell_column", "period", "first", "last")
    # A hashed join key sorts much faster than its four columns. The filters below don't rely on it being unique.
    tile_key = F.xxhash64(
        "complaint_type", "period", _tile_index("cell_row"), _tile_index("cell_column")
    )
    probe_key = F.xxhash64(
        "complaint_type", "visited_period", "tile_row", "tile_column"
    )
    candidates = nodes.select(
        tile_key.alias("tile"), "complaint_type", node_struct.alias("host")
    )
    probes = (
        nodes.withColumn("visited_period", F.expr("explode(array(period, period + 1))"))
        .withColumn("tile_row", explode_neighbour_tiles("cell_row"))
        .withColumn("tile_column", explode_neighbour_tiles("cell_column"))
        .select(probe_key.alias("tile"), "complaint_type", node_struct.alias("visitor"))
    )
    return (
        probes.join(candidates, ["tile", "complaint_type"])
        .filter(
            "abs(host.cell_row - visitor.cell_row) <= 1 AND abs(host.cell_column - visitor.cell_column) <= 1"
        )
        .filter(
            "host.period = visitor.period + 1 OR (host.period = visitor.period AND host.node > visitor.node)"
        )
        .filter(f"host.first <= visitor.last + INTERVAL {gap_hours} HOURS")
        .selectExpr("visitor.node AS a", "host.node AS b")
    )


def _tile_index(cell: Column | str) -> Column:
    return F.shiftright(cell, _TILE_BITS)
