"""Brute-force reference implementations of the jobs that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import timedelta

from curbside.schema import BOROUGHS


def connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> list[list]:
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            component += neighbours
        components.append(component)
    return components


def has_valid_coordinates(row: dict) -> bool:
    latitude = row.get("latitude")
    longitude = row.get("longitude")
    if None in (latitude, longitude):
        return False
    return (
        abs(latitude) <= 90
        and abs(longitude) <= 180
        and (latitude, longitude) != (0, 0)
    )


def grid_cell(row: dict, cells_per_degree: int) -> tuple[int, int]:
    return math.floor(row["latitude"] * cells_per_degree), math.floor(
        row["longitude"] * cells_per_degree
    )


def touch(one: tuple[int, int], other: tuple[int, int]) -> bool:
    return abs(one[0] - other[0]) <= 1 and abs(one[1] - other[1]) <= 1


def expected_incidents(requests: list[dict]) -> list[tuple]:
    rows_by_key = {row["unique_key"]: row for row in requests}

    def has_edge(one: int, other: int) -> bool:
        a, b = rows_by_key[one], rows_by_key[other]
        return (
            a.get("complaint_type") is not None
            and a.get("complaint_type") == b.get("complaint_type")
            and abs(a["created_date"] - b["created_date"]) <= timedelta(hours=6)
            and has_valid_coordinates(a)
            and has_valid_coordinates(b)
            and touch(grid_cell(a, 2048), grid_cell(b, 2048))
        )

    return [
        (
            key,
            min(keys),
            len(keys),
            min(rows_by_key[other]["created_date"] for other in keys),
        )
        for keys in connected_components(rows_by_key, has_edge)
        for key in keys
    ]


def expected_regions(requests: list[dict]) -> list[tuple]:
    counts = Counter(
        grid_cell(row, 256) for row in requests if has_valid_coordinates(row)
    )
    dense_cells = [
        cell
        for cell, count in counts.items()
        if count * len(counts) >= 2 * counts.total()
    ]
    return [
        (
            *cell,
            counts[cell],
            *min(region),
            len(region),
            sum(counts[other] for other in region),
        )
        for region in connected_components(dense_cells, touch)
        for cell in region
    ]


def expected_depots(requests: list[dict]) -> list[tuple]:
    result = []
    for borough in BOROUGHS:
        geocoded_rows = [
            row
            for row in requests
            if row.get("borough") == borough and has_valid_coordinates(row)
        ]
        points = [(row["latitude"], row["longitude"]) for row in geocoded_rows]
        points = [
            point
            for point in points
            if 40 <= point[0] <= 41.5 and -75 <= point[1] <= -73
        ]
        counts = Counter(points)
        centroids = sorted(counts, key=lambda point: (-counts[point], point))[:4]
        for _ in range(10):
            clusters = defaultdict(list)
            for point in points:
                clusters[
                    min(
                        range(len(centroids)),
                        key=lambda depot: math.dist(point, centroids[depot]),
                    )
                ].append(point)
            for depot, members in clusters.items():
                centroids[depot] = tuple(
                    sum(axis) / len(members) for axis in zip(*members)
                )
        result += [
            (borough, depot + 1, *centroid, len(clusters[depot]))
            for depot, centroid in enumerate(centroids)
        ]
    return result


def packs(sizes_by_position: dict[int, int], limit: int) -> list[tuple]:
    bins = []
    for position in sorted(sizes_by_position):
        if not bins or sum(bins[-1].values()) >= limit:
            bins.append({})
        bins[-1][position] = sizes_by_position[position]
    return [
        (limit, pack_id, min(pack), max(pack), sum(pack.values()))
        for pack_id, pack in enumerate(bins, 1)
    ]
