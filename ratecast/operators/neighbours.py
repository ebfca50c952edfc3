"""Exact k-nearest-neighbour (kNN) search over counties on the sphere, and hot spot scores based on it.

Coordinates are mapped to the unit sphere and indexed in voxel grids whose width halves at each level,
so the poles and the date line need no special handling. With the points sorted in Z-order, adjacent
rows give an upper bound on each search radius. Each search is then assigned to a *home voxel* a few
times as wide as that radius, and candidates are fetched once per home voxel. Only a few searches can
share a voxel, so the number of pairs stays linear in the number of counties despite spatial skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    stddev_pop,
    struct,
)

from ratecast.functions.columns import all_not_null
from ratecast.operators.geography import VALID_COORDINATES_FILTER
from ratecast.operators.lookups import lookup, salted_join
from ratecast.settings import COUNTY_CAUSE_KEYS, ZERO_TOLERANCE
from ratecast.sources.workspace import checkpoint

EARTH_RADIUS_KM = 6371
NEIGHBOURS = 8
# Distances are compared to the millimetre, and ties are broken by the smaller id.
COMPARED_DECIMALS = 6
# Level 0 is a single voxel enclosing the sphere; voxels at the finest level are 40 cm wide.
FINEST_LEVEL = 26
# All points are shuffled once per level that has a home voxel, so only every second level is used.
LEVEL_STEP = 2
# A home voxel with more candidate pairs than this is treated as skewed and salted across tasks.
MOST_PAIRS = 250_000
# Searches are small but CPU-heavy, so partitions are sized by search count rather than input bytes.
SEARCHES_PER_TASK = 10_000

_AXES = {
    "x": "1 + cos(radians(latitude)) * cos(radians(longitude))",
    "y": "1 + cos(radians(latitude)) * sin(radians(longitude))",
    "z": "1 + sin(radians(latitude))",
}
_POSITION = ("longitude", "latitude")
_CUBE = ("level", *(f"cube_{axis}" for axis in _AXES))
# Pad the search radius by 6 mm so that all ties are found.
_MARGIN = 1e-9
_DIAMETER = 2


def compute_hot_spots(
    df: DataFrame, counties: DataFrame, num_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return the ``rate`` and neighbourhood ``radius_km``, ``local_rate`` and ``z_score`` per cause and county.

    The score is the Getis-Ord statistic, which compares the local mean with that of a random sample of equal size.
    """
    rates = (
        df.filter(all_not_null(COUNTY_CAUSE_KEYS))
        .groupBy(*COUNTY_CAUSE_KEYS)
        .agg(avg("data_value").alias("rate"))
    )
    geocoded = checkpoint(
        rates.join(
            counties.filter(VALID_COORDINATES_FILTER).select("locationid", *_POSITION),
            "locationid",
        )
    )
    moments = (
        count("*").alias("n"),
        avg("rate").alias("mean"),
        stddev_pop("rate").alias("sd"),
    )
    cause_stats = checkpoint(geocoded.groupBy("topic").agg(*moments))
    sample_size = num_neighbours + 1
    std_error = f"sd * sqrt((n - {sample_size}) / ({sample_size} * (n - 1)))"
    return lookup(
        with_nearest_neighbours(geocoded, ["topic"], num_neighbours),
        cause_stats,
        ["topic"],
    ).selectExpr(
        "topic",
        "locationid",
        "rate",
        "coalesce(array_max(nearest.km), 0D) AS radius_km",
        "aggregate(nearest.rate, rate, (total, other) -> total + other) / (size(nearest) + 1) AS local_rate",
        f"IF(n > {sample_size} AND sd >= {ZERO_TOLERANCE}, (local_rate - mean) / ({std_error}), NULL) AS z_score",
    )


def with_nearest_neighbours(
    counties: DataFrame, group: Sequence[str], num_neighbours: int
) -> DataFrame:
    """Add ``nearest``: the ``km``, ``locationid`` and ``rate`` of the closest other counties in the same ``group``.

    ``counties`` should be materialized. When enough counties share coordinates to fill a neighbourhood,
    they share one search, and only the first few are candidates, since ties are broken by the smaller id.
    """
    position_keys = [*group, *_POSITION]
    k = num_neighbours + 1
    position_window = Window.partitionBy(*position_keys)
    points = (
        counties.filter(all_not_null(position_keys))
        .withColumn("number", row_number().over(position_window.orderBy("locationid")))
        .filter(col("number") <= k)
        .withColumn("crowded", F.max("number").over(position_window) == k)
    )
    points = checkpoint(points)
    searches = checkpoint(_build_knn_searches(points, group, k))

    results = _with_top_k_neighbours(
        searches.filter("NOT crowded"), points, group, k
    ).select(*counties.columns, "nearest")
    colocated_searches = searches.filter("crowded AND number = 1")
    if not colocated_searches.isEmpty():
        colocated_results = _with_top_k_neighbours(
            colocated_searches, points, group, k
        ).select(*position_keys, "nearest")
        results = results.unionByName(
            salted_join(counties, colocated_results, position_keys)
        )
    excluding_self = expr(
        f"slice(filter(nearest, other -> other.locationid != locationid), 1, {num_neighbours})"
    )
    return results.select(
        *position_keys,
        *counties.drop(*position_keys).columns,
        excluding_self.alias("nearest"),
    )


def _estimate_partition_count(searches: DataFrame) -> int:
    return searches.count() // SEARCHES_PER_TASK + 1


def _voxel_index(coordinate: str, level: int | str = "level") -> Column:
    return expr(f"floor(({coordinate}) / 4 * shiftleft(1L, {level}))")


def _with_voxel(points: DataFrame) -> DataFrame:
    """Add the voxel indices of each point at its ``level``."""
    return points.withColumns(
        {f"cube_{axis}": _voxel_index(coord) for axis, coord in _AXES.items()}
    )


def _explode_voxel_levels(points: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Return one row per point and level, with the point's voxel at that level."""
    return _with_voxel(
        points.withColumn("level", explode(lit(list(levels)).cast("array<int>")))
    )


def _build_knn_searches(points: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    """Add each point's search radius (``reach``) and the ``level`` and indices of its home voxel.

    Any ``k`` points of the group give a valid upper bound on the radius, so partition boundaries don't affect results.
    """
    # Z-order key: one digit per level encodes the octant, so points in the same voxel sort together.
    x, y, z = (
        F.bin(_voxel_index(coord, FINEST_LEVEL)).cast(f"decimal({FINEST_LEVEL})")
        for coord in _AXES.values()
    )
    z_order = 4 * x + 2 * y + z
    partitioned = points.repartitionByRange(
        _estimate_partition_count(points), *group, z_order
    ).withColumn("section", spark_partition_id())
    adjacent_window = (
        Window.partitionBy(*group, "section").orderBy(z_order).rowsBetween(-k, k)
    )
    chords = f"sort_array(transform(beside, other -> 2 * {_half_chord_sql('other.')}))"
    # The finest level whose voxels are at least twice as wide as the search radius.
    level_sql = f"greatest(least(floor(log2(2 / reach)), {FINEST_LEVEL}), 0)"
    return _with_voxel(
        partitioned.withColumn(
            "beside", collect_list(struct(*_POSITION)).over(adjacent_window)
        )
        .withColumn(
            "reach",
            expr(f"coalesce(try_element_at({chords}, {k}), {_DIAMETER}) + {_MARGIN}"),
        )
        .withColumn(
            "level", expr(f"CAST({level_sql} DIV {LEVEL_STEP} * {LEVEL_STEP} AS INT)")
        )
        .drop("section", "beside")
    )


def _find_candidate_neighbours(
    searches: DataFrame, points: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Return each home voxel's ``search_count`` and the ``other_`` points in the bounding box of its search radii."""
    levels = searches.agg(collect_set("level")).first()[0]
    lower_bounds = [
        expr(f"min({coord} - reach) AS low_{axis}") for axis, coord in _AXES.items()
    ]
    upper_bounds = [
        expr(f"max({coord} + reach) AS high_{axis}") for axis, coord in _AXES.items()
    ]
    home_voxels = searches.groupBy(*group, *_CUBE).agg(
        count("*").alias("search_count"), *lower_bounds, *upper_bounds
    )
    bounding_boxes = home_voxels.withColumn("home", struct(*_CUBE))
    for axis in _AXES:
        index_range = sequence(
            _voxel_index(f"low_{axis}"), _voxel_index(f"high_{axis}")
        )
        bounding_boxes = bounding_boxes.withColumn(f"cube_{axis}", explode(index_range))
    candidate_cols = [
        f"{name} AS other_{name}" for name in ("locationid", "rate", *_POSITION)
    ]
    return (
        salted_join(
            _explode_voxel_levels(points, levels), bounding_boxes, [*_CUBE, *group]
        )
        .filter(
            " AND ".join(
                f"{coord} BETWEEN low_{axis} AND high_{axis}"
                for axis, coord in _AXES.items()
            )
        )
        .selectExpr(*group, "home.*", "search_count", *candidate_cols)
    )


def _with_top_k_neighbours(
    searches: DataFrame, points: DataFrame, group: Sequence[str], k: int
) -> DataFrame:
    """Add the ``k`` ``nearest`` points to each search, possibly including the query point itself.

    A home voxel's pairs are ranked in the task that joins them. Only skewed voxels, such as those next
    to a dense cluster, are salted across tasks and need an extra shuffle to merge their top pairs.
    """
    voxel_keys = [*_CUBE, *group]
    num_partitions = _estimate_partition_count(searches)

    def rank_within_partitions(candidates: DataFrame) -> DataFrame:
        pairs = candidates.repartition(num_partitions, *voxel_keys).join(
            searches.repartition(num_partitions, *voxel_keys).hint("merge"), voxel_keys
        )
        return _rank_candidate_pairs(pairs, voxel_keys, k)

    candidates = checkpoint(_find_candidate_neighbours(searches, points, group))
    pair_counts = candidates.groupBy(*voxel_keys).agg(
        F.sum("search_count").alias("pair_count")
    )
    skewed_voxels = checkpoint(pair_counts.filter(col("pair_count") > MOST_PAIRS))
    if skewed_voxels.isEmpty():
        return rank_within_partitions(candidates)
    flagged = lookup(candidates, skewed_voxels, voxel_keys, "left")
    salted_pairs = salted_join(
        flagged.filter("pair_count IS NOT NULL"), searches, voxel_keys
    )
    return rank_within_partitions(flagged.filter("pair_count IS NULL")).unionByName(
        _rank_candidate_pairs(salted_pairs, voxel_keys, k)
    )


def _rank_candidate_pairs(
    pairs: DataFrame, voxel_keys: Sequence[str], k: int
) -> DataFrame:
    """Return one row per search, with its ``k`` closest candidates in ``nearest``."""
    search_window = Window.partitionBy("locationid", *_POSITION, "number", *voxel_keys)
    neighbour = expr(
        "struct(compared, other_locationid AS locationid, km, other_rate AS rate)"
    )
    return (
        # A chord spans at most 90 degrees per unit length, so the latitude check skips the haversine for many pairs.
        pairs.filter(
            f"abs(other_latitude - latitude) <= 90 * reach AND 2 * {_half_chord_sql('other_')} <= reach"
        )
        .withColumn("km", _great_circle_km())
        .withColumn("compared", F.round("km", COMPARED_DECIMALS))
        .withColumn(
            "rank",
            row_number().over(
                search_window.orderBy(
                    "compared", "other_locationid", "km", "other_rate"
                )
            ),
        )
        .filter(col("rank") <= k)
        .withColumn("nearest", collect_list(neighbour).over(search_window))
        .filter("rank = 1")
        .withColumn("nearest", sort_array("nearest"))
    )


def _half_chord_sql(other: str) -> str:
    """Return haversine SQL for half the chord length between a row's coordinates and those prefixed with ``other``."""
    lat_term, lon_term = (
        f"pow(sin(radians({other}{name} - {name}) / 2), 2)"
        for name in ("latitude", "longitude")
    )
    return f"sqrt({lat_term} + cos(radians({other}latitude)) * cos(radians(latitude)) * {lon_term})"


def _great_circle_km() -> Column:
    """Return the great-circle distance in km between a row's coordinates and its ``other_`` coordinates."""
    return expr(f"2 * {EARTH_RADIUS_KM} * asin(least({_half_chord_sql('other_')}, 1))")
