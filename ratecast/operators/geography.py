"""Spatial aggregation of rates on a longitude-latitude grid."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from ratecast.functions.columns import all_not_null, weighted_mean
from ratecast.operators.averages import compute_group_means
from ratecast.settings import COUNTY_CAUSE_KEYS, ZERO_TOLERANCE

VALID_COORDINATES_FILTER = "abs(longitude) <= 180 AND abs(latitude) <= 90"
NEIGHBOUR_OFFSETS = tuple((dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1))


def aggregate_by_grid_cell(df: DataFrame) -> DataFrame:
    """Aggregate counts and rates per one-degree grid cell. Rows without valid coordinates go to the null cell.

    The coordinates (0, 0) are a placeholder and are treated as missing.
    """
    has_location = (
        f"{VALID_COORDINATES_FILTER} AND NOT (longitude = 0 AND latitude = 0)"
    )
    by_county = df.groupBy(
        expr(f"IF({has_location}, CAST(floor(longitude) AS INT), NULL) AS cell_lon"),
        expr(f"IF({has_location}, CAST(floor(latitude) AS INT), NULL) AS cell_lat"),
        "locationid",
    ).agg(
        count("*").alias("rows"),
        avg("data_value").alias("rate"),
        F.min("data_value").alias("least"),
        F.max("data_value").alias("greatest"),
    )
    return by_county.groupBy("cell_lon", "cell_lat").agg(
        F.sum("rows").alias("row_count"),
        count("locationid").alias("county_count"),
        weighted_mean("rate", "rows").alias("mean_rate"),
        F.min("least").alias("min_rate"),
        F.max("greatest").alias("max_rate"),
    )


def assign_county_grid_cells(counties: DataFrame, cells_per_degree: int) -> DataFrame:
    """Assign a grid cell (``cell_x``, ``cell_y``) to each county with valid coordinates."""
    return counties.where(VALID_COORDINATES_FILTER).selectExpr(
        "locationid",
        f"CAST(floor({cells_per_degree} * longitude) AS INT) AS cell_x",
        f"CAST(floor({cells_per_degree} * latitude) AS INT) AS cell_y",
    )


def find_high_rate_cells(df: DataFrame, counties: DataFrame) -> DataFrame:
    """Return, per cause, the half-degree cells whose ``mean_rate`` exceeds the weighted mean across all cells."""
    cells = (
        compute_group_means(
            df.where(all_not_null(COUNTY_CAUSE_KEYS)), COUNTY_CAUSE_KEYS
        )
        .join(assign_county_grid_cells(counties, cells_per_degree=2), "locationid")
        .groupBy("topic", "cell_x", "cell_y")
        .agg(
            weighted_mean("avg_rate", "row_count").alias("mean_rate"),
            F.sum("row_count").alias("rows"),
        )
    )
    cause_window = Window.partitionBy("topic")
    overall_mean = F.sum(col("mean_rate") * col("rows")).over(cause_window) / F.sum(
        "rows"
    ).over(cause_window)
    return (
        cells.withColumn("overall", overall_mean)
        .where(col("mean_rate") > col("overall") + ZERO_TOLERANCE)
        .drop("rows", "overall")
    )


def find_contiguous_areas(cells: DataFrame) -> DataFrame:
    """Group each cause's cells into connected components (by edge or corner), labelled by their minimum cell.

    The half-degree grid has at most 721 x 361 cells regardless of input size. A single task can flood-fill
    one cause's grid in seconds, whereas iterative joins would need a pass per doubling of the path length.
    """
    schema = "topic string, cell_x int, cell_y int, mean_rate double, area_x int, area_y int, area_cells bigint"
    return cells.groupBy("topic").applyInPandas(_label_connected_components, schema)


def _label_connected_components(cells: pd.DataFrame) -> pd.DataFrame:
    positions = list(zip(cells["cell_x"].tolist(), cells["cell_y"].tolist()))
    unvisited = set(positions)
    labels = {}
    for root in sorted(positions):
        if root not in unvisited:
            continue
        unvisited.remove(root)
        component = [root]
        for x, y in component:
            neighbours = unvisited.intersection(
                (x + dx, y + dy) for dx, dy in NEIGHBOUR_OFFSETS
            )
            unvisited -= neighbours
            component.extend(neighbours)
        labels.update(dict.fromkeys(component, (*root, len(component))))
    areas = pd.DataFrame(
        [labels[position] for position in positions],
        cells.index,
        ["area_x", "area_y", "area_cells"],
    )
    return cells.join(areas)
