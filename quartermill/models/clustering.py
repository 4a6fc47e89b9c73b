"""K-means clustering of series by shape."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
    zip_with,
)

from quartermill.models.shapes import shape_key
from quartermill.workspace import truncate_lineage

# K-means converges when no centre moves further than this; a 24-quarter shape has L2 norm 4.9.
CENTRE_TOLERANCE = 0.01
MAX_ITERATIONS = 100

Centres = dict[int, list[float]]


def cluster_shapes(
    shapes_df: DataFrame, n_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return each series' `cluster_no` and its `squared_distance` to the cluster centre.

    Empty clusters are reseeded, so there are fewer than `n_clusters` only if there are fewer
    distinct shapes. Shapes are deduplicated for training and weighted by their count.
    """
    shapes_df = truncate_lineage(shapes_df.withColumn("key", xxhash64(shape_key())))
    if shapes_df.isEmpty():
        return shapes_df.selectExpr(
            "series_id", "0 AS cluster_no", "0D AS squared_distance"
        )
    distinct_df = shapes_df.groupBy("key").agg(
        array_to_vector(F.min("shape")).alias("features"), count("*").alias("copies")
    )
    model = KMeans(
        weightCol="copies",
        predictionCol="cluster_no",
        k=n_clusters,
        seed=seed,
        tol=CENTRE_TOLERANCE,
        maxIter=MAX_ITERATIONS,
        # The block solver fails when there are fewer distinct rows than clusters.
        solver="row",
    ).fit(distinct_df)
    clustered_df = model.transform(
        shapes_df.withColumn("features", array_to_vector(col("shape")))
    )
    centres = _compute_centres(clustered_df)

    for empty_cluster in sorted(set(range(n_clusters)) - set(centres)):
        farthest = clustered_df.agg(
            F.max(struct(_squared_distance(centres), "key"))
        ).first()[0]
        if farthest[0] < 1e-12:
            break
        reassigned = when(col("key") == farthest["key"], empty_cluster).otherwise(
            col("cluster_no")
        )
        clustered_df = clustered_df.withColumn("cluster_no", reassigned)
        centres = _compute_centres(clustered_df)

    return clustered_df.select(
        "series_id", "cluster_no", _squared_distance(centres).alias("squared_distance")
    )


def _compute_centres(clustered_df: DataFrame) -> Centres:
    means_df = clustered_df.groupBy("cluster_no").agg(Summarizer.mean(col("features")))
    return {
        cluster_no: mean.toArray().tolist() for cluster_no, mean in means_df.collect()
    }


def _squared_distance(centres: Centres) -> Column:
    """Return the squared Euclidean distance from each row's shape to its cluster centre."""
    centre_map = map_from_arrays(lit(list(centres)), lit(list(centres.values())))
    diffs = zip_with(
        "shape", centre_map[col("cluster_no")], lambda value, centre: value - centre
    )
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)
