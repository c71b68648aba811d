import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from phrasewatch.llm import voronoi
from phrasewatch.llm.knn_join import TileSize, top_k_inner_products
from phrasewatch.llm.queries import nearest_embeddings
from phrasewatch.llm.queries_sql import NEAREST_EMBEDDINGS_SQL
from tests.llm.support import with_conflicting_columns
from tests.support import InputTables, assert_tables_equal, rows


def make_vectors_df(spark, vector_rows):
    return with_conflicting_columns(
        spark.createDataFrame(vector_rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_knn(queries, data, k):
    neighbours = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(neighbours)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    centroids = np.vstack([np.eye(6), -np.eye(6)]) * 1000
    return np.rint(
        centroids[rng.integers(12, size=count)] + rng.normal(0, 15, (count, 6))
    ).astype(int)


def assert_matches_sql(spark, folder) -> None:
    assert_tables_equal(
        nearest_embeddings(spark, str(folder)).toArrow(),
        InputTables(folder).query(NEAREST_EMBEDDINGS_SQL),
    )


def test_matches_sql_on_sample_data(spark, sample_tables):
    assert_matches_sql(spark, sample_tables.folder)


def test_excludes_vectors_with_null_or_non_finite_elements(spark, tmp_path):
    embeddings = [
        [0.5, -0.0001],
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [0.0, 0.0],
        [-0.3, 0.7],
    ]
    table = pa.table(
        {
            "vec_id": range(0, 700, 100),
            "embedding": pa.array(embeddings, pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")

    assert_matches_sql(spark, tmp_path)


@pytest.mark.parametrize("shape", ["clusters", "uneven lengths", "ties"])
def test_matches_brute_force_with_small_tiles(spark, shape):
    rng = np.random.default_rng(5)
    points = {
        "clusters": make_clustered_vectors(1500),
        "uneven lengths": np.rint(
            rng.normal(size=(900, 3)) * rng.lognormal(3, 2, (900, 1))
        ).astype(int),
        "ties": np.vstack([rng.integers(-1, 2, (600, 3)), np.ones((300, 3), int)]),
    }[shape]
    data = list(zip(rng.permutation(len(points)).tolist(), points.tolist()))

    result_df = top_k_inner_products(
        make_vectors_df(spark, data[::5]),
        make_vectors_df(spark, data),
        7,
        tile=TileSize(25, 100),
    )

    assert rows(result_df) == brute_force_knn(data[::5], data, 7)


def test_handles_duplicate_rows_short_vectors_and_scores_beyond_double_precision(spark):
    large_value = 2_000_000_001
    data = [
        (1, [large_value, 1]),
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (3, [large_value, 3]),
        (4, [5]),
        (5, []),
        (1, [0, 0, 9]),
    ]
    invalid_rows = [(None, [1, 1]), (8, None), (9, [2**40, 0])]

    result_df = top_k_inner_products(
        make_vectors_df(spark, data + invalid_rows),
        make_vectors_df(spark, data + invalid_rows),
        5,
    )

    assert rows(result_df) == brute_force_knn(data, data, 5)


def test_empty_input_or_single_row_self_join_returns_no_rows(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])

    assert all(
        top_k_inner_products(*inputs, 3).isEmpty()
        for inputs in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    )


def test_query_groups_prune_most_of_clustered_data():
    points = make_clustered_vectors(4000)
    transform = voronoi.SphereTransform(np.linalg.norm(points, axis=1).max())

    def partition_into_cells(lifted_points: np.ndarray):
        pivots = voronoi.choose_pivots(lifted_points[:500], 60)
        cells, distances = voronoi.nearest_pivots(lifted_points, pivots)
        radii = np.array(
            [distances[cells == cell].max(initial=0) for cell in range(len(pivots))]
        )
        return (
            voronoi.CellStats(pivots, np.bincount(cells, minlength=len(pivots)), radii),
            cells,
            distances,
        )

    query_stats, _, _ = partition_into_cells(transform.lift_queries(points[:600]))
    data_stats, cells, distances = partition_into_cells(transform.lift_data(points))
    groups = voronoi.group_queries(
        query_stats,
        data_stats,
        voronoi.ReferencePoints(cells, distances),
        k=10,
        size=50,
    )

    assert (
        np.mean([np.mean(distances >= group.needed_from[cells]) for group in groups])
        < 0.25
    )
