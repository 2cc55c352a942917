"""Tests for shared corpus helpers: connected components, checkpoints and skewed group aggregates."""

import itertools
import random
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from featurefuse.llm.components import connected_components
from featurefuse.llm.tables import (
    sanitized_text,
    with_group_aggregates,
    checkpoint_tables,
)
from featurefuse.runtime.session import temporary_settings
from tests.comparison import assert_rows_equal
from tests.llm.samples import reference_connected_components


def test_connected_components_converge_quickly_on_path_and_star_graphs(spark, table):
    rng = random.Random(0)
    edges = list(itertools.pairwise(rng.sample(range(-50, 150), 200)))
    edges += [(999, leaf) for leaf in range(200, 500)] + [
        (600, 600),
        (601, 602),
        (602, 601),
    ]
    roots = reference_connected_components(range(-50, 1000), edges)
    with checkpoint_tables(spark) as checkpoint:
        iterations = []
        components_df = connected_components(
            table("a long, b long", edges),
            lambda df: iterations.append(df) or checkpoint(df),
        )
        assert_rows_equal(
            components_df,
            [(node, root) for node, root in roots.items() if node != root],
        )
    assert len(iterations) < 10


def test_checkpoint_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with checkpoint_tables(spark) as checkpoint:
        file_path = Path(urlsplit(checkpoint(spark.range(3)).inputFiles()[0]).path)
        assert (
            file_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file_path.exists()
        )
    assert not file_path.exists()


def test_group_aggregates_use_skew_join_for_hot_key(spark, no_broadcast):
    skewed_df = spark.range(60_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 > 0, 0, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "16",
    }
    with temporary_settings(spark, skew_join_conf):
        result_df = with_group_aggregates(
            skewed_df, "key", F.count("*").alias("n")
        ).agg(F.max("n"), F.max("id"))
        assert result_df.collect() == [(40_001, 59_999)]
        assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_invalid_utf8_bytes_become_replacement_characters(table):
    # The input is intentionally invalid UTF-8.
    assert_rows_equal(
        table("text binary", [(b"a\xffb",)]).select(sanitized_text()), [("a\ufffdb",)]
    )
