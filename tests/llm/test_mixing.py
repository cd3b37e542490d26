import random
import re
from collections import defaultdict

import pytest

from erario.llm.mixing import MixConfig, allocate_copies, mix_sources
from erario.llm.queries import MIX_CONFIG, source_mix
from erario.operators.ordered import MIN_SLICE_ROWS_CONF_KEY
from tests.llm.corpus import documents, edge_case_rows
from tests.support.compare import sort_rows, collect_sorted
from tests.support.plans import physical_plan
from tests.support.tables import read_rows


def expected_targets(sizes):
    """Compute per-source targets for `MIX_CONFIG`, redistributing the excess until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while True:
        size_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if weights[source] * size_per_weight > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_near_targets(allocations):
    rows_by_source = defaultdict(list)
    for row in allocations:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        copy_counts = {row.copies for row in rows if row.size}
        assert copy_counts <= {0, 1} or copy_counts <= {1, 2}


def test_sample_report_meets_targets_without_python_udfs(
    spark, sample_dir, written_plans
):
    mixed_df = source_mix(spark, sample_dir)
    assert_near_targets(mixed_df.collect())
    sizes = [
        (row["doc_id"], len(row["text"].encode().split()))
        for row in read_rows(sample_dir, "documents")
    ]
    assert collect_sorted(
        mixed_df.where("taken = size * copies"), "doc_id", "size"
    ) == sort_rows(sizes)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*written_plans, physical_plan(mixed_df)]),
    )


def test_mix_with_skew_and_unusual_source_names_is_independent_of_partitioning(
    spark, settings
):
    rng = random.Random(0)
    sources = ["b"] * 6 + ["a", "Z", "é", "😀", "￿", "", None]
    rows = [
        (doc_id, "w " * rng.randrange(40), None, rng.choice(sources))
        for doc_id in range(3000)
    ]
    docs = documents(spark, [*rows, (3000, None, None, "wordless")])
    allocations = allocate_copies(docs, MIX_CONFIG).collect()
    assert_near_targets(allocations)
    settings({MIN_SLICE_ROWS_CONF_KEY: "2", "spark.sql.shuffle.partitions": "3"})
    assert collect_sorted(
        allocate_copies(docs.repartition(7), MIX_CONFIG)
    ) == sort_rows(allocations)


def test_sampling_rate_is_proportional_to_importance(spark):
    docs = documents(
        spark,
        [(doc_id, "w " * (1 + 2 * (doc_id % 2)), None, "s") for doc_id in range(8000)],
    )
    allocations_df = allocate_copies(
        docs, MixConfig({"s": 1}, total=0.5, importance=lambda size: size)
    )
    assert dict(
        allocations_df.groupBy("size").avg("copies").collect()
    ) == pytest.approx({1: 0.2, 3: 0.6}, abs=0.025)


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    docs = documents(spark, edge_case_rows())
    mixed_df = mix_sources(
        docs, MixConfig({"a": 1, "b": 1, None: 1}, total=5, max_copies=2)
    )
    assert mixed_df.columns == docs.columns
    assert collect_sorted(mixed_df) == collect_sorted(
        documents(spark, edge_case_rows()[3:8] * 2)
    )
