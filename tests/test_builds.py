import json

import pytest

from tallylake.builds.lineage import trace_lineage
from tallylake.sources.tables import read_table
from tests.support import assert_same_rows, expected, make_df


def test_slicing_a_manifest_does_not_change_its_lineage(spark, awkward_dir):
    lineage_df = trace_lineage(
        read_table(spark, awkward_dir, "stored_files"), models_per_slice=3
    )
    assert_same_rows(lineage_df, expected("model_lineage", awkward_dir))
    assert not lineage_df.where("in_cycle").isEmpty()


def test_lineage_of_long_chain_ending_in_cyclic_dependencies(spark):
    def make_model(index):
        parents = [index - 1, index + 1] if index >= 3000 else [index - 1]
        return {
            "resource_type": "model",
            "depends_on": {"nodes": list(map(str, parents))},
        }

    manifest = json.dumps(
        {"nodes": {str(index): make_model(index) for index in range(5000)}}
    )
    lineage_df = trace_lineage(
        make_df(
            spark,
            "stored_files",
            [{"path": "builds/b/manifest.json", "content": manifest}],
        )
    )
    assert {int(row.node_id): row[2:] for row in lineage_df.collect()} == {
        index: (
            (index, 4999 - index, False, index)
            if index < 3000
            else (4999, 1999, True, None)
        )
        for index in range(5000)
    }


def test_manifest_exceeding_parser_limit_raises(spark):
    content_expr = """'{"nodes": {}, "note": "' || repeat('x', 21000000 + INT(id)) || '"}' AS content"""
    with pytest.raises(Exception, match="builds/b/manifest.json holds a JSON value"):
        trace_lineage(
            spark.range(1).selectExpr("'builds/b/manifest.json' AS path", content_expr)
        ).collect()
