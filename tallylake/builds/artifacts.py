"""Parse the manifest, catalog and run results that each build stores under ``builds/<build_id>/``.

Invalid JSON files and fields of the wrong type are treated as missing; a file too large to validate raises an error.
Each aggregation group comes from one file, which was a single input row, so every group fits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.functions.json_values import (
    array_at,
    integer_at,
    number_at,
    object_at,
    parse_or_raise,
    string_at,
    strings_at,
)
from tallylake.functions.numbers import percent
from tallylake.functions.sql import (
    lookup_by_substring,
    literal,
    named_columns,
    evaluate_once,
)
from tallylake.functions.text import matches
from tallylake.quality.checks import CATEGORIES, OTHER_CATEGORY

# Regex that model names in each layer should match.
NAMING_RULES = {
    "Staging": "stg_[a-z_]+",
    "Intermediate": "int_[a-z_]+",
    "Marts": "(?:dim|fct|mart)_[a-z_]+",
}
UNKNOWN_LAYER = "Unknown"


def parse_build_artifacts(files_df: DataFrame, name: str) -> DataFrame:
    """Return the ``build_id`` and parsed ``document`` for each build's ``<name>.json`` file."""
    is_artifact = f"startswith(path, 'builds/') AND {matches('path', f'builds/[^/]+/{name}[.]json')}"
    return files_df.where(is_artifact).select(
        *named_columns(
            build_id="split_part(path, '/', 2)",
            document=evaluate_once(parse_or_raise("content", "path")),
        )
    )


def _explode_nodes(files_df: DataFrame, name: str) -> DataFrame:
    nodes_expr = object_at("document", ".nodes")
    return parse_build_artifacts(files_df, name).selectExpr(
        "build_id", f"explode({nodes_expr}) AS (node_id, node)"
    )


def _upstream_model_ids(node: str) -> str:
    return f"filter({strings_at(node, '.depends_on.nodes')}, id -> startswith(id, 'model.'))"


def follows_naming_rule(name: str, layer: str) -> str:
    when_clauses = " ".join(
        f"WHEN {literal(layer_name)} THEN {matches(name, pattern)}"
        for layer_name, pattern in NAMING_RULES.items()
    )
    return f"coalesce(CASE {layer} {when_clauses} ELSE true END, false)"


def catalog_models(files_df: DataFrame) -> DataFrame:
    """Return each build's models with layer, materialization, row count, dependencies, tests and naming compliance."""
    layers = {layer.lower(): layer for layer in NAMING_RULES}
    model_expr = f"""
        named_struct(
            'model_name', {string_at("node", ".name")},
            'layer', {lookup_by_substring(string_at("node", ".original_file_path"), layers, UNKNOWN_LAYER)},
            'materialization', coalesce({string_at("node", ".config.materialized")}, 'view'),
            'dependencies', sort_array({_upstream_model_ids("node")}))"""
    # Key models by their own node ID and tests by the nodes they depend on, so a single groupBy combines them.
    models_and_tests_df = (
        _explode_nodes(files_df, "manifest")
        .select(
            "*", *named_columns(kind=evaluate_once(string_at("node", ".resource_type")))
        )
        .where("kind IN ('model', 'test')")
        .select(
            "build_id",
            *named_columns(
                model=f"if(kind = 'model', {model_expr}, NULL)",
                test=f"if(kind = 'test', coalesce({string_at('node', '.test_metadata.name')}, 'test'), NULL)",
                subjects=f"if(kind = 'model', array(node_id), {strings_at('node', '.depends_on.nodes')})",
            ),
        )
        .select(
            "build_id",
            "model",
            "test",
            *named_columns(node_id="explode_outer(subjects)"),
        )
    )
    models_df = (
        models_and_tests_df.groupBy("build_id", "node_id")
        .agg(
            *named_columns(
                model="any_value(model, true)", tests="sort_array(collect_list(test))"
            )
        )
        .where("model IS NOT NULL")
    )
    row_counts_df = _explode_nodes(files_df, "catalog").select(
        "build_id",
        "node_id",
        *named_columns(row_count=integer_at("node", ".stats.row_count.value")),
    )
    return models_df.join(row_counts_df, ["build_id", "node_id"], "left").selectExpr(
        "build_id",
        "node_id",
        "model.model_name",
        "model.layer",
        "model.materialization",
        "coalesce(row_count, 0) AS row_count",
        "model.dependencies",
        "tests",
        f"{follows_naming_rule('model.model_name', 'model.layer')} AS name_ok",
    )


def models_by_layer(models_df: DataFrame) -> DataFrame:
    """Summarize a model catalog by build and layer: models, row counts, tests and naming violations."""
    return models_df.groupBy("build_id", "layer").agg(
        *named_columns(
            models="count(*)",
            row_count="sum(row_count)",
            tests="sum(size(tests))",
            untested_models="count_if(size(tests) = 0)",
            misnamed_models="count_if(NOT name_ok)",
            model_names="sort_array(collect_list(model_name))",
        )
    )


def summarize_test_results(files_df: DataFrame) -> DataFrame:
    """Count each build's test results by model, category and outcome."""
    test_name_expr = f"substring_index({string_at('result', '.unique_id')}, '.', -1)"
    tests_df = (
        parse_build_artifacts(files_df, "run_results")
        .select(
            "build_id",
            *named_columns(result=f"explode({array_at('document', '.results')})"),
        )
        .where(f"{string_at('result', '.resource_type')} = 'test'")
        .select(
            "build_id",
            *named_columns(
                node_id=f"explode({_upstream_model_ids('result')})",
                test_name=test_name_expr,
                status=string_at("result", ".status"),
                seconds=number_at("result", ".execution_time"),
            ),
        )
    )
    category_expr = lookup_by_substring("test_name", CATEGORIES, OTHER_CATEGORY)
    return tests_df.groupBy(
        "build_id", "node_id", *named_columns(category=category_expr)
    ).agg(
        *named_columns(
            passed="count_if(status = 'success')",
            failed="count_if(status = 'error')",
            skipped="count(*) - passed - failed",
            pass_pct=percent("passed", "count(*)"),
            execution_seconds="coalesce(sum(seconds), 0)",
        )
    )
