from pyspark.sql.functions import spark_partition_id

from tallylake.operators.distinct import _repartition_by_value, count_distinct_values


def test_distinct_counts_are_exact_after_repartitioning(spark, tiny_blocks):
    expected_counts = {
        "id": 120,
        "value": 3,
        "`odd.name`": 40,
        f"{2**62} + id": 120,
        "if(id < 60, NULL, id)": 60,
        "if(id < 60, -1, id)": 61,
        "CASE WHEN id < 20 THEN 0D WHEN id < 40 THEN -0D WHEN id < 60 THEN DOUBLE('NaN') ELSE id / 7 END": 62,
        "element_at(array('a', 'A', 'a ', ''), INT(id % 4) + 1) || repeat('x', INT(id DIV 12))": 40,
        "BINARY(STRING(id % 50))": 50,
        "TIMESTAMP_NTZ '2025-03-09 01:30:00' + make_dt_interval(0, 0, INT(greatest(id, 40)))": 80,
        "STRING(NULL)": 0,
    }
    df = spark.range(0, 120, 1, 2).selectExpr(
        "id", "id % 3 AS value", "id % 40 AS `odd.name`"
    )
    assert count_distinct_values(df, list(expected_counts)) == expected_counts
    assert count_distinct_values(df.limit(0), list(expected_counts)) == dict.fromkeys(
        expected_counts, 0
    )
    assert count_distinct_values(df, []) == {}


def test_hot_value_does_not_cause_partition_skew(spark, tiny_blocks):
    df = spark.range(0, 1200, 1, 2).selectExpr("if(id < 1000, -1, id) AS value")
    partition_sizes = [
        size
        for _, size in _repartition_by_value(df, 2)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 201 and max(partition_sizes) <= 12
