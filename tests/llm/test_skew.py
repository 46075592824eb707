from pyspark.sql.functions import col, count, lit, spark_partition_id

from shelfcast.llm.skew import filter_by_ids, skew_aware_join, with_group_aggregates
from tests.planning import get_physical_plan, spark_settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "60",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_skewed_df(spark):
    """Create a DataFrame where key -1 has a third of the rows and every other key has two."""
    return spark.range(0, 60_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 3) AS key"
    )


def assert_balanced_and_complete(joined_df):
    pdf = joined_df.select("count", spark_partition_id().alias("task")).toPandas()
    assert pdf["count"].value_counts().to_dict() == {2: 40_000, 20_000: 20_000}
    assert pdf.task.value_counts().max() < 4_000


def test_group_aggregates_keep_partitions_balanced(spark):
    with spark_settings(spark, SHUFFLE_JOIN_CONF):
        aggregates = {"count": count("*")}
        assert_balanced_and_complete(
            with_group_aggregates(create_skewed_df(spark), ["key"], aggregates, "id")
        )


def test_hot_key_join_keeps_partitions_balanced(spark):
    df = create_skewed_df(spark)
    with spark_settings(spark, SHUFFLE_JOIN_CONF):
        assert_balanced_and_complete(
            skew_aware_join(df, df.groupBy("key").count(), "key")
        )


def test_filter_by_over_a_million_dense_ids_uses_broadcast_join(spark):
    edge_ids_df = spark.sql(
        f"VALUES ({-(2**63)}), ({2**63 - 1}), ({2**63 - 2}), (NULL)"
    )
    docs_df = spark.range(-900_000, 900_000).union(edge_ids_df).toDF("doc_id")
    docs_df = docs_df.withColumns({"block": lit("mine"), "mask": lit("mine")})
    is_listed = col("doc_id") % 3 != 0
    ids_df = docs_df.where(is_listed | col("doc_id").isNull())
    expected = {"left_semi": {True: 1_200_002}, "left_anti": {False: 600_001, None: 1}}
    with spark_settings(spark, SHUFFLE_JOIN_CONF):
        for how, counts in expected.items():
            filtered_df = filter_by_ids(docs_df, ids_df, how)
            assert (
                "BroadcastHashJoin" in get_physical_plan(filtered_df)
                and filtered_df.columns == docs_df.columns
            )
            assert dict(filtered_df.groupBy(is_listed).count().collect()) == counts
