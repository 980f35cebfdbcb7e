"""Tests for which tables are broadcast through the driver."""

from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.session import fits_broadcast, overridden
from triplescape.runtime.skew import skew_lookup_join


def test_large_table_with_underestimated_size_is_not_broadcast(spark):
    lookup_df = materialize_to_parquet(
        spark.range(100_000).selectExpr("id", *(f"1d AS same_{n}" for n in range(20)))
    ).select("id")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": 100_000}):
        assert fits_broadcast(lookup_df)
        joined_df = skew_lookup_join(spark.range(200_000), lookup_df, "id")
        assert (
            "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
        )
        assert joined_df.count() == 100_000
