"""Convert relational tables to triples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.functions.columns import ColumnOrName, as_column
from triplescape.functions.lines import is_serializable_triple
from triplescape.operators.triples import TRIPLE_COLUMNS
from triplescape.runtime.skew import skew_lookup_join


def rows_to_triples(
    df: DataFrame, subject: ColumnOrName, predicate: str, value: ColumnOrName
) -> DataFrame:
    """Return one triple per row whose subject and value are non-empty and can be written to a triple file."""
    triples = df.select(
        as_column(subject).alias("s"),
        F.lit(predicate).alias("p"),
        as_column(value).alias("o"),
    )
    return triples.filter((F.col("s") != "") & is_serializable_triple(*TRIPLE_COLUMNS))


def join_foreign_key(
    df: DataFrame, foreign_key: str, lookup_df: DataFrame, primary_key: str, column: str
) -> DataFrame:
    """Add `column` from `lookup_df` by joining `foreign_key` to its `primary_key`."""
    return skew_lookup_join(
        df, lookup_df.select(F.col(primary_key).alias(foreign_key), column), foreign_key
    )


def build_trade_triples(
    customer: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
    region: DataFrame,
    lineitem: DataFrame,
) -> DataFrame:
    """Build triples for locations, market segments and supplied parts from TPC-H-style sales tables."""
    customer_nations = join_foreign_key(
        customer, "c_nationkey", nation, "n_nationkey", "n_name"
    )
    supplier_nations = join_foreign_key(
        supplier, "s_nationkey", nation, "n_nationkey", "n_name"
    )
    nation_regions = join_foreign_key(
        nation, "n_regionkey", region, "r_regionkey", "r_name"
    )
    lineitem_suppliers = join_foreign_key(
        lineitem, "l_suppkey", supplier, "s_suppkey", "s_name"
    )
    part_name = F.concat(F.lit("Part#"), F.col("l_partkey").cast("string"))
    triple_dfs = [
        rows_to_triples(customer_nations, "c_name", "lives_in", "n_name"),
        rows_to_triples(customer, "c_name", "segment", "c_mktsegment"),
        rows_to_triples(supplier_nations, "s_name", "based_in", "n_name"),
        rows_to_triples(nation_regions, "n_name", "part_of", "r_name"),
        rows_to_triples(lineitem_suppliers, "s_name", "supplies", part_name),
    ]
    return reduce(DataFrame.union, triple_dfs)
