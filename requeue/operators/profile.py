"""Input profile: how dirty each column is before a run.

Per column: NULLs, empty strings (text columns only), exact distinct non-NULL
values; per table: rows and fully repeated rows.  Each table is read once, in
one aggregation pass: Spark expands the distinct counts and combines them on
the map side, so hot values cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: rows, nulls, empties, distinct_values, repeated_rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(c == F.lit("")).alias(f"_e{i}"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(f"_e{i}"))
        aggs.append(F.count_distinct(c).alias(f"_d{i}"))
    aggs.append(F.count_distinct(F.struct(*df.columns)).alias("_distinct_rows"))
    wide = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.col(f"_n{i}").cast("bigint").alias("nulls"),
                    F.col(f"_e{i}").cast("bigint").alias("empties"),
                    F.col(f"_d{i}").cast("bigint").alias("distinct_values"),
                )
                for i, field in enumerate(df.schema.fields)
            ]
        )
    ).alias("c")
    return wide.select(F.col("_rows").cast("bigint").alias("rows"), "_distinct_rows", per_column).select(
        F.lit(table_name).alias("table_name"),
        F.col("c.column_name").alias("column_name"),
        "rows",
        F.col("c.nulls").alias("nulls"),
        F.col("c.empties").alias("empties"),
        F.col("c.distinct_values").alias("distinct_values"),
        (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def input_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several raw tables, keyed by table name."""
    parts = [profile_table(df, name) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
