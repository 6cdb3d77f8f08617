"""Date partitioning of reviews and maintenance of layers and their catalog entries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from tarn.functions.names import column
from tarn.functions.reviews import review_date
from tarn.session import create_small_dataframe
from tarn.sources import files
from tarn.sources.catalog import Catalog
from tarn.sources.run_log import RunLog
from tarn.sources.sinks import write_by_date, write_table

LOAD_COLUMN = "load_no"


def backfill_date_partitions(
    reviews: DataFrame,
    target: str,
    start: date,
    end: date,
    date_col: Column | None = None,
) -> DataFrame:
    """Overwrite only the date partitions from ``start`` through ``end``, inclusive.

    The layer is partitioned by ``date_col``, which defaults to the review date.
    """
    date_col = review_date() if date_col is None else date_col
    return write_by_date(
        reviews.filter(date_col.between(start, end)),
        target,
        date_col,
        keep_other_days=True,
    )


def write_load(df: DataFrame, dataset: str, load_no: int) -> None:
    """Write a load to its own partition directory with its own schema, skipping empty loads."""
    if not df.isEmpty():
        write_table(df, f"{dataset}/{LOAD_COLUMN}={load_no}")


def register_loads(
    spark: SparkSession, dataset: str, catalog: Catalog, name: str, log: RunLog
) -> DataFrame:
    """Register all loads of a dataset as one table with a merged schema.

    Returns each column's type, first and last load, non-null count and whether the latest load
    dropped it. Dropped columns are logged and remain queryable, as null in loads that lack them.
    """
    prefix = f"{LOAD_COLUMN}="
    folders = (
        entry for entry in files.list_names(spark, dataset) if entry.startswith(prefix)
    )
    loads = sorted(int(folder.removeprefix(prefix)) for folder in folders)
    loads_by_column: dict[str, list[int]] = {}
    for load_no in loads:
        for column_name in spark.read.parquet(f"{dataset}/{prefix}{load_no}").columns:
            loads_by_column.setdefault(column_name, []).append(load_no)

    history = []
    if loads:
        table = catalog.register(name, dataset)
        types = dict(table.dtypes)
        non_null_counts = table.agg(
            *(count(column(column_name)) for column_name in loads_by_column)
        ).first()
        for (column_name, column_loads), n_non_null in zip(
            loads_by_column.items(), non_null_counts
        ):
            removed = column_loads[-1] != loads[-1]
            if removed:
                log.note(
                    f"Column {column_name} of {name} was last delivered in load {column_loads[-1]}"
                )
            history.append(
                (
                    column_name,
                    types[column_name],
                    column_loads[0],
                    column_loads[-1],
                    removed,
                    n_non_null,
                )
            )
    return create_small_dataframe(
        spark,
        history,
        "column_name STRING, data_type STRING, first_load INT, last_load INT, "
        "removed BOOLEAN, n_filled BIGINT",
    )
