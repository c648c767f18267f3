"""Spark SQL temp views that stay in sync with their underlying table.

A view created from a DataFrame keeps the file listing from when it was created. Each view is therefore
registered with its table's path and recreated whenever this session writes to that table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_registered_views: dict[
    tuple[SparkSession, str], tuple[str, Callable[[], DataFrame]]
] = {}


def publish(
    name: str, build_view: Callable[[], DataFrame], table_path: str | None = None
) -> DataFrame:
    """Create or replace the temp view `name` with the result of `build_view`, and return that DataFrame."""
    view_df = build_view()
    view_df.createOrReplaceTempView(name)
    if table_path is None:
        _registered_views.pop((view_df.sparkSession, name), None)
    else:
        _registered_views[view_df.sparkSession, name] = table_path, build_view
    return view_df


def refresh_views(spark: SparkSession, table_path: str) -> None:
    """Recreate the session's views of the table at `table_path`."""
    for (session, name), (path, build_view) in list(_registered_views.items()):
        if session is spark and path == table_path:
            publish(name, build_view, path)
