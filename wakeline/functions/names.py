"""Generate temporary column names that do not collide with existing columns."""

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it differs from every lowercased column name in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
