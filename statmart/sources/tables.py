"""Reading the raw tables by name with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from statmart import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``, read with its declared schema.

    Giving the schema skips footer inference, so planning cost does not grow with the
    number of files, and a drifted file fails loudly instead of changing types.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


@dataclass
class RawTables:
    """The four raw tables and the team-name lookup of one warehouse folder."""

    fact: DataFrame
    players: DataFrame
    teams: DataFrame
    coaches: DataFrame
    seed: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "RawTables":
        return cls(
            fact=read_table(spark, root, "raw_player_stats"),
            players=read_table(spark, root, "raw_players"),
            teams=read_table(spark, root, "raw_teams"),
            coaches=read_table(spark, root, "raw_coaches"),
            seed=read_table(spark, root, "team_names"),
        )
