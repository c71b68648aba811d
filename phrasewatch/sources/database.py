"""JDBC access to the SQL database that backs the dashboards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewatch.settings import Settings, SettingsError

# Database table names. The raw match table also has a database-generated `id` column.
RANKED_TABLE = "rankedpattern"
MATCH_TABLE = "pattern"
ROLLUP_TABLE = "grafanapattern"

_MAX_CONNECTIONS = 16


class Database:
    """JDBC reader and writer for the three tables. Filters and aggregations are pushed down to the database."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        if not settings.jdbc_url:
            raise SettingsError("dburl is missing")
        options = {
            "url": settings.jdbc_url,
            "driver": settings.jdbc_class,
            "user": settings.jdbc_user,
            "password": settings.jdbc_password,
        }
        self._spark = spark
        self._settings = settings
        self._options = {name: value for name, value in options.items() if value}

    def read_newest_ranked(self, row_count: int) -> DataFrame:
        """Read the full windows containing the latest `row_count` ranked rows, with the `ranked_patterns` columns."""
        times_sql = f'SELECT "time" FROM {RANKED_TABLE} ORDER BY "time" DESC FETCH FIRST {row_count:d} ROWS ONLY'
        query = f'(SELECT * FROM {RANKED_TABLE} WHERE "time" >= (SELECT MIN("time") FROM ({times_sql}) times)) windows'
        return self._read(
            query,
            time="window_end",
            pattern="pattern",
            occurrence="occurrence",
            score="score",
        )

    def sum_matches(self, after_id: int, after_time: datetime) -> DataFrame:
        """Return the total `occurrence` and `max_id` per `pattern` for raw matches after the given ID and time."""
        # JDBC uses the machine's local time zone for timestamps on both read and write.
        time_literal = f"{{ts '{after_time.astimezone():%Y-%m-%d %H:%M:%S.%f}'}}"
        query = (
            f'(SELECT "pattern", CAST(SUM(CAST("occurrence" AS BIGINT)) AS BIGINT) AS "total", MAX("id") AS "max_id" '
            f'FROM {MATCH_TABLE} WHERE "id" > {after_id:d} AND "time" > {time_literal} '
            f'AND "pattern" IS NOT NULL AND "occurrence" IS NOT NULL GROUP BY "pattern") sums'
        )
        return self._read(query, pattern="pattern", total="occurrence", max_id="max_id")

    def append_ranked(self, ranked_df: DataFrame) -> None:
        """Insert ranked patterns in batches of `top_k` rows, the size of one window."""
        df = ranked_df.select(
            F.col("window_end").alias("time"), "pattern", "occurrence", "score"
        )
        self._append(df, RANKED_TABLE, self._settings.top_k)

    def append_matches(self, matches_df: DataFrame) -> None:
        """Insert raw matches in batches of the configured size."""
        df = matches_df.select(
            F.col("match_time").alias("time"), "pattern", "occurrence"
        )
        self._append(df, MATCH_TABLE, self._settings.match_batch_size)

    def append_rollups(self, rollups_df: DataFrame) -> None:
        """Insert per-second rollups in batches of the configured size."""
        df = rollups_df.select(
            F.col("rollup_time").alias("time"), "pattern", "occurrence"
        )
        self._append(df, ROLLUP_TABLE, self._settings.rollup_batch_size)

    def _read(self, table: str, **column_aliases: str) -> DataFrame:
        df = self._spark.read.format("jdbc").load(dbtable=table, **self._options)
        return df.select(
            *(F.col(column).alias(alias) for column, alias in column_aliases.items())
        )

    def _append(self, df: DataFrame, table: str, batch_size: int) -> None:
        writer = df.write.format("jdbc").mode("append")
        writer.save(
            dbtable=table,
            batchsize=batch_size,
            numPartitions=_MAX_CONNECTIONS,
            **self._options,
        )
