"""Readers of the input tables.

Each reader checks the file's column names and types against the declared
schema before reading (no inference, no silent casts), then turns empty text
into NULL.  Nothing else is changed: repeated rows, padded or formatted tax
numbers, long ticket texts and far-off timestamps are kept as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requeue import schemas
from requeue.functions.text import empty_to_null


class SchemaMismatch(ValueError):
    """A table file does not have the declared columns and types."""


class CapError(ValueError):
    """The worklist has no resend cap, or more than one row carries one."""


def read_checked(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet at ``path``, failing unless its columns are ``declared``.

    The folder is listed once: the file's own schema is checked and, being
    equal in names and types, is the one read with.
    """
    df = spark.read.parquet(path)
    if not schemas.same_columns(df.schema, declared):
        raise SchemaMismatch(
            f"{path}: expected {declared.simpleString()}, found {df.schema.simpleString()}"
        )
    return df


def load_request_log(spark: SparkSession, path: str) -> DataFrame:
    return empty_to_null(read_checked(spark, path, schemas.REQUEST_LOG))


def load_answers(spark: SparkSession, path: str) -> DataFrame:
    return empty_to_null(read_checked(spark, path, schemas.ANSWERS))


def load_customer_stage(spark: SparkSession, path: str) -> DataFrame:
    return empty_to_null(read_checked(spark, path, schemas.STAGE))


def load_establishment_stage(spark: SparkSession, path: str) -> DataFrame:
    return empty_to_null(read_checked(spark, path, schemas.STAGE))


def load_stage_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a stage snapshot written by a sweep (already normalised)."""
    return spark.read.schema(schemas.STAGE).parquet(path)


def load_worklist(spark: SparkSession, path: str) -> DataFrame:
    return empty_to_null(read_checked(spark, path, schemas.WORKLIST))


def load_commands(spark: SparkSession, path: str) -> DataFrame:
    return empty_to_null(read_checked(spark, path, schemas.COMMANDS))


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


_LOADERS = {
    "request_log": load_request_log,
    "answers": load_answers,
    "customers": load_customer_stage,
    "establishments": load_establishment_stage,
    "worklist": load_worklist,
    "commands": load_commands,
}


class Tables:
    """The normalised inputs of one run, each read on first use.

    A job that needs two tables lists and checks only those two.  Frames
    given to the constructor (or to ``replace``) are used as they are.
    """

    def __init__(self, spark: SparkSession | None = None, folder: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(_LOADERS)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._spark = spark
        self._folder = folder
        self._frames = dict(frames)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Tables":
        """The tables of ``folder``, one ``<table>.parquet`` each."""
        return cls(spark, folder)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped, e.g. one micro-batch of commands."""
        return Tables(self._spark, self._folder, **{**self._frames, **frames})

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._folder is None:
                raise ValueError(f"no {name} table given and no folder to read it from")
            path = table_path(self._folder, schemas.TABLE_FILES[name])
            self._frames[name] = _LOADERS[name](self._spark, path)
        return self._frames[name]

    def with_text(self, name: str, column: str, text: str) -> DataFrame:
        """The rows of a table whose text column equals ``text``, which isn't empty.

        The stored column is compared before empty text becomes NULL, so the filter reaches the Parquet scan.
        """
        equal = F.col(column) == F.lit(text)
        if name in self._frames or self._folder is None:
            return self._get(name).filter(equal)
        file = schemas.TABLE_FILES[name]
        stored = read_checked(self._spark, table_path(self._folder, file), schemas.TABLE_SCHEMAS[file])
        return empty_to_null(stored.filter(equal))

    @property
    def request_log(self) -> DataFrame:
        return self._get("request_log")

    @property
    def answers(self) -> DataFrame:
        return self._get("answers")

    @property
    def customers(self) -> DataFrame:
        return self._get("customers")

    @property
    def establishments(self) -> DataFrame:
        return self._get("establishments")

    @property
    def worklist(self) -> DataFrame:
        return self._get("worklist")

    @property
    def commands(self) -> DataFrame:
        return self._get("commands")


def batch_limit(worklist: DataFrame) -> DataFrame:
    """The resend cap as a one-row DataFrame, unchecked (see ``read_cap``)."""
    carriers = worklist.filter(F.col("batch_limit").isNotNull())
    return carriers.agg(
        F.count(F.lit(1)).alias("carriers"), F.max("batch_limit").alias("cap")
    )


def read_cap(worklist: DataFrame) -> int:
    """The cap carried by exactly one worklist row; anything else is an error.

    Only two numbers reach the driver, however large the worklist is.
    """
    row = batch_limit(worklist).first()
    if row is None or row["carriers"] != 1:
        found = 0 if row is None else row["carriers"]
        raise CapError(f"expected exactly one worklist row with a resend cap, found {found}")
    return int(row["cap"])
