"""Registering user functions for SQL.

Built-in expressions are preferred everywhere; these helpers exist for
logic Spark has no function for.  Scalar functions are Arrow-batched
pandas UDFs (never row-at-a-time), and grouped aggregates are pandas UDAFs,
which cannot combine map-side, so they suit small groups only."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf


def ship_package() -> None:
    """Send this package's functions to Python workers by value.

    Workers import what a pickled function refers to; a deployment that
    installs the package on every executor needs nothing more, but one that
    only has it on the driver (a notebook, ``spark-submit`` from a checkout)
    would fail there.  Pickling the package's functions by value removes
    that dependency; third-party modules (NumPy, pandas) are still imported
    on the workers."""
    import tidemark
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(tidemark)


def register_scalar(spark: SparkSession, name: str, fn: Callable[..., pd.Series], return_type: str):
    """Register a vectorised scalar function callable from SQL."""
    ship_package()
    return spark.udf.register(name, pandas_udf(fn, return_type))


def register_aggregate(spark: SparkSession, name: str, fn: Callable[..., float], return_type: str):
    """Register a grouped aggregate (Series -> scalar) callable from SQL."""
    ship_package()
    return spark.udf.register(name, pandas_udf(fn, return_type))


def upper_text(s: pd.Series) -> pd.Series:
    return s.str.upper()


def mean_of(v: pd.Series) -> float:
    return float(v.mean())
