"""Named query discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from issueclock.plans import (
    collection,
    evaluation,
    exploration,
    featurization,
    ingestion,
    issue_store,
    modelling,
    prediction,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    collection,
    ingestion,
    issue_store,
    exploration,
    featurization,
    modelling,
    evaluation,
    prediction,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
