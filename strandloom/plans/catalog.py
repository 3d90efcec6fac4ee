"""Registry of all plans, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from strandloom.plans import (
    aligning,
    assembling,
    comparing,
    counting,
    estimates,
    graphs,
    indexes,
    intake,
    learning,
    linking,
    quality,
    streams,
)

_MODULES = (
    intake,
    indexes,
    counting,
    linking,
    aligning,
    graphs,
    quality,
    comparing,
    assembling,
    estimates,
    learning,
    streams,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
