"""Broadcast models to executors that don't have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))


class _PickleByValueWrapper:
    """A wrapper that serialises an object with cloudpickle and unpickles as that object.

    Needed because broadcasts use standard pickle, which stores classes only by reference.
    """

    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
