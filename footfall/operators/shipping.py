"""Let executors run the library's task code without having the library installed."""

from types import ModuleType

from pyspark import cloudpickle


def register_pickle_by_value(module: ModuleType) -> None:
    """Pickle ``module`` by value. Any library code it uses must also be pickled by value."""
    cloudpickle.register_pickle_by_value(module)
