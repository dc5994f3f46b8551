"""Spark jobs to load, maintain and analyse a data lake of genetic-association summary statistics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that its helpers are serialized with each task. Executors need
# the package's dependencies installed, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
