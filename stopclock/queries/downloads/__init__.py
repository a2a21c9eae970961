"""Queries over the daily timetable downloads."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.operators import downloads
from stopclock.operators.dimensions import (
    build_route_dimension,
    stop_dimension,
    trip_dimension,
)
from stopclock.operators.keys import union_all
from stopclock.plans.views import TransitData
from stopclock.plans.warehouse import Warehouse
from stopclock.scratch import stash
from stopclock.sources.inputs import read_table
