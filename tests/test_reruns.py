import logging
import os
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from clearance.functions import geometry as G


def _layers_without(root, folder, rows):
    """The layers of ``root`` with the result zones that ``rows`` keeps."""
    os.makedirs(folder)
    for name in os.listdir(root):
        if name != "result_final.parquet":
            os.symlink(os.path.join(root, name), os.path.join(folder, name))
    zones = pq.read_table(os.path.join(root, "result_final.parquet"))
    pq.write_table(zones.filter(rows(zones)), os.path.join(folder, "result_final.parquet"))
    return str(folder)


def _ids(table):
    found = {}
    for r in table.select("insee", "id_obligation").collect():
        found.setdefault(r.insee, set()).add(r.id_obligation)
    return found


def test_a_shape_that_cannot_be_buffered_gives_null_or_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [bytearray(pack("<BII6d", 1, 2, 3, 0.0, 0.0, x, 1.0, 2.0, x)) for x in (nan, inf, 1e308)]
    shapes = spark.createDataFrame([(g,) for g in odd], "g binary")
    assert shapes.select(G.buffer("g", 10)).count() == len(shapes.select(G.buffer("g", 10).alias("b")).collect()) == 3
