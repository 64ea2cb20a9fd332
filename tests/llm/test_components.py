import glob
import os
from urllib.parse import urlparse

from subsight.llm.components import connected_components


def test_few_edges_are_kept_in_few_partitions(spark):
    conf = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in conf}
    folder = urlparse(spark.sparkContext.getCheckpointDir()).path
    known = set(glob.glob(f"{folder}/**/rdd-*", recursive=True))
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        edges = spark.createDataFrame([(i, i + 1) for i in range(12) if i != 5], "a long, b long").repartition(20)
        found = {row["node"]: row["component"] for row in connected_components(edges, "a", "b").collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == {i: 0 if i < 6 else 6 for i in range(13)}
    rounds = sorted(set(glob.glob(f"{folder}/**/rdd-*", recursive=True)) - known, key=lambda path: int(path.rsplit("-", 1)[1]))[1:]
    assert rounds
    assert all(len(glob.glob(os.path.join(path, "part-*"))) <= spark.sparkContext.defaultParallelism for path in rounds)
