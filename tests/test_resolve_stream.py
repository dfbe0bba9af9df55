import datetime

from pagewright.streaming import resolve_stream


def test_a_batch_is_computed_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    at = datetime.datetime(2026, 3, 2)
    requests = spark.createDataFrame([(i, "s", at, "a", False) for i in range(20)],
                                     "request_id long, site_id string, ts timestamp, path string, is_admin boolean").coalesce(1)
    files = spark.createDataFrame([("s", "a.html")], "site_id string, path string")
    sink = str(tmp_path / "resolved")
    resolve_stream._batch_writer(files, sink, None)(requests.mapInPandas(counted, requests.schema), 0)
    assert {r.file for r in resolve_stream.read_resolved(spark, sink).collect()} == {"a.html"}
    assert reads.value == 20
