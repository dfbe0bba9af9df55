import random
from pagewright.operators import fuzzy


def test_the_search_does_not_read_the_log_again(spark, tmp_path):
    requests = [(1, "s", "abuot", False), (2, "s", "abuot", False), (3, "s", "about", False), (4, "s", "nothing-like-it", False)]
    spark.createDataFrame(requests, "request_id long, site_id string, path string, is_admin boolean").write.parquet(f"{tmp_path}/log")
    files = spark.createDataFrame([("s", "about.html"), ("s", "contact.html")], "site_id string, path string")
    found = fuzzy.not_found_suggestions(spark.read.parquet(f"{tmp_path}/log"), files)
    assert not found.inputFiles()
    assert [tuple(r) for r in found.collect()] == [("s", "abuot", "about.html", 2)]
