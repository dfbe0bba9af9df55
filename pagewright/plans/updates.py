"""Keeps a published snapshot up to date by building only the sites that changed.

A snapshot is a folder with two tables. `files` has a partition for each run, with the files of the
sites that it built. `ledger` has a partition for each run too, with a row for each site: the
fingerprint of what it was built from, and the run that holds its files. The last ledger is the
snapshot, so a run that fails before writing it changes nothing, and no stored file is ever touched.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Mapping
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators import publish as pub
from pagewright.session import checkpoint_dir

LEDGER = "site_id string, fingerprint string, build string, status string, run long"
FILES = "site_id string, path string, kind string, body binary, build string"
SETTINGS = {"shell": pub.DEFAULT_SHELL, "stub_template": pub.DEFAULT_STUB_TEMPLATE, "prefix": pub.STUB_PREFIX, "site_name": pub.SITE_NAME}


def fingerprints(repo_files: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """site_id, fingerprint: changes with any path or body of the site and with any setting, not with times."""
    file = F.sha2(F.concat(F.sha2("path", 256), F.sha2("body", 256)), 256)
    # Sums of digests need no order, so no site's files have to meet in one place.
    part = lambda at: F.sum(F.conv(F.substring("file", at, 15), 16, 10).cast("decimal(20,0)")).cast("string")
    setting = sha256(repr(sorted(settings.items())).encode()).hexdigest()
    return repo_files.select("site_id", file.alias("file")).groupBy("site_id").agg(
        F.concat_ws(":", F.lit(setting), F.count(F.lit(1)).cast("string"), part(1), part(16), part(31)).alias("fingerprint"))


def ledger(spark: SparkSession, target: str) -> DataFrame:
    """The last run's row for each site; `status` is built, kept or removed. Empty before the first run."""
    try:
        runs = spark.read.schema(LEDGER).parquet(posixpath.join(target, "ledger"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)
    return runs.where(F.col("run") == runs.agg(F.max("run")).first()[0])


def update_sites(repo_files: DataFrame, target: str, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Builds new sites and those with other files or settings than at the last run; returns the new ledger.

    settings: what differs from SETTINGS. Sites without files in `repo_files` leave the snapshot.
    """
    spark, settings, build = repo_files.sparkSession, SETTINGS | dict(settings or {}), f"b{uuid.uuid4().hex}"
    checkpoint_dir(spark)
    last = ledger(spark, target)
    run = (last.agg(F.max("run")).first()[0] or 0) + 1
    old = last.where("status <> 'removed'").select("site_id", F.col("fingerprint").alias("old"), F.col("build").alias("old_build"))
    sites = fingerprints(repo_files, settings).join(old, "site_id", "full_outer")
    status = F.when(F.col("fingerprint").isNull(), "removed").when(F.col("fingerprint") == F.col("old"), "kept").otherwise("built")
    sites = sites.withColumn("status", status).select(
        "site_id", "fingerprint", F.when(status == "built", F.lit(build)).when(status == "kept", F.col("old_build")).alias("build"), "status").checkpoint()
    changed = repo_files.join(sites.where("status = 'built'"), "site_id", "left_semi")
    pub.Build(changed, **settings).snapshot().write.parquet(posixpath.join(target, "files", f"build={build}"))
    sites.write.parquet(posixpath.join(target, "ledger", f"run={run}"))
    return ledger(spark, target)


def snapshot(spark: SparkSession, target: str) -> DataFrame:
    """site_id, path, kind, body, rebuilt: all published files; `rebuilt` if the last run built their site."""
    current = ledger(spark, target).select("site_id", "build", (F.col("status") == "built").alias("rebuilt"))
    files = spark.read.schema(FILES).parquet(posixpath.join(target, "files"))
    return files.join(current, ["site_id", "build"]).select("site_id", "path", "kind", "body", "rebuilt")
