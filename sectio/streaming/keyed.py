"""Stored tables with one row for each key, kept current by merging batches.

Rows are dealt to buckets by a hash of their key.  A merge reads and rewrites
only the buckets that its batch touches, into a new folder
``version=<n>/<attempt>/bucket=<b>``, and never changes an older file.  Spark
marks the folder as complete when all of it is written.  Readers take each
bucket from its newest complete version, so a stop in the middle of a merge
leaves the table as it was, and a version that is complete isn't merged again.

Buckets never shrink: a row that should disappear is merged with a value that
the reader leaves out.  Superseded files stay, for readers that still use them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectio.session import materialise

BUCKETS = 64
_BUCKET = re.compile(r"(.*/buckets=(\d+)/version=(\d+)/[^/]+)/bucket=(\d+)$")


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [str(f.getPath()) for f in found or []]


def _complete(spark: SparkSession, root: str) -> dict[str, int]:
    """Version of each completely written folder."""
    marks = _matches(spark, f"{root}/buckets=*/version=*/*/_SUCCESS")
    folders = [m.rsplit("/", 1)[0] for m in marks]
    return {f: int(f.rsplit("/version=", 1)[1].split("/")[0]) for f in folders}


def _newest(spark: SparkSession, root: str, below: int | None = None) -> dict[int, str]:
    """Folder with the present rows of each bucket; only versions under ``below`` count if it is given."""
    complete, newest = _complete(spark, root), {}
    for path in _matches(spark, f"{root}/buckets=*/version=*/*/bucket=*"):
        folder, _, version, bucket = _BUCKET.match(path).groups()
        place = (int(version), path)
        if folder in complete and (below is None or place[0] < below):
            newest[int(bucket)] = max(newest.get(int(bucket), place), place)
    return {bucket: path for bucket, (_, path) in newest.items()}


def last_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest complete version, or None for a new table."""
    return max(_complete(spark, root).values(), default=None)


def read_rows(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The table's present rows; none if nothing was merged yet."""
    paths = list(_newest(spark, root).values())
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge(spark: SparkSession, root: str, changes: DataFrame, keys: Sequence[str], version: int,
          order: Sequence[str] = (), buckets: int = BUCKETS) -> None:
    """Merge ``changes`` into the table as ``version``, which must grow from merge to merge.

    For each key the row that is greatest by ``order`` stays, the stored one in
    a tie.  Without ``order`` the changes replace what is stored.  ``buckets``
    only counts for a new table; a table keeps the number that it began with.
    A bucket's rows are written by one task, so a table of many terabytes should
    begin with thousands.
    """
    complete = _complete(spark, root)
    if version in complete.values():
        return
    for folder in complete:
        buckets = int(folder.rsplit("/buckets=", 1)[1].split("/")[0])
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("bucket")
    new = materialise(changes.select("*", bucket))
    touched = {r.bucket for r in new.select("bucket").distinct().collect()}
    paths = [path for b, path in _newest(spark, root, version).items() if b in touched]
    rows = new.withColumn("stored", F.lit(False))
    if paths:
        stored = spark.read.schema(changes.schema).parquet(*paths)
        rows = rows.unionByName(stored.select("*", bucket, F.lit(True).alias("stored")))
    # The buckets' shuffle also brings the rows of a key together.
    preferred = F.col("stored") if order else ~F.col("stored")
    payload = F.struct(*[c for c in changes.columns if c not in keys])
    latest = rows.repartition(buckets, "bucket").groupBy("bucket", *keys).agg(F.max_by(payload, F.struct(*order, preferred)).alias("r"))
    folder = f"{root}/buckets={buckets}/version={int(version)}/{uuid.uuid4().hex}"
    latest.select("bucket", *keys, "r.*").write.partitionBy("bucket").parquet(folder)
