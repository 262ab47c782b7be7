"""A folder of Parquet tables that are replaced by versions.

``replace`` writes a new version folder and never deletes the old one, so a
failed or refused write leaves the previous contents readable. A version is
visible once Spark has committed it (its ``_SUCCESS`` marker exists), and
readers always take the newest visible version.

A version may also be written in *units* (for loads that append batch after
batch): each unit goes to its own attempt folder, and a unit counts once its
first attempt has committed. A load that stops half way can therefore resume:
committed units are skipped and uncommitted ones are written again, so no
record is lost or stored twice.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from lendlake.session import shared_dir

_SUCCESS = "_SUCCESS"


class TableStore:
    """Versioned Parquet tables under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers -------------------------------------------------
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def _subdirs(self, p: str, prefix: str) -> list[str]:
        if not self._exists(p):
            return []
        names = []
        for st in self._fs(p).listStatus(self._path(p)):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(prefix):
                names.append(name)
        return sorted(names)

    def _committed(self, p: str) -> bool:
        return self._exists(f"{p}/{_SUCCESS}")

    # -- versions ------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_version(self, name: str) -> str:
        stamp = f"{int(time.time() * 1000):015d}"
        return f"{self.table_dir(name)}/v{stamp}-{uuid.uuid4().hex[:8]}"

    def versions(self, name: str) -> list[str]:
        return [f"{self.table_dir(name)}/{v}" for v in self._subdirs(self.table_dir(name), "v")]

    def _visible_paths(self, version: str) -> list[str]:
        if self._committed(version):
            return [version]
        paths = []
        for unit in self._subdirs(version, "unit="):
            attempt = self.committed_attempt(f"{version}/{unit}")
            if attempt:
                paths.append(attempt)
        return paths

    def latest_version(self, name: str) -> str | None:
        for v in reversed(self.versions(name)):
            if self._visible_paths(v):
                return v
        return None

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    # -- whole-table writes --------------------------------------------------
    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the newest version of ``name`` and return its folder."""
        path = self.new_version(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """The newest visible version of ``name`` (or the given version)."""
        version = version or self.latest_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        paths = self._visible_paths(version)
        if not paths:
            raise FileNotFoundError(f"version {version} has no committed data")
        return self.spark.read.parquet(*paths)

    # -- unit writes ---------------------------------------------------------
    def committed_attempt(self, unit_dir: str) -> str | None:
        for a in self._subdirs(unit_dir, "attempt="):
            if self._committed(f"{unit_dir}/{a}"):
                return f"{unit_dir}/{a}"
        return None

    def committed_units(self, version: str) -> set[str]:
        return {
            u.split("=", 1)[1]
            for u in self._subdirs(version, "unit=")
            if self.committed_attempt(f"{version}/{u}")
        }

    def write_unit(self, version: str, unit: str, df: DataFrame, listing: DataFrame | None = None) -> str:
        """Write one unit of a version into a fresh attempt folder.

        ``listing`` says what went into the unit (files, for example). It is
        written first and counts once the unit itself has been committed.
        """
        attempt = f"attempt={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        if listing is not None:
            listing.write.mode("errorifexists").parquet(f"{version}/listing={unit}/{attempt}")
        df.write.mode("errorifexists").parquet(f"{version}/unit={unit}/{attempt}")
        return f"{version}/unit={unit}/{attempt}"

    def read_units(self, version: str, units: list[str]) -> DataFrame:
        """The committed rows of the given units."""
        return self.spark.read.parquet(*[self.committed_attempt(f"{version}/unit={u}") for u in units])

    def listing(self, version: str) -> DataFrame | None:
        """What the committed units of a version were made from; None if they have no listing."""
        paths = [self.committed_attempt(f"{version}/unit={u}").replace("/unit=", "/listing=") for u in sorted(self.committed_units(version))]
        paths = [p for p in paths if self._committed(p)]
        return self.spark.read.parquet(*paths) if paths else None


def default_store(spark: SparkSession, folder: str) -> TableStore:
    """The store for tables derived from the loan tables in ``folder``.

    It lives in the cluster-shared checkpoint folder, one sub-folder per
    source folder, so derived tables of different books never mix.
    """
    key = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return TableStore(spark, f"{shared_dir(spark)}/lendlake-tables/{key}")
