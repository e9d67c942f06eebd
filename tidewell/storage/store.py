"""Parquet datasets that are published together in one atomic commit.

    <path>/data/<random name>/   immutable Parquet files written by Spark
    <path>/commits/<number>.json manifest of each dataset's folders, plus the job state

Readers use the latest commit file, so uncommitted output from a failed job is never visible.
An upsert only adds a folder of changed rows, so its cost scales with the change, not the table.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from tidewell.operators.frames import empty
from tidewell.operators.versions import apply_upserts
from tidewell.session import configure_session
from tidewell.storage.files import Location

# The name of a table's main dataset.
ROWS = "rows"

# The column that tells `Store.append_routed` which dataset a row belongs to.
ROUTE = "_dataset"

# A dataset with more folders than this has its newest ones compacted on publish.
MAX_FOLDERS = 16


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. None of this job's writes are visible, and it can be retried."""


@dataclass(frozen=True)
class Dataset:
    """A snapshot of a dataset: the folders appended to it, oldest first.

    With `keys`, reads return one row per key: the one with the highest `version` columns, with
    ties going to the latest append. Keys must then be unique within each folder.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str] = ()
    version: Sequence[str] = ()
    folders: Sequence[str] = ()

    def read(self, **derived_columns: Column) -> DataFrame:
        """Read the current rows. `derived_columns` are computed before any shuffle."""
        if self.keys and len(self.folders) > 1:
            folder_dfs = [
                self._scan([folder], **derived_columns) for folder in self.folders
            ]
            return apply_upserts(folder_dfs, self.keys, self.version)
        return self._scan(self.folders, **derived_columns)

    def read_by_key(self) -> DataFrame:
        """Read the current rows in one scan. A join on the keys can reuse the merge's shuffle."""
        if self.keys and len(self.folders) > 1:
            df = self._scan(self.folders, _folder=self._folder_no())
            merged_df = apply_upserts(
                [df], self.keys, [*self.version, "_folder"], by_key=True
            )
            return merged_df.drop("_folder")
        return self.read()

    def read_unmerged(self) -> DataFrame:
        """Scan all stored rows without merging, including superseded versions."""
        return self._scan(self.folders)

    def count(self) -> int:
        """Return the number of current rows."""
        return self.read().count() if self.folders else 0

    def _folder_no(self) -> Column:
        """Return the index of a row's source folder, matched by the UUID in its file path."""
        path = col("_metadata.file_path")
        uuids = (name.split("/")[1] for name in self.folders)
        return coalesce(*(when(path.contains(uuid), i) for i, uuid in enumerate(uuids)))

    def _scan(self, folders: Sequence[str], **derived_columns: Column) -> DataFrame:
        if folders:
            paths = (f"{self.root}/{folder}" for folder in folders)
            df = self.spark.read.schema(self.schema).parquet(*paths)
        else:
            df = empty(self.spark, self.schema)
        return df.withColumns(derived_columns) if derived_columns else df


class Store:
    """A snapshot of the datasets under one path, taken when this instance is created.

    Writes are visible to this instance immediately, and to other readers after `publish`. `state`
    is a small dictionary, holding a high-water mark for example, that is committed with the data.
    A path should have one writer at a time. New files use `compression`, or the session default.
    """

    def __init__(self, spark: SparkSession, path: str, compression: str | None = None):
        self.spark = configure_session(spark)
        self.path = path.rstrip("/")
        self.compression = compression
        self.commit_no = self._newest_commit()
        commit = (
            json.loads(self._commit(self.commit_no).read_text())
            if self.commit_no
            else {}
        )
        self.state: dict = commit.get("state", {})
        self._datasets = {
            name: Dataset(
                spark, self.path, StructType.fromJson(entry.pop("schema")), **entry
            )
            for name, entry in commit.get("datasets", {}).items()
        }
        self._written: list[str] = []
        self._unpublished: list[str] = []

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._datasets))

    def __contains__(self, name: str) -> bool:
        return name in self._datasets

    def __getitem__(self, name: str) -> Dataset:
        if name not in self:
            raise KeyError(f"{self.path} has no dataset called {name}")
        return self._datasets[name]

    def declare(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str] = (),
        version: Sequence[str] = (),
    ) -> None:
        """Create an empty dataset if it does not exist. See `Dataset` for `keys` and `version`."""
        self._datasets.setdefault(
            name, Dataset(self.spark, self.path, schema, keys, version)
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows, or upsert them if the dataset is keyed, and return the written rows."""
        self.declare(name, df.schema)
        self._check_columns(name, df)
        folder = self._new_folder()
        df.write.parquet(f"{self.path}/{folder}", compression=self.compression)
        self._set_folders(name, [*self[name].folders, folder])
        return replace(self[name], schema=df.schema, folders=[folder]).read()

    def append_routed(self, df: DataFrame, names: Sequence[str]) -> dict[str, Dataset]:
        """Append to several declared datasets in one pass, and return the data appended to each.

        The `ROUTE` column names each row's target dataset, which exposes only its own columns.
        """
        for name in names:
            self._check_columns(name, df)
        parent = self._new_folder()
        df.write.partitionBy(ROUTE).parquet(
            f"{self.path}/{parent}", compression=self.compression
        )
        children = self._at(parent).children()
        appended = {}
        for name in names:
            folders = [
                f"{parent}/{child}" for child in children if child == f"{ROUTE}={name}"
            ]
            appended[name] = replace(self[name], folders=folders)
            self._set_folders(name, [*self[name].folders, *folders])
        return appended

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the entire dataset with `df` and return the written rows."""
        self.drop(name)
        return self.append(name, df)

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Replace the dataset's rows, preserving its schema, keys and version columns."""
        self._set_folders(name, [])
        self.append(name, df)

    def compact(self, name: str, keep: int = 0) -> None:
        """Compact all but the oldest `keep` folders of a dataset into one.

        A keyed dataset with a single folder can be read without a merge.
        """
        retained = self[name].folders[:keep]
        to_compact = self[name].folders[keep:]
        if len(to_compact) > 1:
            self.append(name, replace(self[name], folders=to_compact).read())
            self._set_folders(name, [*retained, self[name].folders[-1]])

    def drop(self, name: str) -> None:
        """Remove a dataset from the manifest. Its files are retained for active readers."""
        self._datasets.pop(name, None)

    def new_path(self) -> str:
        """Return a unique path for a non-dataset artifact, such as a model tracked in `state`."""
        return f"{self.path}/files/{uuid4().hex}"

    def publish(self) -> None:
        """Atomically commit all writes and the state."""
        for name, dataset in list(self._datasets.items()):
            if len(dataset.folders) > MAX_FOLDERS:
                self._merge_newest_folders(name)
        datasets = {
            name: {
                "schema": dataset.schema.jsonValue(),
                "keys": dataset.keys,
                "version": dataset.version,
                "folders": dataset.folders,
            }
            for name, dataset in self._datasets.items()
        }
        commit_no = self.commit_no + 1
        commit = json.dumps(
            {"commit_no": commit_no, "state": self.state, "datasets": datasets}
        )
        self._unpublished.clear()
        try:
            self._commit(commit_no).create_atomically(
                commit, draft=self._at(_new_data_path())
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed while this job ran"
            ) from error
        self.commit_no = commit_no

    def abandon(self) -> None:
        """Delete this instance's unpublished folders. Do not use the instance afterwards."""
        while self._unpublished:
            self._at(self._unpublished.pop()).remove()

    def state_history(self, schema: str) -> DataFrame:
        """Return one row per commit with the state fields listed in `schema`."""
        reader = self.spark.read.schema(f"state STRUCT<{schema}>")
        return reader.json(f"{self.path}/commits").select("state.*")

    def unused_paths(self) -> list[str]:
        """List paths orphaned by replaced data or failed jobs. Readers may still be using them."""
        used = {
            folder for dataset in self._datasets.values() for folder in dataset.folders
        }
        used_parents = {folder.rpartition("/")[0] for folder in used}
        found = {f"data/{name}" for name in self._at("data").children()}
        for parent in found & used_parents:
            found |= {
                f"{parent}/{name}"
                for name in self._at(parent).children()
                if ROUTE in name
            }
        found |= {f"files/{name}" for name in self._at("files").children()}
        paths = (
            f"{self.path}/{folder}" for folder in sorted(found - used - used_parents)
        )
        state_json = json.dumps(self.state)
        return [path for path in paths if path.rpartition("/")[2] not in state_json]

    def purge(self) -> list[str]:
        """Delete unused folders this instance wrote and return the remaining unused paths.

        Call this after `publish`.
        """
        written_paths = tuple(f"{self.path}/{folder}" for folder in self._written)
        for path in self.unused_paths():
            if path.startswith(written_paths):
                Location(self.spark, path).remove()
        return self.unused_paths()

    def _merge_newest_folders(self, name: str) -> None:
        """Limit the folder count with size-tiered compaction.

        An old folder is rewritten only once the newer ones are at least as large in total.
        """
        sizes = [self._at(folder).size() for folder in self[name].folders]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        self.compact(name, keep=next(candidates, len(sizes) - 2))

    def _check_columns(self, name: str, df: DataFrame) -> None:
        """Reject type mismatches, which break reads, and missing columns, which read as null."""
        actual_types = dict(df.dtypes)
        for field in self[name].schema:
            if actual_types.get(field.name) != field.dataType.simpleString():
                raise ValueError(
                    f"{name} under {self.path} needs a column {field.simpleString()}"
                )

    def _new_folder(self) -> str:
        folder = _new_data_path()
        self._written.append(folder)
        self._unpublished.append(folder)
        return folder

    def _set_folders(self, name: str, folders: Sequence[str]) -> None:
        self._datasets[name] = replace(self[name], folders=folders)

    def _newest_commit(self) -> int:
        """Find the latest commit by exponential search. Gapless numbering avoids a full listing."""
        upper = 1
        while self._commit(upper).exists():
            upper *= 2
        numbers = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(
            numbers, True, key=lambda n: not self._commit(n).exists()
        )

    def _commit(self, commit_no: int) -> Location:
        return self._at(f"commits/{commit_no:012d}.json")

    def _at(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.path}/{relative_path}")


def save(df: DataFrame, path: str, name: str) -> DataFrame:
    """Overwrite dataset `name` under `path` with `df`, publish it and return the written rows."""
    store = Store(df.sparkSession, path)
    written_df = store.overwrite(name, df)
    store.publish()
    return written_df


def _new_data_path() -> str:
    return f"data/{uuid4().hex}"
