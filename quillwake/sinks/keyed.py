"""Merge-on-read upserts for plain Parquet, which does not support MERGE.

Each load writes only its changed rows to a separate directory, and the table is exposed as a view
that selects the latest row per key. Compaction is tiered: every 4th load compacts the previous
three, every 16th the previous fifteen, and so on. After n loads, each row has been rewritten about
log n times, and the view reads about log n directories.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from quillwake.files import Location
from quillwake.operators.ordered import first_per_key
from quillwake.session import settings
from quillwake.sinks.append import LoadId, drain
from quillwake.tables import Table

LOADS_PER_MERGE = 4
# Each tier reuses its directories round-robin, with enough delay for active readers to finish.
_FOLDERS_PER_SPAN = 4 * LOADS_PER_MERGE
_DEFINITION_FILE = "_definition.json"
# Spark's default Parquet timestamp type has no min/max statistics, which prevents data skipping.
_TIMESTAMP_STATS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class KeyedTable:
    """A single-writer table with one row per key. Null is treated as a regular key value.

    By default, the row from the latest load is kept. With `newest_by`, the row with the highest
    values in those columns is kept regardless of arrival order, and deletes are not supported.
    Files are sorted by `sort_by` so that `read_where` can skip most Parquet pages.
    """

    def __init__(
        self,
        table: Table,
        schema: StructType | str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.table = table
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = keys
        self._newest_by = newest_by
        self._sort_by = sort_by
        self._folder = table.location()

        definition_file = self._folder / _DEFINITION_FILE
        if not definition_file.exists():
            definition = {
                "schema": self._schema.toDDL(),
                "keys": keys,
                "newest_by": newest_by,
            }
            definition_file.create_text(json.dumps(definition))

        commit_markers = (
            name.split("__")[1:] for name in self._folder.glob("load-*/_done__*")
        )
        commits = [
            (int(version), LoadId(writer, int(number)))
            for version, writer, number in commit_markers
        ]
        self._version, self.last_load = max(commits, default=(0, None))
        self._publish()

    @classmethod
    def open(cls, table: Table) -> "KeyedTable":
        """Register an existing table's current snapshot in a catalog not shared with its writer."""
        return cls(
            table, **json.loads((table.location() / _DEFINITION_FILE).read_text())
        )

    @property
    def is_new(self) -> bool:
        """True if no load has been committed yet."""
        return self.last_load is None

    def read(self) -> DataFrame:
        return self.table.read()

    def read_where(self, condition: Column) -> DataFrame:
        """Return the rows matching `condition`, pushing the predicate down to the files.

        The filter runs before deduplication, so once it is true for a key it must stay true for
        all later versions. This includes rows passed as `deleted`, which must therefore contain
        the columns it references.
        """
        if self.is_new:
            return self.read()
        latest_df = self._newest(self._stored(self._folders_after(0)).filter(condition))
        return latest_df.filter("NOT _deleted").select(*self._schema.names)

    def upsert(
        self, df: DataFrame, load_id: LoadId, deleted: DataFrame | None = None
    ) -> None:
        """Atomically upsert the rows in `df` and delete the keys in `deleted`.

        Each key may appear at most once across both inputs. Retrying the latest load is idempotent.
        """
        if load_id == self.last_load:
            drain(df)
            return
        version = self._version + 1
        changes = df.select(*self._schema.names, lit(False).alias("_deleted"))
        if deleted is not None and not self.is_new:
            tombstones = deleted.withColumn("_deleted", lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", lit(version).cast("long"))

        if paths_to_compact := self._folders_after(
            version - _count_loads_in_version(version)
        ):
            changes = self._newest(changes.unionByName(self._stored(paths_to_compact)))
            if version == _count_loads_in_version(version):
                # A full compaction leaves no older rows to mask, so tombstones can be dropped.
                changes = changes.filter("NOT _deleted")
        if self._sort_by:
            changes = changes.sortWithinPartitions(*self._sort_by)

        target_dir = self._folder_of(version)
        with settings(changes.sparkSession, _TIMESTAMP_STATS_CONF):
            changes.write.parquet(target_dir.uri, mode="overwrite")
        (target_dir / f"_done__{version}__{load_id.writer}__{load_id.number}").touch()
        self._version, self.last_load = version, load_id
        self._publish()

    def _folder_of(self, version: int) -> Location:
        span = _count_loads_in_version(version)
        return self._folder / f"load-{span}-{version // span % _FOLDERS_PER_SPAN}"

    def _folders_after(self, base_version: int) -> list[str]:
        """Return the directories that together cover all loads after `base_version`."""
        paths, version = [], self._version
        while version > base_version:
            paths.append(self._folder_of(version).uri)
            version -= _count_loads_in_version(version)
        return paths

    def _stored(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self._schema.toDDL()}, _deleted boolean, _version bigint"
        return self.table.spark.read.schema(schema).parquet(*paths)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return first_per_key(
            versions, self._keys, [*map(desc, [*self._newest_by, "_version"])]
        )

    def _newest_sql(self, source: str) -> str:
        order_by = ", ".join(
            f"`{name}` DESC" for name in [*self._newest_by, "_version"]
        )
        row_number = f"row_number() OVER (PARTITION BY {_quote_columns(self._keys)} ORDER BY {order_by})"
        return f"SELECT * FROM (SELECT *, {row_number} AS _age FROM {source}) WHERE _age = 1"

    def _view_sql(self) -> str:
        if self.is_new:
            null_columns = (
                f"CAST(NULL AS {f.dataType.simpleString()}) `{f.name}`"
                for f in self._schema
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        queries = [f"SELECT * FROM parquet.`{path}`" for path in self._folders_after(0)]
        latest_sql = (
            queries[0]
            if len(queries) == 1
            else self._newest_sql(f"({' UNION ALL '.join(queries)})")
        )
        return f"SELECT {_quote_columns(self._schema.names)} FROM ({latest_sql}) WHERE NOT _deleted"

    def _publish(self) -> None:
        command = "ALTER" if self.table.exists() else "CREATE"
        self.table.spark.sql(f"{command} VIEW {self.table.name} AS {self._view_sql()}")


def _count_loads_in_version(version: int) -> int:
    """Return the number of loads stored in a version's directory. Versions start at 1."""
    span = 1
    while version % (span * LOADS_PER_MERGE) == 0:
        span *= LOADS_PER_MERGE
    return span


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in columns)
