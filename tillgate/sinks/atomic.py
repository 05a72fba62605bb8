"""Atomic writes on plain Parquet.

Spark's append mode commits files one at a time. A load that fails midway could leave a partial
invoice, and the next load would skip the remaining rows as already stored. To prevent this, each
write goes to its own folder (a segment) and becomes visible only once a versioned manifest lists it.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructField, StructType

from tillgate.filesystem import FileSystem
from tillgate.schemas import LONG, STRING, columns
from tillgate.sources.tables import create_literal_df

# Stored with every row so that it can be traced to its original write after compaction.
_WRITE_METADATA_SCHEMA = columns(_version=LONG, _writer=STRING, _number=LONG)


class LoadId(NamedTuple):
    """Idempotency key for a write. Load numbers must increase monotonically per writer."""

    writer: str
    number: int = 0


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table after it was opened, so the write was not committed."""


class _Segment(NamedTuple):
    """A data folder with its latest version, load number range per writer and size in bytes.

    The source table registered by ``start_from`` has no size and is never compacted.
    """

    path: str
    version: int
    loads: dict[str, Sequence[int]]
    size: int | None = None

    def may_hold(self, load: LoadId) -> bool:
        min_number, max_number = self.loads.get(load.writer, (1, 0))
        return min_number <= load.number <= max_number


class AtomicTable:
    """A snapshot of a Parquet table taken when opened, plus any writes made through this instance.

    Files are never deleted, so readers of earlier versions are unaffected. Appends compact the
    smallest segments as needed, so a reader never opens more than ``max_folders`` folders.

    Args:
        metadata_fields: extra columns a writer may store with its rows, exposed only by ``rows_by``.
    """

    max_folders = 16

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        metadata_fields: Iterable[StructField] = (),
    ):
        self.spark = spark
        self.schema = schema
        self._written = StructType([*schema, *metadata_fields])
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        latest_version = self._latest_version()
        self._take_state(
            json.loads(self._files.read_text(self._record(latest_version)))
            if latest_version
            else {}
        )

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table has never been written."""
        return self._read(self._parts, self.schema)

    def appended_since(self, version: int) -> DataFrame | None:
        """Return rows appended after ``version``, or None if rows were since replaced or deleted."""
        if version < self._rewritten_in:
            return None
        newer_segments = [
            segment for segment in self._parts if segment.version > version
        ]
        return self._select(
            newer_segments, coalesce(col("_version") > version, lit(True))
        )

    def folders(self) -> list[str]:
        """Return the active segment paths. Other folders under ``data`` may be vacuumed."""
        return [segment.path for segment in self._parts]

    def last_load(self, writer: str) -> int | None:
        """Return the latest committed load number for ``writer``, if any."""
        return self._loads.get(writer)

    def includes(self, load: LoadId | None) -> bool:
        last_number = self.last_load(load.writer) if load else None
        return last_number is not None and load.number <= last_number

    def rows_of(self, load: LoadId) -> DataFrame:
        """Return the rows written by ``load``. Empty if the table has since been overwritten."""
        return self._select(
            [segment for segment in self._parts if segment.may_hold(load)],
            _written_by(load),
        )

    def rows_by(self, writer: str, since: int | None = None) -> DataFrame:
        """Return ``writer``'s rows with their metadata fields, optionally from load ``since`` on."""
        segments, predicate = [s for s in self._parts if writer in s.loads], col(
            "_writer"
        ) == writer
        if since is not None:
            segments = [
                segment for segment in segments if max(segment.loads[writer]) >= since
            ]
            predicate &= col("_number") >= since
        return (
            self._stored(segments).filter(predicate).drop(*_WRITE_METADATA_SCHEMA.names)
        )

    def append(self, rows: DataFrame, load: LoadId | None = None) -> DataFrame:
        """Append ``rows`` unless ``load`` is already committed, and return its stored rows."""
        if self.includes(load):
            return self.rows_of(load)
        new_segment = self._new_part(rows, load)
        self._publish([*self._with_room(), new_segment], load)
        return self._read([new_segment], self.schema)

    def replace(self, rows: DataFrame, load: LoadId | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` unless ``load`` is already committed.

        ``rows`` may be derived from the table itself. Returns the table's current rows.
        """
        if not self.includes(load):
            new_segment = self._new_part(rows, load)
            self._publish(
                [new_segment], load, rewritten_in=self.version + 1, blended=self._loads
            )
        return self.read()

    def remove(self, load: LoadId) -> DataFrame:
        """Delete and return exactly the rows added by ``load``, which stays marked as committed.

        Raises:
            ValueError: if the load was never committed or the table has since been overwritten.
        """
        if not self.includes(load) or load.number <= self._blended.get(load.writer, -1):
            raise ValueError(
                f"{self.root} cannot tell the rows of {load.writer} {load.number}"
            )
        removed_df = self.rows_of(load)
        if not removed_df.isEmpty():
            segments = [
                segment for segment in self._parts if not segment.may_hold(load)
            ]
            for segment in self._parts:
                if segment not in segments:
                    remaining_df = self._stored([segment]).filter(~_written_by(load))
                    segments += (
                        []
                        if remaining_df.isEmpty()
                        else [self._write(remaining_df, *segment[1:3])]
                    )
            self._publish(segments, None, rewritten_in=self.version + 1)
        return removed_df

    def start_from(self, path: str) -> None:
        """Initialize the table as a shallow clone of the Parquet table at ``path``.

        The source is only read, and must remain unchanged until the first ``replace``. This is a
        no-op if the table has already been written.
        """
        if self.version == 0:
            source_segment = _Segment(
                FileSystem(self.spark, path).qualified(path), 1, {}
            )
            self._publish([source_segment], None, rewritten_in=1)

    def _read(self, segments: Sequence[_Segment], schema: StructType) -> DataFrame:
        if not segments:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(segment.path for segment in segments)
        )

    def _stored(self, segments: Sequence[_Segment]) -> DataFrame:
        return self._read(
            segments, StructType([*self._written, *_WRITE_METADATA_SCHEMA])
        )

    def _select(self, segments: Sequence[_Segment], predicate: Column) -> DataFrame:
        return self._stored(segments).filter(predicate).to(self.schema)

    def _new_part(self, rows: DataFrame, load: LoadId | None) -> _Segment:
        if missing_cols := set(self.schema.names) - set(rows.columns):
            raise ValueError(
                f"rows for {self.root} lack {', '.join(sorted(missing_cols))}"
            )
        version = self.version + 1
        write_metadata = zip(_WRITE_METADATA_SCHEMA, (version, *(load or (None, None))))
        rows_with_metadata = rows.to(self._written).withColumns(
            {
                field.name: lit(value).cast(field.dataType)
                for field, value in write_metadata
            }
        )
        return self._write(
            rows_with_metadata,
            version,
            {load.writer: [load.number] * 2} if load else {},
        )

    def _write(
        self, rows: DataFrame, version: int, load_ranges: dict[str, Sequence[int]]
    ) -> _Segment:
        path = f"{self.root}/data/{self.version + 1}-{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return _Segment(path, version, load_ranges, self._files.size(path))

    def _with_room(self) -> list[_Segment]:
        """Return the segments, compacting the smallest if one more would exceed ``max_folders``.

        A larger segment is included only once the smaller ones add up to its size, which keeps
        write amplification logarithmic in the number of appends.
        """
        if len(self._parts) < self.max_folders:
            return self._parts
        to_compact: list[_Segment] = []
        for segment in sorted(
            (s for s in self._parts if s.size is not None), key=lambda s: s.size
        ):
            if len(to_compact) < 2 or segment.size <= sum(s.size for s in to_compact):
                to_compact.append(segment)
        load_ranges = {}
        for writer, load_range in (
            item for segment in to_compact for item in segment.loads.items()
        ):
            bounds = [*load_range, *load_ranges.get(writer, ())]
            load_ranges[writer] = [min(bounds), max(bounds)]
        max_version = max(segment.version for segment in to_compact)
        compacted_segment = self._write(
            self._stored(to_compact).hint("rebalance"), max_version, load_ranges
        )
        return [
            *(segment for segment in self._parts if segment not in to_compact),
            compacted_segment,
        ]

    def _record(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, without listing. Versions have no gaps."""
        latest, step = 0, 1
        while self._files.exists(self._record(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step * self._files.exists(self._record(latest + step))
        return latest

    def _publish(
        self, segments: list[_Segment], load: LoadId | None, **overrides: object
    ) -> None:
        version = self.version + 1
        manifest = {
            "version": version,
            "parts": segments,
            "loads": {**self._loads, load.writer: load.number} if load else self._loads,
            "rewritten_in": self._rewritten_in,
            "blended": self._blended,
            **overrides,
        }
        try:
            self._files.publish_text(self._record(version), json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} already has a version {version}"
            ) from error
        self._take_state(manifest)

    def _take_state(self, manifest: dict) -> None:
        self.version: int = manifest.get("version", 0)
        self._parts = [_Segment(*segment) for segment in manifest.get("parts", [])]
        self._loads: dict[str, int] = manifest.get("loads", {})
        self._rewritten_in: int = manifest.get("rewritten_in", 0)
        # Per-writer high-water marks before the last overwrite. These loads have lost row lineage.
        self._blended: dict[str, int] = manifest.get("blended", {})


def _written_by(load: LoadId) -> Column:
    return col("_writer").eqNullSafe(load.writer) & col("_number").eqNullSafe(
        load.number
    )
