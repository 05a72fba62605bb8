"""Reader for gzipped tar archives.

Gzip is not splittable, so each archive is unpacked by a single task. That task only splits the
members into line-aligned chunks. Once the chunks are materialized, Spark can split and process
the lines in parallel, even for a single very large archive.
"""

import gzip
import hashlib
import io
import tarfile
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    element_at,
    make_valid_utf8,
    posexplode,
    split,
)
from pyspark.sql.types import ArrayType

from tillgate.schemas import BINARY, LONG, STRING, columns
from tillgate.sinks.output import OutputFolder
from tillgate.sources.decoding import decode_contents

_CHUNK_BYTES = 256 * 1024
_CHUNKS_PER_BATCH = 256
_INFLATED_IN_MEMORY = 64 * 1024 * 1024
_ROW_GROUP_BYTES = 4 * 1024 * 1024

_UNPACKED_SCHEMA = columns(
    damage=STRING,
    missing=ArrayType(STRING),
    member=STRING,
    size_bytes=LONG,
    line_count=LONG,
    sha256=STRING,
    lines_sha256=STRING,
    first_line_no=LONG,
    chunk=BINARY,
)


@dataclass(frozen=True)
class Unpacked:
    """Views over unpacked archives. Each view includes all input columns except ``content``."""

    rows: DataFrame

    def stored(self, folder: OutputFolder, name: str) -> "Unpacked":
        """Materialize the rows to unpack only once. Small row groups allow parallel reads."""
        options = {"parquet.block.size": str(_ROW_GROUP_BYTES)}
        return Unpacked(folder.replace(name, self.rows, **options))

    def holding(self, member: str) -> "Unpacked":
        """Filter to valid archives containing ``member``, which must be an expected member."""
        return Unpacked(self.rows.filter(~array_contains("missing", member)))

    def archives(self) -> DataFrame:
        """Return one row per archive with its error (``damage``) or ``missing`` members."""
        return self.rows.filter(col("member").isNull()).select(
            *self._keys, "damage", "missing"
        )

    def members(self) -> DataFrame:
        """Return one row per member. ``lines_sha256`` ignores a missing trailing newline."""
        return self.rows.filter(col("sha256").isNotNull()).select(
            *self._keys, "member", "size_bytes", "line_count", "sha256", "lines_sha256"
        )

    def chunks(self) -> DataFrame:
        """Return each member's raw bytes as ``chunk`` rows; ``first_line_no`` gives their order."""
        return self.rows.filter(col("first_line_no").isNotNull()).select(
            *self._keys, "member", "first_line_no", "chunk"
        )

    def lines(self) -> DataFrame:
        """Return ``member``, ``line_no`` and ``line`` for each line.

        Lines are split on LF only. Invalid UTF-8 is replaced with U+FFFD.
        """
        text = make_valid_utf8(col("chunk").cast("string"))
        split_lines = col("pieces")
        line_count = F.size(split_lines) - (element_at(split_lines, -1) == "").cast(
            "int"
        )
        return (
            self.chunks()
            .withColumn("pieces", split(text, "\n", -1))
            .select(
                "*",
                posexplode(F.slice(split_lines, 1, line_count)).alias("index", "line"),
            )
            .withColumn("line_no", col("first_line_no") + col("index"))
            .select(*self._keys, "member", "line_no", "line")
        )

    @property
    def _keys(self) -> list[str]:
        return [
            name for name in self.rows.columns if name not in _UNPACKED_SCHEMA.names
        ]


def unpack(
    archives_df: DataFrame,
    expected: Sequence[str] = (),
    *,
    keep_bytes: bool = True,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Unpacked:
    """Unpack the regular files of each archive in the ``content`` column.

    A leading "./" is stripped from member names, and the last entry is kept for duplicate names.
    A truncated or corrupt archive yields no members, even if some are readable. Nothing is
    extracted to disk, so member names cannot cause path traversal.

    Args:
        expected: member names to report as missing if absent.
        keep_bytes: if False, list and hash the members without returning their bytes to Spark.
    """
    decode = partial(
        _decode_archive,
        expected=tuple(expected),
        keep_bytes=keep_bytes,
        chunk_bytes=chunk_bytes,
    )
    return Unpacked(
        decode_contents(archives_df, decode, _UNPACKED_SCHEMA, _CHUNKS_PER_BATCH)
    )


def _decode_archive(
    content: bytes, expected: tuple[str, ...], keep_bytes: bool, chunk_bytes: int
) -> Iterator[dict]:
    try:
        archive = _open_validated_archive(content)
    except (EOFError, OSError, ValueError, tarfile.TarError, zlib.error) as error:
        yield {"damage": f"not a complete gzip tar: {error}"}
        return
    members = {
        entry.name.removeprefix("./"): entry for entry in archive if entry.isfile()
    }
    missing = [name for name in expected if name not in members]
    yield {"missing": missing}
    for name, entry in sorted(members.items(), key=lambda item: item[1].offset):
        for row in _decode_member(archive.extractfile(entry), keep_bytes, chunk_bytes):
            yield {"missing": missing, "member": name, **row}


def _open_validated_archive(content: bytes) -> tarfile.TarFile:
    """Open an archive after validating its headers, end-of-archive marker and gzip checksum.

    Archives that fit in memory are decompressed once. Larger ones are streamed twice: once for
    validation and again when read.
    """
    stream = gzip.GzipFile(fileobj=io.BytesIO(content))
    head = stream.read(_INFLATED_IN_MEMORY)
    stream = io.BytesIO(head) if len(head) < _INFLATED_IN_MEMORY else stream
    stream.seek(0)
    archive = tarfile.open(
        fileobj=stream, mode="r:", encoding="utf-8", errors="replace"
    )
    archive.getmembers()
    # tarfile stops silently at a truncated or corrupt header, so check it reached the end marker.
    stream.seek(archive.offset)
    if stream.read(tarfile.BLOCKSIZE) != bytes(tarfile.BLOCKSIZE):
        raise tarfile.ReadError("no end-of-archive marker")
    while stream.read(_CHUNK_BYTES):
        pass
    return archive


def _decode_member(
    stream: BinaryIO, keep_bytes: bool, chunk_bytes: int
) -> Iterator[dict]:
    size = 0
    newline_count = 0
    sha256 = hashlib.sha256()
    unterminated = False
    while chunk := stream.read(chunk_bytes) + stream.readline():
        if keep_bytes:
            yield {"first_line_no": newline_count + 1, "chunk": chunk}
        size += len(chunk)
        newline_count += chunk.count(b"\n")
        sha256.update(chunk)
        unterminated = not chunk.endswith(b"\n")
    raw_digest = sha256.hexdigest()
    if unterminated:
        sha256.update(b"\n")
    yield {
        "size_bytes": size,
        "line_count": newline_count + unterminated,
        "sha256": raw_digest,
        "lines_sha256": sha256.hexdigest(),
    }
