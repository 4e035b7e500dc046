"""A raw layer that lasts: tables that change together, version by version.

A table is a list of folders of Parquet files, its pieces.  A change writes
new pieces first and then one small file that lists the pieces of all tables
as the next version.  Until that file is there, readers see the version
before, so a load that fails half-way changes nothing.  Pieces are never
altered: earlier versions stay readable, and a piece can move to another table
without being copied.  Changes must come one at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage.sources.catalog import register_pieces

Pieces = dict[str, list[str]]


class RawLayer:
    """The raw tables in ``folder``, which may have been landed by an earlier application."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def versions(self) -> list[int]:
        """Numbers of all versions, the current one last."""
        try:
            listed = self.spark.read.parquet(f"{self.folder}/_versions")
        except AnalysisException:
            return []
        return sorted(r.version for r in listed.select("version").distinct().collect())

    def pieces(self, version: int | None = None) -> Pieces:
        """The pieces of each table, in the current or an earlier version."""
        number = version or max(self.versions(), default=None)
        if number is None:
            return {}
        found: Pieces = {}
        for r in self.spark.read.parquet(f"{self.folder}/_versions").where(F.col("version") == number).sort("position").collect():
            found.setdefault(r.table, []).append(r.piece)
        return found

    def read(self, table: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.folder}/{p}" for p in self.pieces(version)[table]))

    def _write(self, table: str, rows: DataFrame, split: Column | None = None) -> list[str]:
        """New pieces with ``rows``, one for each value of ``split`` if given."""
        piece = f"{table}/{uuid.uuid4().hex}"
        if split is None:
            rows.write.parquet(f"{self.folder}/{piece}")
            return [piece]
        rows.withColumn("piece", F.coalesce(split.cast("string"), F.lit("none"))).write.partitionBy("piece").parquet(f"{self.folder}/{piece}")
        try:
            values = self.spark.read.parquet(f"{self.folder}/{piece}").select(F.col("piece").cast("string")).distinct().collect()
        except AnalysisException:
            values = []  # no rows, so no folder either
        return [f"{piece}/piece={r.piece}" for r in values] or self._write(table, rows.limit(0))

    def _commit(self, pieces: Pieces) -> int:
        number = max(self.versions(), default=0) + 1
        rows = [(number, table, i, piece) for table, own in pieces.items() for i, piece in enumerate(own)]
        listed = self.spark.createDataFrame(rows, "version long, table string, position long, piece string")
        # a single file, so that all tables change at once
        listed.coalesce(1).write.mode("append").parquet(f"{self.folder}/_versions")
        return number

    def load(self, replace: Mapping[str, DataFrame], append: Mapping[str, DataFrame] | None = None, split: Mapping[str, Column] | None = None) -> int:
        """Replace some tables and add rows to others, as one new version.

        ``split`` cuts a table into pieces by the values of a column with few
        of them, such as months; rows that are taken out later then cost no
        rewriting of the others.
        """
        new, split = self.pieces(), split or {}
        for table, rows in replace.items():
            new[table] = self._write(table, rows, split.get(table))
        for table, rows in (append or {}).items():
            new[table] = [*new.get(table, []), *self._write(table, rows, split.get(table))]
        return self._commit(new)

    def without(self, table: str, part: str) -> DataFrame:
        """``table`` without the rows that :meth:`reload` brought in as ``part``."""
        pieces = self.pieces()
        left = [p for p in pieces[table] if p not in pieces.get(part, [])]
        return self.spark.read.parquet(*(f"{self.folder}/{p}" for p in left)) if left else self.read(table).limit(0)

    def reload(self, table: str, part: str, rows: DataFrame) -> int:
        """Replace the rows of ``table`` that came in earlier as ``part``, which is also kept as a table, by ``rows``."""
        pieces = self.pieces()
        others = [p for p in pieces[table] if p not in pieces.get(part, [])]
        pieces[part] = self._write(part, rows)
        pieces[table] = others + pieces[part]
        return self._commit(pieces)

    def take_out(self, table: str, condition: Column, into: str) -> int:
        """Move the rows of ``table`` that meet ``condition`` to table ``into``; returns how many.

        Only pieces that hold both kinds of rows are written anew; a piece
        that leaves as a whole is not even copied.  Without such rows there is
        no new version.
        """
        pieces, leaves = self.pieces(), F.coalesce(condition, F.lit(False))
        folder = F.regexp_extract("_metadata.file_path", "^(.*)/", 1)
        counts = self.read(table).groupBy(folder.alias("folder")).agg(F.count_if(leaves).alias("n"), F.count_if(~leaves).alias("stay")).where("n > 0").collect()
        found = {p: r for r in counts for p in pieces[table] if r.folder.endswith(p)}
        if not found:
            return 0
        mixed = [p for p, r in found.items() if r.stay]
        stay, gone = [p for p in pieces[table] if p not in found], [p for p, r in found.items() if not r.stay]
        if mixed:
            rows = self.spark.read.parquet(*(f"{self.folder}/{p}" for p in mixed))
            stay += self._write(table, rows.where(~leaves))
            gone += self._write(into, rows.where(leaves))
        pieces[into] = pieces.get(into, []) + gone
        pieces[table] = stay or self._write(table, self.read(table).limit(0))
        self._commit(pieces)
        return sum(r.n for r in found.values())

    def put_back(self, table: str, taken: str) -> int:
        """Return all rows of table ``taken`` to ``table``, without copying them; returns the version."""
        pieces = self.pieces()
        pieces[table] += pieces.pop(taken, [])
        return self._commit(pieces)

    def publish(self, version: int | None = None) -> None:
        """Show each table as ``raw.<table>``; what was derived from an earlier version keeps showing that one."""
        for table, pieces in self.pieces(version).items():
            register_pieces(self.spark, table, self.folder, pieces)
