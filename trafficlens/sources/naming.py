"""Stable names for input files, independent of how the files were selected.

A job that stores results per file must recognize each file on a rerun and distinguish it from files
with the same name in other folders. Names are therefore relative to a single root, which is
persisted with the output.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substr, when

from trafficlens.filesystem import Location
from trafficlens.sources.listing import ROOT_RECORD


@dataclass(frozen=True)
class Naming:
    """Converts paths relative to ``base`` into names relative to ``root``."""

    base: Location
    root: Location
    record: Location

    @classmethod
    def for_output(
        cls, base: Location, output_folder: str, root: str | None = None
    ) -> "Naming":
        """Create a ``Naming`` from ``root``, falling back to the persisted root and then to ``base``.

        Pass ``root`` to keep names stable after the entire input tree has moved.
        """
        root_record = Location(base.spark, output_folder) / ROOT_RECORD
        root = root or (root_record.exists() and root_record.read_text()) or base.path
        return cls(base, Location(base.spark, root), root_record)

    def remember(self) -> "Naming":
        """Persist the root for later runs, unless one is already stored."""
        if not self.record.exists():
            self.record.create_text(self.root.path)
        return self

    def name(self, path: Column) -> Column:
        """Return the path relative to the root, using ``../`` if needed, or in full on another file system."""
        if self.base.prefix.startswith(self.root.prefix):
            subfolder = self.base.prefix.removeprefix(self.root.prefix)
            return concat(lit(subfolder), path) if subfolder else path
        full_path = name = concat(lit(self.base.prefix), path)
        parts = self.root.prefix.split("/")[:-1]
        for depth in range(3 if "://" in self.root.prefix else 1, len(parts) + 1):
            ancestor = "/".join(parts[:depth]) + "/"
            relative_path = concat(
                lit("../" * (len(parts) - depth)),
                substr(full_path, lit(len(ancestor) + 1)),
            )
            name = when(full_path.startswith(ancestor), relative_path).otherwise(name)
        return name
