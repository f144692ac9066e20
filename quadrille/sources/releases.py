"""Versioned model releases for one problem in an output directory.

A release is a directory containing a model, its metrics and its predictions. The run metadata serves as its
manifest, so a single rename publishes them atomically. The metadata and metrics are then copied to
``checkpoints/PROBLEM/metadata.json`` and ``results/PROBLEM_metrics.csv`` for external consumers; the library
reads directly from the release.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from quadrille.sources.storage import HadoopPath
from quadrille.sources.versions import Manifest, VersionLog


@dataclass(frozen=True)
class Release:
    folder: str
    metadata: Manifest

    @property
    def version(self) -> int:
        return self.metadata["version"]


@dataclass(frozen=True)
class ReleaseStore:
    spark: SparkSession
    output_dir: str
    problem: str

    @classmethod
    def of_all_problems(cls, spark: SparkSession, output_dir: str) -> list[Self]:
        return [
            cls(spark, output_dir, name)
            for name in HadoopPath(spark, f"{output_dir}/checkpoints").names()
        ]

    @property
    def home(self) -> str:
        return f"{self.output_dir}/checkpoints/{self.problem}"

    @property
    def versions(self) -> VersionLog:
        return VersionLog(self.spark, self.home, "model")

    def get(self, version: int | None = None) -> Release | None:
        """Return a retained release (the current one by default), or None if nothing has been published."""
        manifest = self.versions.manifest(version)
        return next(
            (Release(f"{self.home}/{path}", manifest) for path in manifest["contents"]),
            None,
        )

    def new_folder(self) -> str:
        return f"{self.home}/{self.versions.new_data_folder()}"

    def publish(self, folder: str, metadata: Mapping[str, object]) -> Release:
        """Publish a populated directory from :meth:`new_folder` as the current release."""
        manifest = {**metadata, "contents": [folder.removeprefix(f"{self.home}/")]}
        version = self.versions.manifest()["version"] + 1
        while not self.versions.publish(version, manifest):
            version += 1
        return self.get(version)

    def copy_metadata(self, release: Release) -> None:
        HadoopPath(self.spark, f"{self.home}/metadata.json").write_text(
            json.dumps(release.metadata, indent=2)
        )
