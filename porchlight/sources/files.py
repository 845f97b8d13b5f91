"""Helpers for small files and directories on any file system available through the session's Hadoop configuration."""

import json
import re
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, including its scheme."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    escaped_folder = _GLOB_CHARACTER.sub(r"\\\g<0>", folder)
    file_system, path = _get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    matches = file_system.globStatus(path) or []
    return sorted(matches[i].getPath().toString() for i in range(len(matches)))


def read_json(spark: SparkSession, location: str) -> Any:
    """Parse a JSON file, or return None if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, location: str, content: Any) -> None:
    """Create a JSON file atomically, so readers never see a partial write."""
    file_system, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"could not create {location}")


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory if it exists. The target must not already exist."""
    file_system, source_path = _get_filesystem_and_path(spark, source)
    if file_system.exists(source_path):
        target_path = _get_filesystem_and_path(spark, target)[1]
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(
            source_path, target_path
        ):
            raise OSError(f"could not move {source} to {target}")


def record_or_validate_settings(
    spark: SparkSession, folder: str, settings: Mapping[str, Any]
) -> None:
    """Save the settings a directory's data depends on, or validate them against the saved settings."""
    location = f"{folder}/_settings.json"
    saved_settings = read_json(spark, location)
    if saved_settings is None:
        create_json(spark, location, settings)
    elif saved_settings != settings:
        raise ValueError(f"{folder} was created with {saved_settings}, not {settings}")


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
