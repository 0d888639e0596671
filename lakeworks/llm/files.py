"""Binary files that tasks write to and read from the shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs

from lakeworks.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS or an object store) and the path in it."""
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder)


def new_file(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """A name that no other task or attempt uses, its file system and full path.

    Files of a failed attempt stay unused: only rows of the attempt that succeeded name their files.
    """
    system, path = open_folder(folder)
    system.create_dir(path)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, system, f"{path}/{name}"
