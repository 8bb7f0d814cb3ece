"""A folder of files that become visible together, for writers whose tasks may be repeated.

Every attempt of a task writes files of its own. When the whole write has succeeded,
Spark's driver lists the files of the attempts that count in one new commit file;
readers open listed files only. A failed or doubled attempt therefore leaves no row twice,
and a write that fails as a whole leaves none.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql.datasource import WriterCommitMessage

COMMITS = "_commits"


@dataclass
class WrittenFiles(WriterCommitMessage):
    """The files that one attempt of a task wrote, with their sizes in bytes."""

    files: list[tuple[str, int]] = field(default_factory=list)


class CommittedFolder:
    """Files below ``path``, a local path or a URI of a file system that Arrow can open."""

    def __init__(self, path: str):
        if path.startswith("file:"):
            path = "/" + path.removeprefix("file:").lstrip("/")
        self.system, self.path = fs.FileSystem.from_uri(path)

    @contextmanager
    def attempt(self) -> Iterator[WrittenFiles]:
        """The files of one attempt, in the order opened; removed again if it fails."""
        written = WrittenFiles()
        try:
            yield written
        except BaseException:
            self.discard([written])
            raise

    @contextmanager
    def new_file(self, written: WrittenFiles, suffix: str) -> Iterator:
        """A new file of an attempt, open for writing."""
        self.system.create_dir(self.path, recursive=True)
        name = uuid.uuid4().hex + suffix
        written.files.append((name, 0))
        place = len(written.files) - 1
        with self.system.open_output_stream(f"{self.path}/{name}") as stream:
            yield stream
            written.files[place] = (name, stream.tell())

    def commit(self, messages: list[WrittenFiles | None], name: str | None = None) -> None:
        """Make the files of all tasks visible at once.

        If a commit of the same ``name`` stands already, it stays and the new files go.
        """
        files = [file for message in messages if message for file in message.files]
        self.system.create_dir(f"{self.path}/{COMMITS}", recursive=True)
        target = f"{self.path}/{COMMITS}/{name or uuid.uuid4().hex}.json"
        if self.system.get_file_info(target).type == fs.FileType.File:
            return self.discard(messages)
        staged = f"{self.path}/{COMMITS}/{uuid.uuid4().hex}.tmp"
        with self.system.open_output_stream(staged) as stream:
            stream.write(json.dumps(files).encode())
        self.system.move(staged, target)

    def discard(self, messages: list[WrittenFiles | None]) -> None:
        """Remove the files of attempts that do not count."""
        for name, _ in (file for message in messages if message for file in message.files):
            if self.system.get_file_info(f"{self.path}/{name}").type == fs.FileType.File:
                self.system.delete_file(f"{self.path}/{name}")

    def files(self) -> list[tuple[str, int]]:
        """Path and size of every committed file; none if nothing was ever written."""
        found = []
        for info in self.system.get_file_info(fs.FileSelector(f"{self.path}/{COMMITS}", allow_not_found=True)):
            if info.path.endswith(".json"):
                with self.system.open_input_stream(info.path) as stream:
                    found += [(f"{self.path}/{name}", size) for name, size in json.loads(stream.read())]
        return sorted(found)
