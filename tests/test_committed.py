"""Files become visible together, and those of failed attempts never."""

import pyarrow as pa
import pytest

from eventide.session import work_dir
from eventide.sinks.committed import CommittedFolder


def test_only_committed_files_are_listed(spark):
    folder = CommittedFolder(work_dir(spark, "committed"))
    attempts = []
    for text in (b"first", b"doubled", b"second"):
        with folder.attempt() as written, folder.new_file(written, ".txt") as stream:
            stream.write(text)
        attempts.append(written)
    assert folder.files() == []
    folder.commit([attempts[0], None, attempts[2]])
    folder.discard([attempts[1]])
    assert {path.rsplit("/", 1)[1] for path, _ in folder.files()} == {attempts[i].files[0][0] for i in (0, 2)}
    assert sorted(size for _, size in folder.files()) == [5, 6]


def test_a_failed_attempt_removes_its_files(spark):
    path = work_dir(spark, "committed")
    folder = CommittedFolder(f"file:{path}")
    with pytest.raises(ValueError), folder.attempt() as written, folder.new_file(written, ".txt") as stream:
        stream.write(b"half")
        raise ValueError("made up")
    assert folder.system.get_file_info(f"{path}/{written.files[0][0]}").type.name == "NotFound"
