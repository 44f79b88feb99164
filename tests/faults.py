"""Fault injection helpers that make a job fail at a chosen point."""

import dataclasses
from types import SimpleNamespace


class InjectedFailure(Exception):
    pass


def make_failing_store(store, object_type, write_condition):
    """Return a copy of the store that fails after writing only the ``files`` or ``manifests`` matching a condition."""
    objects = getattr(store, object_type)

    def put(df):
        objects.put(df.filter(write_condition))
        raise InjectedFailure

    return dataclasses.replace(
        store, **{object_type: SimpleNamespace(put=put, get=objects.get, on=objects.on)}
    )


def fail_after_commit(table):
    """Patch the table so that the job writing to it fails immediately after committing."""
    original_commit = table.commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise InjectedFailure

    table.commit = commit_and_fail


def corrupt_files(files):
    """Overwrite the files with invalid data so that any job reading them fails."""
    assert [file.write_bytes(b"unreadable") for file in files]
