"""Tests for importing from a drop folder whose files are overwritten in place. All feeds are synthetic."""

import os
from itertools import count

import pytest

from stockweave import cli, tables
from stockweave.sources.store import TableStore

# Use decreasing modification times, which can occur when a copy preserves the source file's mtime.
SECONDS = count(1_000_000, -1)


class FlakyStore(TableStore):
    outages = float("inf")

    def publish(self, replace=None, append=None, handled=None):
        if "flags" in (handled or {}) and self.outages:
            self.outages -= 1
            raise OSError("no storage")
        super().publish(replace, append, handled)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "drop [1]" / "prod_dop.xml").mkdir(parents=True)
    return tmp_path / "drop [1]"


def write(path, text):
    path.write_text(text)
    os.utime(path, (0, next(SECONDS)))


def write_full_export(inbox, *products):
    """Write a full export with one XML document per product."""
    for part_no, product in enumerate(products, 1):
        text = (
            f'<data><delete>true</delete><line id_1c="{product}" it_ya="true"/></data>'
        )
        write(inbox / "prod_dop.xml" / f"{part_no}.xml", text)


def test_restarted_watcher_imports_only_new_or_modified_files(spark, store, inbox):
    for products in (["a"], [], ["a"]):
        write_full_export(inbox, *products)
        path_args = ["--tables", store.root, "--inbox", str(inbox)]
        assert (
            cli.main(
                ["watch", *path_args, "--overwritten", "--quiet", "0", "--every", "0"]
            )
            == 0
        )
    assert TableStore(spark, store.root).handled("flags") == [1, 2]
