"""Test partition rewrites and replacement."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from tests.builders import MIDNIGHT, reading, readings, sorted_tuples
from wattloom import schemas
from wattloom.catalog import POWER
from wattloom.sources import scratch
from wattloom.sources.layouts import SubdividedDayChunks
from wattloom.sources.tables import ChunkedTable


@pytest.mark.parametrize("is_own_folder, writes", [(True, 1), (False, 2)])
def test_partitions_are_swapped_by_renaming_only_in_own_scratch_space(
    spark, root, is_own_folder, writes
):
    table = ChunkedTable(
        scratch.create_scratch_folder(spark, "test") if is_own_folder else root,
        schemas.READING,
        SubdividedDayChunks(),
    )
    table.append(readings(spark, reading("A", MIDNIGHT), reading("B", MIDNIGHT - 1)))
    table._save = Mock(wraps=table._save)
    table.replace_partitions(
        readings(spark, reading("A", MIDNIGHT, 2.0), reading("C", 0, 3.0))
    )
    assert sorted_tuples(table.read(), "device_sn", POWER) == [
        ("A", 2.0),
        ("B", 1.0),
        ("C", 3.0),
    ]
    assert (table._save.call_count, table.location.names("_rewrite*")) == (writes, [])


def test_upsert_rewrites_with_small_splits_and_restores_session_config(spark, root):
    def save_spy(*args):
        split_sizes.append(spark.conf.get(conf_key))
        original_save(*args)

    table = ChunkedTable(root, schemas.READING, SubdividedDayChunks())
    table.append(readings(spark, reading("A", MIDNIGHT)))
    conf_key = "spark.sql.files.maxPartitionBytes"
    split_sizes = []
    original_save = table._save
    table._save = save_spy
    table.upsert(readings(spark, reading("A", MIDNIGHT, 2.0)))
    assert (set(split_sizes), spark.conf.get(conf_key, None)) == ({str(24 << 20)}, None)
