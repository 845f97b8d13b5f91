import hashlib
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from porchlight.operators import inventory
from porchlight.sources.buckets import Store, open_store
from tests.builders import april, make_df
from tests.helpers import column

UPLOAD_SCHEMA = "upload_id long, bucket_name string, object_key string, content_bytes binary, content_type string"
MANIFEST_SCHEMA = "source_path string, property_id string"
TABLE_LIST_SCHEMA = (
    "database_name string, table_name string, table_location string, table_type string"
)
EDGE_CASE_KEYS = ["a b/100%+[1].gz", "_READY", ".hidden/é", "Case", "case"]
# These keys cannot be used as file system paths without encoding.
EDGE_CASE_KEYS += ["x" * 300, "nul\0", "both", "both/in", "both/in/x"]
SEGMENTS = st.sampled_from(
    [
        "a",
        "a.gz",
        "s3:",
        "host:80",
        "~",
        " ",
        "\\",
        "%2F",
        "\0",
        "é" * 200,
        ".porchlight",
    ]
)
ADDRESSES = st.lists(SEGMENTS, min_size=2, max_size=4).map("/".join)


@settings(max_examples=150, deadline=None, database=None)
@given(st.dictionaries(ADDRESSES, st.binary(max_size=4), min_size=1, max_size=8))
def test_local_store_round_trips_arbitrary_addresses_without_collisions(
    tmp_path_factory, contents
):
    store = open_store(str(tmp_path_factory.mktemp("store")))
    for address, content in contents.items():
        assert store.size(address) is None
        with store.write(address, address) as stream:
            stream.write(content)
    for address, content in contents.items():
        with store.read(address) as stream:
            assert (
                stream.read(),
                store.size(address),
                store.content_type(address),
            ) == (content, len(content), address)


def test_store_with_native_content_types_writes_no_sidecar_files():
    filesystem = fs._MockFileSystem()
    filesystem.create_dir("b/folder")
    store = Store(filesystem)
    with store.write("b/photo.gz", "image/png") as stream:
        stream.write(b"bytes")
    assert (store.size("b/photo.gz"), store.size("b/folder")) == (5, None)
    assert store.content_type("b/photo.gz") == "image/png"
    assert sorted(child[:2] for child in store.children("b")) == [
        ("b/folder", None),
        ("b/photo.gz", 5),
    ]


def test_storage_reports_attribute_objects_by_table_location(spark):
    sizes = {"t/a/1": 100, "t/a/sub/2": 200, "t/a/": 0, "t//x": 1, "t/data/p/1": 2**20}
    sizes |= {"t/root": 50, "t2/a/1": 7, "top": 3}
    objects_df = make_df(
        spark,
        "lake_objects",
        [("b", key, size, april(1)) for key, size in sizes.items()],
    )
    locations = {"plain": ("s3://b/t", None), "ice": ("b/t//", "ICEBERG")}
    locations |= {"empty": ("c/", ""), "view": ("s3://b", None)}
    tables_df = make_df(
        spark,
        TABLE_LIST_SCHEMA,
        [("d", name, *location) for name, location in locations.items()],
    )
    report = {
        row.table_name: row[2:]
        for row in inventory.build_table_report(objects_df, tables_df).collect()
    }
    assert report["plain"][-1] == [
        ("t/data/", 1, 2**20),
        ("t/a/", 3, 300),
        ("t//", 1, 1),
    ]
    assert report["ice"] == (True, 1, 1, 2**20, 1.0, [("t/data/p/", 1, 2**20)])
    assert report["empty"] == (True, 0, 0, 0, 0.0, []) and report["view"] == (
        False,
        *[None] * 5,
    )
    assert column(inventory.find_unowned_folders(objects_df, tables_df), "folder") == [
        "",
        "t2/a/",
    ]
