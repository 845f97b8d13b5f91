"""Tests for S3 listing, using a mock client and a local directory in place of S3."""

import sys
from datetime import UTC, datetime
from unittest.mock import Mock

import pytest
from pyarrow import fs

from porchlight.sources import buckets
from porchlight.sources.buckets import ListingEntry, PaginatedS3Store, Store, open_store

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


@pytest.mark.parametrize(
    "base, bucket, prefix", [("", "b", "in/"), ("lake/stores/", "lake", "stores/b/in/")]
)
def test_directory_listing_fetches_pages_lazily(
    tmp_path, monkeypatch, base, bucket, prefix
):
    def make_page(*names):
        return {
            "Contents": [
                {"Key": prefix + name, "Size": len(name), "LastModified": NOON}
                for name in names
            ]
        }

    pages = iter(
        [
            make_page("", "a.jpg"),
            {"CommonPrefixes": [{"Prefix": f"{prefix}more/"}]},
            make_page("z"),
        ]
    )
    boto3 = Mock()
    paginate = boto3.client.return_value.get_paginator.return_value.paginate
    paginate.return_value = pages
    monkeypatch.setitem(sys.modules, "boto3", boto3)
    (tmp_path / "b/in").mkdir(parents=True)
    store = PaginatedS3Store(
        fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), base
    )

    children = store.children("b/in")
    assert [next(children), next(children)] == [
        ListingEntry("b/in/a.jpg", 5, NOON),
        ListingEntry("b/in/more"),
    ]
    assert list(pages) == [make_page("z")]
    assert list(store.children("absent")) == []
    paginate.assert_called_once_with(Bucket=bucket, Prefix=prefix, Delimiter="/")


@pytest.mark.parametrize(
    "is_installed, kind", [(True, PaginatedS3Store), (False, Store)]
)
def test_s3_store_is_paginated_when_boto3_is_installed(monkeypatch, is_installed, kind):
    monkeypatch.setattr(buckets, "fs", Mock(S3FileSystem=lambda: Mock(type_name="s3")))
    monkeypatch.setattr(buckets, "find_spec", lambda name: is_installed)
    assert type(open_store("s3a://")) is kind
